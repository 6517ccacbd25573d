"""Cluster similar texts from MinHash LSH buckets without enumerating the pairs in each bucket.

1. Deduplicate texts with identical shingle sets, using the minimum id as the representative.
2. Merge buckets with the same minimum id (`leader`) into one candidate group. Near-duplicates
   collide in most bands, so each text is shuffled to a few groups instead of every bucket.
3. Verify each candidate group in tiles of bounded size. A tile skips pairs that it has already
   connected and emits at most one edge per member.
4. If a group is too large for one tile, assign each member to two tiles. The overlap connects a
   large cluster of near-duplicates in linear time.
5. Prune members still outside an oversized group's largest component if too few of their shingles
   occur in other components, as when texts only share a template. Compare the rest with every
   other member, block by block, so that no edge is missed.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import make_batch_udf, text_bytes
from martkit.llm.minhash import MinHash
from martkit.llm.ragged import Ragged
from martkit.llm.sparse import sparse_join
from martkit.operators.components import connected_components, with_group_min_node
from martkit.operators.joins import join
from martkit.sources.scratch import Store, materialize, workspace

# Takes a signature and a matrix of candidate signatures; returns the row indices to verify exactly.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

BLOCK_SHINGLES = 250_000
# Fixed overhead per member, in shingles. This also bounds the number of members in a block.
MEMBER_SHINGLES = 250


def find_similarity_components(
    items: DataFrame,
    scheme: MinHash,
    screen: CandidateFilter | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `n_shingles` and `component` (the minimum connected id) for each (`id`, `text`) row.

    Rows that share an id are treated as one item with multiple texts. Empty shingle sets match
    nothing. Rows with a null id are excluded from matching and get a null component.
    """
    sketch_udf = make_batch_udf(
        scheme.sketch, "n_shingles bigint, fingerprint binary, bands array<bigint>"
    )
    with workspace(items.sparkSession) as store:
        sketches = store(
            items.select("id", sketch_udf("text").alias("s")).select("id", "s.*")
        )
        valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
        duplicates = with_group_min_node(
            valid_sketches.select("id", "fingerprint"), "fingerprint", "id"
        )
        members = _build_candidate_groups(valid_sketches, store)
        texts = store(_member_texts(items, members, scheme))

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            return store(_find_similarity_edges(tiles, texts, scheme, screen))

        block_counts = members.groupBy("leader").agg(
            _required_block_count(F.lit(True), block_shingles).alias("blocks")
        )
        edges = verify_tiles(_overlapping_tiles(join(members, block_counts, "leader")))
        components = connected_components(
            edges.union(duplicates.select("id", "leader"))
        )
        components = components.withColumnRenamed("node", "id")
        labelled = _with_component(sketches.select("id", "n_shingles"), components)

        oversized_groups = block_counts.where("blocks > 1")
        if not oversized_groups.isEmpty():
            candidates = join(members, oversized_groups, "leader", "left_semi")
            candidates = store(
                _merge_candidate_groups(_with_component(candidates, components))
            )
            candidates = store(_prune_candidates(candidates, texts, scheme, store))
            merged = connected_components(
                verify_tiles(_remaining_tiles(candidates, block_shingles))
            )
            labelled = join(
                labelled, merged.toDF("component", "merged"), "component", "left"
            )
            labelled = labelled.withColumn(
                "component", F.coalesce("merged", "component")
            )
        return materialize(labelled.select("id", "n_shingles", "component"))


def filter_shared_keys(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Keep rows whose key has multiple distinct `id_col` values, adding the minimum as `leader`."""
    id_bounds = rows.groupBy(key).agg(
        F.min(id_col).alias("leader"), F.max(id_col).alias("last")
    )
    return join(rows, id_bounds.where("leader < last").drop("last"), key)


def _build_candidate_groups(sketches: DataFrame, store: Store) -> DataFrame:
    """Return one (`leader`, `id`, `n_shingles`) row per distinct shingle set in each group."""
    representatives = store(
        sketches.groupBy("fingerprint", "n_shingles", "bands")
        .agg(F.min("id").alias("id"))
        .drop("fingerprint")
    )
    buckets = filter_shared_keys(
        representatives.select("id", F.explode("bands").alias("bucket")), "bucket", "id"
    )
    members = buckets.select("leader", "id").distinct()
    return store(join(members, representatives.select("id", "n_shingles"), "id"))


def _member_texts(items: DataFrame, members: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the text, bands and signature of each candidate.

    Signatures are recomputed for the few colliding texts to avoid storing them for every text.
    """
    sketch_udf = make_batch_udf(scheme.sketch, "bands array<bigint>, signature binary")
    candidates = sparse_join(
        items, members.select("id"), ["id"], "left_semi"
    ).distinct()
    return candidates.select("id", "text", sketch_udf("text").alias("s")).select(
        "id", "text", "s.*"
    )


def _required_block_count(condition: Column, block_shingles: int) -> Column:
    """Build an aggregate for the number of blocks needed by the members matching `condition`."""
    weight = F.when(condition, F.col("n_shingles") + MEMBER_SHINGLES).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / block_shingles), F.count_if(condition))


def _assign_block(block_count_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "id", F.lit(salt)), F.col(block_count_col))


def _with_component(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return join(rows, classes, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _overlapping_tiles(members: DataFrame) -> DataFrame:
    tiles = F.array_distinct(
        F.array(_assign_block("blocks", 1), _assign_block("blocks", 2))
    )
    return members.select(
        "leader", F.explode(tiles).alias("tile"), "id", F.col("id").alias("component")
    )


def _merge_candidate_groups(members: DataFrame) -> DataFrame:
    """Merge overlapping groups by using each group's largest component as its `leader`."""
    largest_components = (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    regrouped = (
        join(members, largest_components, "leader")
        .drop("leader")
        .withColumnRenamed("largest", "leader")
    )
    return regrouped.distinct()


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, scheme: MinHash, store: Store
) -> DataFrame:
    """Keep the leader components and any other members that could match a different component.

    The Jaccard upper bound assumes a match that contains every shingle the member shares with
    other components and is as small as the group's smallest text.
    """
    hash_udf = make_batch_udf(scheme.hashed_sets, "array<bigint>")
    labelled_texts = texts.join(candidates.select("id", "component").distinct(), "id")
    shingle_sets = store(
        labelled_texts.select("id", "component", hash_udf("text").alias("set"))
    )
    shingles = shingle_sets.select("id", "component", F.explode("set").alias("shingle"))
    shared_counts = (
        filter_shared_keys(shingles, "shingle", "component").groupBy("id").count()
    )
    min_sizes = candidates.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    max_intersection = F.least("count", "n_shingles")
    min_union = (
        F.col("n_shingles")
        + F.greatest("smallest", max_intersection)
        - max_intersection
    )
    return (
        join(candidates.join(shared_counts, "id"), min_sizes, "leader")
        .where(
            (F.col("component") == F.col("leader"))
            | scheme.reaches_threshold(max_intersection, min_union)
        )
        .select(candidates.columns)
    )


def _remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in its leader component."""
    in_leader_component = F.col("component") == F.col("leader")
    block_counts = (
        members.groupBy("leader")
        .agg(
            _required_block_count(~in_leader_component, block_shingles).alias("open"),
            _required_block_count(in_leader_component, block_shingles).alias("settled"),
        )
        .where("open > 0")
    )
    block = F.when(
        in_leader_component, F.col("open") + _assign_block("settled")
    ).otherwise(_assign_block("open"))
    n_paired_blocks = F.col("open") + F.when(in_leader_component, 0).otherwise(
        F.col("settled")
    )
    tile = F.struct(F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        join(members, block_counts, "leader")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select("leader", tile.alias("tile"), "id", "component")
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, scheme: MinHash, screen: CandidateFilter | None
) -> DataFrame:
    edges_udf = make_batch_udf(
        partial(_compute_tile_edges, scheme, screen),
        "array<struct<high bigint, low bigint>>",
        _tile_bytes,
    )
    member = F.struct("component", "text", "bands", "signature")
    return (
        join(tiles, texts, "id")
        .groupBy("leader", "tile")
        .agg(F.collect_list(member).alias("members"))
        .select(F.inline_outer(edges_udf("members")))
        .dropna()
    )


def _tile_bytes(tiles: pa.Array) -> np.ndarray:
    sizes = text_bytes(tiles.flatten().field("text"))
    return Ragged.from_lengths(sizes, tiles.value_lengths().to_numpy()).sums()


def _compute_tile_edges(
    scheme: MinHash, screen: CandidateFilter | None, tiles: pa.Array
) -> list[list[tuple]]:
    """Return component edges for each tile, with the same connectivity as all its similar pairs."""
    members = tiles.flatten()
    initial_labels = Ragged.from_lengths(
        members.field("component").to_numpy(), tiles.value_lengths().to_numpy()
    )
    find_similar = _make_similarity_verifier(scheme, screen, members)
    labels, edges = initial_labels.values.copy(), []
    for start, end in pairwise(initial_labels.offsets.tolist()):
        tile_labels = labels[start:end]
        for pivot in range(start, end - 1):
            candidates = (
                pivot + 1 + np.flatnonzero(labels[pivot + 1 : end] != labels[pivot])
            )
            if len(candidates) and len(matches := find_similar(pivot, candidates)):
                labels_to_merge = np.append(labels[matches], labels[pivot])
                tile_labels[np.isin(tile_labels, labels_to_merge)] = (
                    labels_to_merge.min()
                )
        label_pairs = zip(
            initial_labels.values[start:end].tolist(), tile_labels.tolist(), strict=True
        )
        edges.append([(old, new) for old, new in set(label_pairs) if old != new])
    return edges


def _make_similarity_verifier(
    scheme: MinHash, screen: CandidateFilter | None, members: pa.Array
) -> Callable:
    """Build a function that filters candidate indices to the members similar to a pivot member."""
    shingle_sets = scheme.exact_sets(members.field("text"))
    bands = members.field("bands").flatten().to_numpy().reshape(-1, scheme.bands)
    signature_bytes = b"".join(members.field("signature").to_pylist())
    signatures = np.frombuffer(signature_bytes, np.uint8).reshape(-1, scheme.length)
    in_pivot = np.zeros(len(shingle_sets.values), bool)

    def find_similar(pivot: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[(bands[candidates] == bands[pivot]).any(axis=1)]
        if screen:
            candidates = candidates[screen(signatures[pivot], signatures[candidates])]
        pivot_set = shingle_sets[pivot]
        candidate_sets = shingle_sets.take(candidates)
        in_pivot[pivot_set] = True
        n_shared = candidate_sets.holding(in_pivot[candidate_sets.values]).sums()
        in_pivot[pivot_set] = False
        return candidates[
            scheme.reaches_threshold(
                n_shared, len(pivot_set) + candidate_sets.lengths - n_shared
            )
        ]

    return find_similar
