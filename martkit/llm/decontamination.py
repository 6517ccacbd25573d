"""Detect benchmark items in documents, even if fragmented or reordered, by greedy string tiling.

Documents and items are joined on seeds: hashes of their n-grams of the minimum match length. A
fixed-size Bloom filter drops nearly all seeds of clean documents before the join. The benchmark is
never collected to the driver, so it can be any size. Duplicate texts are tiled only once.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import make_batch_udf
from martkit.llm.documents import (
    ROW_COLUMN,
    doc_id,
    select_id_and_text,
    pack_rows,
    string,
)
from martkit.llm.ragged import Ragged
from martkit.llm.sparse import sparse_join
from martkit.llm.tiling import greedy_tiles
from martkit.llm.words import Words
from martkit.operators.joins import join
from martkit.sources.scratch import materialize, workspace

MIN_MATCH = 4
THRESHOLD = 0.5

# The Bloom filter has 2^20 64-bit words (8 MB); each seed sets two bits in one word.
FILTER_BITS = 20
# Seeds found in more items than this are treated as template text, such as question boilerplate.
TEMPLATE_ITEMS = 8
# Maximum candidate items batched with each copy of a document, which may contain a whole benchmark.
ITEMS_PER_BATCH = 256
TILES_SCHEMA = "tiles array<struct<item_start int, doc_start int, length int>>"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the document-item pairs where tiles cover at least `threshold` of the item.

    `benchmark` has `item_id` and `text`. Tokens are lowercased words without punctuation. Tiles
    have at least `min_match` tokens and may occur anywhere in a document of any length, in any order.

    Returns `doc_id`, `text_hash` (to distinguish rows sharing an id), `item_id`, `coverage` and
    `tiles`, with zero-based token offsets. Texts and items that are null or shorter than a tile
    never match. Duplicate rows in either table count once, and a null id is treated as a regular id.
    Other columns are ignored. The result is empty if either table is empty.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError("min_match must be positive and threshold in (0, 1]")
    seeds_udf = make_batch_udf(partial(_seed_hashes, min_match), "array<bigint>")
    tiles_udf = make_batch_udf(
        partial(_compute_tiles, min_match),
        f"array<struct<coverage double, {TILES_SCHEMA}>>",
    )
    with workspace(docs.sparkSession) as store:
        items = benchmark.select(
            "item_id", string("text").alias("item_text")
        ).distinct()
        items = items.withColumn("item", F.monotonically_increasing_id())
        items = store(items.withColumn("seeds", seeds_udf("item_text")))
        probes = store(_build_probes(items, min_match, threshold))
        candidate_seeds_udf = make_batch_udf(
            partial(_candidate_seeds, min_match, _build_bloom_filter(probes)),
            "array<bigint>",
        )
        candidate_docs = store(
            select_id_and_text(docs)
            .withColumn("seeds", candidate_seeds_udf.asNondeterministic()("text"))
            .where(F.size("seeds") > 0)
            .withColumns(
                {"suspect": F.unhex(F.md5("text")), "text_hash": F.xxhash64("text")}
            )
        )
        doc_seeds = candidate_docs.select("suspect", "seeds").distinct()
        candidate_pairs = (
            join(
                doc_seeds.select("suspect", F.explode("seeds").alias("seed")),
                probes,
                "seed",
            )
            .groupBy("suspect", "item", "needed")
            .agg(F.sum("reach").alias("reach"))
            .where("reach >= needed")
        )
        item_batches = (
            join(candidate_pairs, items.drop("seeds"), "item")
            .groupBy("suspect", F.expr(f"item div {ITEMS_PER_BATCH}"))
            .agg(F.collect_list(F.struct("item_id", "item_text")).alias("lot"))
        )
        tilings = F.posexplode(tiles_udf.asNondeterministic()("text", "lot.item_text"))
        item_id = F.col("lot")[F.col("place")]["item_id"].alias("item_id")
        matches = store(
            item_batches.join(
                candidate_docs.select("suspect", "text").distinct(), "suspect"
            )
            .select("suspect", "lot", tilings.alias("place", "tiling"))
            .select("suspect", item_id, "tiling.*")
            .where(F.col("coverage") >= threshold)
        )
        doc_keys = candidate_docs.select("suspect", "doc_id", "text_hash").distinct()
        return materialize(join(doc_keys, matches, "suspect").drop("suspect"))


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage item for each input row.

    For a clean document, `item_id` and `tiles` are null and `coverage` is 0. Coverage ties go to
    the lowest item id. See `find_benchmark_matches` for edge cases.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
    match_summary = (
        find_benchmark_matches(docs, benchmark, min_match, threshold)
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    doc_keys = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return join(
        doc_keys, match_summary, ["doc_id", "text_hash"], "left", nulls_match=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. Matching is by text, not by id."""
    join_keys = ["doc_id", "text_hash"]
    contaminated = find_benchmark_matches(docs, benchmark, min_match, threshold).select(
        join_keys
    )
    packed_docs = pack_rows(
        docs, doc_id(), F.xxhash64(string("text")).alias("text_hash")
    )
    return sparse_join(packed_docs, contaminated, join_keys, "left_anti").select(
        f"{ROW_COLUMN}.*"
    )


def _build_probes(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Build the seed join table: `seed`, `item`, `reach` and `needed`.

    `reach` is an upper bound on the tokens a seed covers; `needed` is the number a match requires.

    Template seeds would cause a many-to-many join. They are dropped for an item if they can't reach
    the threshold alone; any match must then share another of its seeds, so no matches are lost.
    """
    token_count = F.size("seeds") + min_match - 1
    item_seeds = items.select(
        "item",
        F.floor(token_count * threshold).alias("goal"),
        F.posexplode("seeds").alias("at", "seed"),
    )
    template_flags = item_seeds.groupBy("seed").agg(
        (F.count_distinct("item") > TEMPLATE_ITEMS).alias("template")
    )
    item_seeds = join(item_seeds, template_flags, "seed")
    template_coverage = (
        item_seeds.where("template")
        .withColumn("token", F.explode(F.sequence("at", F.col("at") + min_match - 1)))
        .groupBy("item", "goal")
        .agg(F.count_distinct("token").alias("granted"))
        .where("granted < goal")
        .drop("goal")
    )
    return (
        item_seeds.join(template_coverage, "item", "left")
        .where("NOT template OR granted IS NULL")
        .groupBy(
            "seed",
            "item",
            (F.col("goal") - F.coalesce("granted", F.lit(0))).alias("needed"),
        )
        .agg((F.count("*") * min_match).alias("reach"))
    )


def _build_bloom_filter(probes: DataFrame) -> Broadcast:
    position_udf = make_batch_udf(
        _bloom_filter_position, "word bigint, bits bigint", np.ones_like
    )
    word_masks = (
        probes.select(position_udf("seed").alias("place"))
        .groupBy("place.word")
        .agg(F.bit_or("place.bits").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return probes.sparkSession.sparkContext.broadcast(bitmap)


def _bloom_filter_position(seeds: np.ndarray | pa.Array) -> dict:
    seeds = np.asarray(seeds)
    bits = 1 << (seeds >> 20 & 63) | 1 << (seeds >> 26 & 63)
    return {"word": seeds >> 32 & 2**FILTER_BITS - 1, "bits": bits}


def _token_hashes(texts: pa.Array) -> Ragged:
    return Words.of(texts).reduced_to(r"\pL\pM\pN").hashes()


def _seed_hashes(size: int, texts: pa.Array) -> Ragged:
    return _token_hashes(texts).window_hashes(size)


def _candidate_seeds(size: int, bitmap: Broadcast, texts: pa.Array) -> Ragged:
    seeds = _seed_hashes(size, texts)
    position = _bloom_filter_position(seeds.values)
    return seeds.where(
        bitmap.value[position["word"]] & position["bits"] == position["bits"]
    ).distinct()


def _compute_tiles(
    min_match: int, texts: pa.Array, lots: pa.Array
) -> list[list[tuple]]:
    def tile_item(item: np.ndarray, doc: np.ndarray) -> tuple:
        tiles = greedy_tiles(item, doc, min_match)
        return sum(length for _, _, length in tiles) / len(item), tiles

    items = iter(_token_hashes(lots.flatten()))
    return [
        [tile_item(item, doc) for item in islice(items, count)]
        for doc, count in zip(
            _token_hashes(texts), lots.value_lengths().to_pylist(), strict=True
        )
    ]
