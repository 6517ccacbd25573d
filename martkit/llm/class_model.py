"""A class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

See Brown et al., "Class-Based n-gram Models of Natural Language" (1992).

Exact word and bigram counts are stored in tables that grow with the corpus. Exchange clustering
assigns "units" to classes. Every word that meets a minimum count is its own unit, with no cap on
vocabulary size. Words too rare to cluster individually share a unit by suffix, which also gives
out-of-vocabulary words a class.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.batches import (
    TEXT_BATCH_CONFIG,
    make_batch_udf,
    iter_chunks,
    text_bytes,
)
from martkit.llm.bigrams import build_bigram_table, aggregate_bigrams_by_group
from martkit.llm.documents import string
from martkit.llm.exchange import exchange_classes, exchange_classes_distributed
from martkit.llm.ragged import Ragged
from martkit.llm.words import Words, hash_words
from martkit.operators.frames import literal_rows
from martkit.operators.joins import join
from martkit.session import using_settings
from martkit.sources.scratch import Store, materialize, workspace

# Marks the end of a text and is also the context for its first word. Real words are never empty.
END_TOKEN = ""
SUFFIX_LENGTH = 3
# Each suffix bucket is salted into this many lanes, so ID assignment doesn't skew onto one task.
LANES = 16


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. `counts` (`word`, `count`, `unit`) stays distributed.

    Unit 0 is `END_TOKEN`, units 1 to `endings` are suffix buckets, and the rest are individual
    words. `unit_classes` maps each unit to its class, using one byte for fewer than 256 classes.
    """

    counts: DataFrame
    common_counts: Broadcast
    tokens: int
    distinct_tokens: int
    smoothing: float
    endings: int
    unit_classes: Broadcast
    transitions: np.ndarray
    class_masses: np.ndarray

    def word_classes(self) -> DataFrame:
        """Return every training word with its `count` and `word_class`."""
        classify = make_batch_udf(
            partial(_lookup_classes, self.unit_classes), "bigint", np.ones_like
        )
        return self.counts.select("word", "count", classify("unit").alias("word_class"))


def ending_units(endings: int, words: pa.Array) -> np.ndarray:
    """Return each word's suffix bucket, which is its unit unless it is clustered individually."""
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    distinct_suffixes = suffixes.dictionary.to_pylist()
    units = [
        0 if s == END_TOKEN else 1 + zlib.crc32(s.encode()) % endings
        for s in distinct_suffixes
    ]
    return np.array(units, np.int32)[suffixes.indices.to_numpy()]


def fit_class_model(
    train_df: DataFrame,
    classes: int = 48,
    min_count: int = 5,
    endings: int = 1024,
    sweeps: int = 8,
    smoothing: float = 0.1,
    broadcast_words: int = 200_000,
    seed_words: int = 1024,
) -> ClassModel:
    """Fit a model on `text`, tokenized into ASCII-lowercased words followed by an end token.

    Words seen at least `min_count` times are clustered individually by their contexts. Classes are
    initialized from a coarse clustering of the top `seed_words` words and the suffix buckets.

    A word's emission probability is its count plus `smoothing`, normalized within its class, with
    mass reserved for one unseen word per suffix bucket. Transitions are smoothed towards the class
    priors. `broadcast_words` only controls which words use a broadcast lookup instead of a join;
    it does not affect scores. Null text is treated as empty.
    """
    spark = train_df.sparkSession
    texts = train_df.select(string("text"))
    with using_settings(spark, TEXT_BATCH_CONFIG), workspace(spark) as store:
        with workspace(spark) as temp_store:
            counts, num_single, num_grouped = _build_vocabulary(
                texts, min_count, endings, temp_store
            )
            num_tokens, vocab_size = (
                counts.agg(F.sum("count"), F.count("*")).fillna(0).first()
            )
            common = _most_frequent_words(counts, max(broadcast_words, seed_words + 1))
            common_counts = spark.sparkContext.broadcast(
                _build_hash_index(common[:broadcast_words])
            )
            single_words = counts.where(F.col("unit") > endings)
            encoded = _encode_texts(
                texts, single_words, common_counts, endings, smoothing, temp_store
            )
            fill_rare_units = make_batch_udf(_fill_rare_units, "binary")
            sequences = store(
                encoded.select(fill_rare_units("units", "found").alias("units"))
            )
        unit_buckets = np.append(
            np.arange(endings + 1), np.arange(endings + 1).repeat(num_single)
        )
        bigrams = store(build_bigram_table(sequences, len(unit_buckets), num_tokens))
        seed_units = common["unit"].to_numpy()
        seed_units = seed_units[seed_units > endings][:seed_words]
        init_classes = _initialize_classes(
            bigrams, unit_buckets, seed_units, classes, sweeps
        )
        unit_classes, pairs = exchange_classes_distributed(
            bigrams, init_classes, classes, sweeps
        )

    class_sizes = np.bincount(unit_classes, minlength=classes)
    class_sizes = class_sizes + np.bincount(
        unit_classes[1 : endings + 1], num_grouped[1:], classes
    )
    nonempty = class_sizes > 0
    unit_classes = (np.cumsum(nonempty) - 1).astype(unit_classes.dtype)[unit_classes]
    masses = (pairs.sum(axis=1) + smoothing * class_sizes)[nonempty]
    pairs = pairs[np.ix_(nonempty, nonempty)] + nonempty.sum() * masses / masses.sum()
    return ClassModel(
        counts=counts,
        common_counts=common_counts,
        tokens=num_tokens,
        distinct_tokens=vocab_size,
        smoothing=smoothing,
        endings=endings,
        unit_classes=spark.sparkContext.broadcast(unit_classes),
        transitions=pairs / pairs.sum(axis=1, keepdims=True),
        class_masses=masses,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full text of each document.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10
    probability), per-token `perplexity` and `base_score`, a unigram baseline with the same
    smoothing. Null or blank text is scored as just the end token. Rows are scored independently,
    even with null or duplicate IDs. Other columns are ignored, and empty input gives an empty
    result.
    """
    steps = np.log10(model.transitions / model.class_masses)
    sum_transitions = make_batch_udf(
        partial(_sum_transition_log_probs, model.unit_classes, steps), "double"
    )
    texts = docs.select("doc_id", string("text"))
    with using_settings(docs.sparkSession, TEXT_BATCH_CONFIG):
        encoded = _encode_texts(
            texts,
            model.counts,
            model.common_counts,
            model.endings,
            model.smoothing,
            materialize,
        )
    log_counts = F.col("log_counts")
    unigram_mass = model.tokens + model.smoothing * (model.distinct_tokens + 1)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (log_counts - F.col("n_tokens") * F.log10(F.lit(unigram_mass))).alias(
            "base_score"
        ),
        (log_counts + sum_transitions("units", "found")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))


def _build_vocabulary(
    texts: DataFrame, min_count: int, endings: int, store: Store
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return each word's `count` and `unit`, and single and grouped word totals per suffix bucket.

    Single words, which are clustered individually, get contiguous IDs ordered by suffix bucket.
    """
    suffix_bucket = make_batch_udf(partial(ending_units, endings), "int")
    words = store(
        texts.mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "lane", suffix_bucket("word") * LANES + F.pmod(F.hash("word"), F.lit(LANES))
        )
    )
    is_single = (F.col("count") >= min_count) & (F.col("word") != END_TOKEN)
    sizes = np.zeros(((endings + 1) * LANES, 2), np.int64)
    for lane, *totals in (
        words.groupBy("lane")
        .agg(F.count_if(is_single), F.count_if(~is_single))
        .collect()
    ):
        sizes[lane] = totals
    base_ids = endings + np.cumsum(sizes[:, 0]) - sizes[:, 0]
    lanes = np.flatnonzero(sizes[:, 0])
    offsets = literal_rows(
        texts.sparkSession, zip(lanes, base_ids[lanes]), "lane int, before int"
    )
    unit_id = F.col("before") + F.row_number().over(
        Window.partitionBy("lane").orderBy("word")
    )
    single_words = words.where(is_single).join(F.broadcast(offsets), "lane")
    counts = single_words.select("word", "count", unit_id.alias("unit")).union(
        words.where(~is_single).select(
            "word", "count", F.expr(f"int(lane div {LANES})")
        )
    )
    return materialize(counts), *sizes.reshape(-1, LANES, 2).sum(axis=1).T


def _encode_texts(
    texts: DataFrame,
    counts: DataFrame,
    common: Broadcast,
    endings: int,
    smoothing: float,
    store: Store,
) -> DataFrame:
    """Encode `text` as `units`, and add `n_tokens`, `n_known` and `log_counts`.

    Words missing from the `common` broadcast are first treated as unseen, then corrected by a join
    with `counts`. `found` lists the positions and units of the joined words that have their own unit.
    """
    encode = make_batch_udf(
        partial(_encode_batch, common, endings, smoothing),
        "n_tokens bigint, log_counts double, units binary, rare array<string>, places array<int>",
    )
    passthrough_cols = texts.drop("text").columns
    encoded = store(
        texts.select(*passthrough_cols, encode("text").alias("s"))
        .select(*passthrough_cols, "s.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = encoded.select(
        "row", F.inline(F.arrays_zip("rare", "places")).alias("word", "place")
    )
    unit_override = F.when(F.col("unit") > endings, F.struct("place", "unit"))
    corrections = (
        join(rare, counts, "word")
        .repartition(
            "row"
        )  # A row's words span many tasks, so partial aggregation saves nothing.
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / smoothing + 1)).alias("credit"),
            F.collect_list(unit_override).alias("found"),
        )
    )
    encoded = encoded.withColumn("n_known", F.col("n_tokens") - F.size("places"))
    return encoded.join(corrections, "row", "left").select(
        *passthrough_cols,
        "units",
        "found",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("credit", F.lit(0.0))).alias("log_counts"),
    )


def _initialize_classes(
    bigrams: DataFrame,
    unit_buckets: np.ndarray,
    seed_units: np.ndarray,
    classes: int,
    sweeps: int,
) -> np.ndarray:
    """Compute initial classes by clustering a small matrix of `seed_units` and suffix buckets."""
    size = len(seed_units) + int(unit_buckets.max()) + 1
    groups = unit_buckets.astype(np.min_scalar_type(size))
    groups[1:] += len(seed_units)
    groups[seed_units] = 1 + np.arange(len(seed_units))
    coarse = exchange_classes(
        aggregate_bigrams_by_group(bigrams, groups, size), classes, sweeps
    )
    return coarse.astype(np.min_scalar_type(classes))[groups]


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, prefiltering with a histogram of the counts."""
    histogram = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
    min_count, num_selected = 1, 0
    for bits, num_words in sorted(histogram, reverse=True):
        if num_selected < limit:
            min_count = 2 ** (bits - 1)
            num_selected = num_selected + num_words
    ranked = counts.where(F.col("count") >= min_count).orderBy(F.desc("count"), "word")
    return ranked.limit(limit).toArrow().combine_chunks()


def _tokenize(texts: pa.Array) -> Words:
    words = Words.folded(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    return Words(vocabulary, words.ids.extended(1, len(words.vocabulary)))


def _build_hash_index(counts: pa.Table) -> pa.Table:
    """Sort words by `hash` once, to avoid building a hash table for every batch."""
    hashes = pa.array(hash_words(counts["word"].combine_chunks()))
    return counts.append_column("hash", hashes).sort_by("hash")


def _lookup_positions(words: pa.Array, index: pa.Table) -> np.ndarray:
    """Return each word's row in a `_build_hash_index` table, or -1 if it is not found.

    Hash matches are verified by comparing the words themselves.
    """
    if not len(index):
        return np.full(len(words), -1)
    hashes = hash_words(words)
    positions = np.empty(len(words), np.int64)
    order = np.argsort(hashes)
    positions[order] = np.searchsorted(index["hash"].to_numpy()[:-1], hashes[order])
    return np.where(
        pc.equal(index["word"].take(positions), words).to_numpy(), positions, -1
    )


def _lookup_classes(unit_classes: Broadcast, units: pa.Array) -> np.ndarray:
    return unit_classes.value[units.to_numpy()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            tokens = _tokenize(texts)
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": tokens.frequencies()}
            )


def _encode_batch(
    common: Broadcast, endings: int, smoothing: float, texts: pa.Array
) -> dict:
    tokens = _tokenize(texts)
    positions = _lookup_positions(tokens.vocabulary, common.value)
    counts, units = (
        np.append(common.value[x].to_numpy(), 0)[positions] for x in ("count", "unit")
    )
    units[positions < 0] = ending_units(
        endings, tokens.vocabulary.filter(positions < 0)
    )
    is_rare = tokens.look_up(positions < 0).values
    rare = tokens.ids.where(is_rare)
    return {
        "n_tokens": tokens.ids.lengths,
        "log_counts": tokens.look_up(np.log10(counts + smoothing)).sums(),
        "units": [row.tobytes() for row in tokens.look_up(units.astype(np.int32))],
        "rare": rare.holding(tokens.vocabulary.take(rare.values)),
        "places": rare.holding(np.flatnonzero(is_rare) - tokens.ids.offsets[rare.rows]),
    }


def _unpack_sequences(units: pa.Array, found: pa.Array) -> Ragged:
    values = np.frombuffer(bytearray().join(units.to_pylist()), np.int32)
    sequences = Ragged.from_lengths(values, text_bytes(units) // 4)
    overrides = found.flatten()
    starts = sequences.offsets[:-1].repeat(
        found.value_lengths().fill_null(0).to_numpy()
    )
    values[starts + overrides.field("place").to_numpy()] = overrides.field(
        "unit"
    ).to_numpy()
    return sequences


def _fill_rare_units(units: pa.Array, found: pa.Array) -> list[bytes]:
    return [row.tobytes() for row in _unpack_sequences(units, found)]


def _sum_transition_log_probs(
    unit_classes: Broadcast, steps: np.ndarray, units: pa.Array, found: pa.Array
) -> np.ndarray:
    sequences = _unpack_sequences(units, found)
    classes = unit_classes.value[sequences.values]
    return sequences.holding(steps[np.roll(classes, 1), classes]).sums()
