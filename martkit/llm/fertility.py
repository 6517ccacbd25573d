"""Text quality rules based on tokenizer fertility.

Public vocabularies are trained on ordinary text, so low-quality text tokenizes differently: all-caps
text and symbol noise produce many short tokens, corrupt encodings fall back to bytes, and repetition
has low token entropy. Typical values vary by language, so each gets thresholds from its own quartiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import CHUNK_BYTES, make_batch_udf
from martkit.llm.documents import string
from martkit.llm.ragged import Ragged, window_coverage_mask
from martkit.llm.vocabularies import Vocabulary
from martkit.llm.words import Words
from martkit.operators.joins import join
from martkit.sources.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

# Unicode scripts that get their own thresholds; all others are grouped under "Other".
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Katakana",
    "Latin",
    "Tamil",
    "Telugu",
    "Thai",
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_COLUMNS = (
    "chars_per_token",
    "byte_fallback_share",
    "token_entropy",
    "evenness",
)
# Entropy initially grows with text length. Evenness normalizes it by the text's maximum possible
# entropy, assuming at most this many distinct tokens.
EVENNESS_TOKENS = 128


@dataclass(frozen=True)
class FertilityThresholds:
    """The allowed deviation of a text from the medians of its language or script.

    Bounds on characters per token are in interquartile ranges, with the IQR floored at
    `least_spread` times the median. Metrics are noisier for texts under `steady_words` words, so
    their bounds widen by sqrt(`steady_words` / word count). The byte fallback share may exceed its
    median by a fixed amount, and evenness may drop to a fixed fraction of its median.
    """

    shorter_tokens: float = 3.0
    longer_tokens: float = 8.0
    least_spread: float = 0.025
    steady_words: int = 200
    extra_byte_fallback: float = 0.1
    least_evenness: float = 0.6
    min_documents: int = 10


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Return `doc_id`, `lang`, the dominant `script` and these metrics for each row's full text.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by 8-grams that occur more than once in the text;
    - `chars_per_token`, `byte_fallback_share`, `token_entropy` (in bits) and `evenness`: averaged
      over the vocabularies, ignoring whitespace, and null if there are no words.
    """
    fields = [f"{name} bigint" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in FERTILITY_COLUMNS
    ]
    metrics_udf = make_batch_udf(
        partial(_measure, vocabularies),
        ", ".join(["script string", *fields]),
        chunk_bytes=2 * CHUNK_BYTES,
    )
    metrics = docs.select(
        "doc_id", string("lang"), metrics_udf(string("text")).alias("m")
    )
    return metrics.select("doc_id", "lang", "m.*")


def compute_fertility_baselines(metrics: DataFrame, min_documents: int) -> DataFrame:
    """Compute medians for each `band` (language or script) with enough texts passing the base rules.

    `spread` is the interquartile range of characters per token. Duplicates count once. Metrics are
    rounded first, so each quantile holds only a few thousand values in memory, regardless of how
    many texts a language has.
    """
    valid_metrics = metrics.where(~_fails_base_rules()).drop("doc_id").distinct()
    quartiles = F.percentile(F.round("chars_per_token", 2), [0.25, 0.75])
    baseline = F.struct(
        *[F.median(F.round(name, 2)).alias(name) for name in FERTILITY_COLUMNS],
        (quartiles[1] - quartiles[0]).alias("spread"),
    )
    return (
        valid_metrics.withColumn(
            "band", F.explode(F.array(_band_key("lang"), _band_key("script")))
        )
        .groupBy("band")
        .agg(F.count("*").alias("documents"), baseline.alias("typical"))
        .where(F.col("band").isNotNull() & (F.col("documents") >= min_documents))
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    thresholds: FertilityThresholds = FertilityThresholds(),
) -> DataFrame:
    """Compute each row's metrics with `compute_text_metrics` and flag whether it is `kept`.

    `base_failed` texts have under 20 words, or over 30% of their words in repeats. Other texts are
    compared with the `band` of their language, falling back to their script if it is null or rare.
    `reason` names the first failed check. A text whose script is also rare has no band and is kept.

    Null and blank texts have counts of 0 and fail the base rules. Each row is evaluated separately,
    even if its id is null or duplicated. Other columns are ignored, and an empty input gives an
    empty result.
    """
    metrics = materialize(compute_text_metrics(docs, vocabularies))
    baselines = materialize(
        compute_fertility_baselines(metrics, thresholds.min_documents)
    )
    for band_column in ("lang", "script"):
        baseline_lookup = baselines.select(
            "band", F.struct("band", "typical.*").alias(f"of_{band_column}")
        )
        metrics = join(
            metrics.withColumn("band", _band_key(band_column)),
            baseline_lookup,
            "band",
            "left",
        )
    baseline = F.coalesce("of_lang", "of_script")
    length_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(thresholds.steady_words), "n_words"), F.lit(1.0))
    )
    iqr = F.greatest(
        baseline["spread"], thresholds.least_spread * baseline["chars_per_token"]
    )
    deviation = F.try_divide(
        F.col("chars_per_token") - baseline["chars_per_token"], iqr * length_factor
    )
    excess_fallback = F.col("byte_fallback_share") - baseline["byte_fallback_share"]
    reason = (
        F.when(_fails_base_rules(), "base rules")
        .when(excess_fallback > thresholds.extra_byte_fallback, "byte fallback")
        .when(deviation < -thresholds.shorter_tokens, "short tokens")
        .when(deviation > thresholds.longer_tokens, "long tokens")
        .when(
            F.col("evenness") < thresholds.least_evenness * baseline["evenness"],
            "low entropy",
        )
    )
    return metrics.select(
        "doc_id",
        *COUNT_COLUMNS,
        _fails_base_rules().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        baseline["band"].alias("band"),
        *FERTILITY_COLUMNS,
    )


def _band_key(band_column: str) -> Column:
    return F.concat(F.lit(f"{band_column}:"), band_column)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _measure(vocabularies: Sequence[Vocabulary], texts: pa.Array) -> dict:
    words = Words.of(texts)
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    char_counts = words.look_up(pc.utf8_length(words.vocabulary).to_numpy()).sums()
    means = np.mean(
        [
            _compute_fertility(words, char_counts, vocabulary)
            for vocabulary in vocabularies
        ],
        axis=0,
    )
    return {
        "script": _dominant_script(words),
        "n_words": words.ids.lengths,
        "word_chars": char_counts,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: pa.array(mean, mask=char_counts == 0)
            for name, mean in zip(FERTILITY_COLUMNS, means)
        },
    }


def _compute_fertility(
    words: Words, char_counts: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    tokens_by_word = vocabulary.encode(words.vocabulary.to_numpy(zero_copy_only=False))
    tokens_by_position = tokens_by_word.take(words.ids.values)
    tokens = Ragged(
        tokens_by_position.values, tokens_by_position.offsets[words.ids.offsets]
    )
    n_tokens = np.maximum(tokens.lengths, 1)
    unique_tokens, counts = tokens.counted()
    n_byte_tokens = unique_tokens.holding(
        counts * vocabulary.is_raw_bytes[unique_tokens.values]
    ).sums()
    entropy = (
        np.log2(n_tokens)
        - unique_tokens.holding(counts * np.log2(counts)).sums() / n_tokens
    )
    evenness = np.minimum(entropy / np.log2(np.clip(n_tokens, 2, EVENNESS_TOKENS)), 1)
    return [char_counts / n_tokens, n_byte_tokens / n_tokens, entropy, evenness]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count words in repeated n-grams, prefiltering by hash and checking the candidates exactly."""
    ngram_hashes = words.hashes().window_hashes(REPEAT_WINDOW)
    repeat_counts = np.zeros(len(ngram_hashes), np.int64)
    for row in np.flatnonzero(ngram_hashes.distinct().lengths < ngram_hashes.lengths):
        word_ids = words.ids.take(np.array([row]))
        ngram_ids = word_ids.window_numbers(REPEAT_WINDOW).values
        starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        repeat_counts[row] = window_coverage_mask(
            starts, REPEAT_WINDOW, len(word_ids.values)
        ).sum()
    return repeat_counts


def _dominant_script(words: Words) -> pa.Array:
    """Return each text's script with the most characters, classifying words by first character."""
    names = (*SCRIPTS, "Other")
    pattern = regex.compile(
        "|".join(rf"(\p{{Script={name}}})" for name in SCRIPTS) + "|()"
    )
    first_chars = pc.utf8_slice_codeunits(words.vocabulary, 0, 1).dictionary_encode()
    script_ids = [
        pattern.match(char).lastindex - 1 for char in first_chars.dictionary.to_pylist()
    ]
    scripts = words.look_up(
        np.array(script_ids, np.int64)[first_chars.indices.to_numpy()]
    )
    lengths = words.look_up(pc.utf8_length(words.vocabulary).to_numpy()).values
    bins = scripts.rows * len(names) + scripts.values
    char_counts = np.bincount(bins, lengths, len(scripts) * len(names)).reshape(
        -1, len(names)
    )
    return pc.take(
        names, pa.array(char_counts.argmax(axis=1), mask=scripts.lengths == 0)
    )
