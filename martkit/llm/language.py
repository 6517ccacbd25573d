"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import make_batch_udf, iter_chunks, aggregate_counts
from martkit.llm.documents import string
from martkit.llm.ragged import HASH_BASE, Ragged
from martkit.llm.words import Words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
# Together with BUCKET_BITS, this caps the broadcast matrix at 64 MB.
MAX_LANGUAGES = 256
MIN_SCORE = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: sorted languages, their log priors and per-bucket log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and its posterior probability `score` for the full text.

        The posterior includes a background class with a uniform n-gram distribution, so text in an
        unknown script scores near 0. Text that is null or has no letters is `und` with score 0, as
        is all text if the model has no languages. Ties go to the first language.
        """
        predict_batch = partial(
            _predict, self.languages, self.log_priors, self.log_probabilities
        )
        return make_batch_udf(predict_batch, "lang_pred string, score double")(
            text.cast("string")
        )


def fit_language_identifier(
    train_docs: DataFrame, smoothing: float = 0.1
) -> LanguageIdentifier:
    """Fit the model on the n-grams of every `text` with a `lang`. Duplicate rows all count."""
    examples = train_docs.select(string("lang"), string("text")).dropna()
    language_counts = sorted(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(language for language, _ in language_counts)
    doc_counts = np.array([count for _, count in language_counts])
    shape = (len(languages), 2**BUCKET_BITS)
    counts = (
        aggregate_counts(examples, shape, partial(_count_ngrams, languages)) + smoothing
    )
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    log_probs_bc = train_docs.sparkSession.sparkContext.broadcast(log_probs)
    return LanguageIdentifier(
        languages, np.log(doc_counts / doc_counts.sum()), log_probs_bc
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, regardless of id or other columns."""
    predictions = docs.select(
        "doc_id", identifier.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score` for a known language, unchanged.

    Texts that are null or have no letters are always dropped. An empty model keeps all other rows.
    """
    docs_with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    if not identifier.languages:
        return docs_with_letters
    return docs_with_letters.where(
        identifier.predict(F.col("text"))["score"] >= min_score
    )


def _tokenize_letters(texts: pa.Array) -> Words:
    return Words.of(texts).reduced_to(r"\pL\pM")


def _hash_ngrams(vocabulary: pa.Array) -> list[Ragged]:
    """Return a sparse matrix per n-gram length with the hash buckets of each space-padded word."""
    padded_text = "".join(
        f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_chars = Ragged.from_lengths(
        code_points, pc.utf8_length(vocabulary).to_numpy() + 2
    )
    hashes = np.zeros(len(code_points), np.uint64)
    ngrams = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        next_chars = code_points[length - 1 :]
        hashes = (hashes[: len(next_chars)] ^ next_chars) * np.uint64(HASH_BASE)
        starts = word_chars.window_starts(length)
        ngrams.append(
            starts.holding((hashes[starts.values] >> 64 - BUCKET_BITS).view(np.int64))
        )
    return ngrams


def _count_ngrams(
    languages: tuple[str, ...], counts: np.ndarray, batch: pa.RecordBatch
) -> None:
    for language in batch["lang"].unique():
        bucket_counts = counts[languages.index(language.as_py())]
        for texts in iter_chunks(
            batch["text"].filter(pc.equal(batch["lang"], language))
        ):
            words = _tokenize_letters(texts)
            frequencies = words.frequencies()
            for buckets in _hash_ngrams(words.vocabulary):
                np.add.at(
                    bucket_counts,
                    buckets.values,
                    np.repeat(frequencies, buckets.lengths),
                )


def _predict(
    languages: tuple[str, ...],
    log_priors: np.ndarray,
    matrix: Broadcast,
    texts: pa.Array,
) -> dict:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = _tokenize_letters(texts)
    ngrams = _hash_ngrams(words.vocabulary)

    def log_likelihood(log_probs: np.ndarray) -> np.ndarray:
        return words.look_up(
            sum(buckets.holding(log_probs[buckets.values]).sums() for buckets in ngrams)
        ).sums()

    log_joint = (
        np.column_stack([log_likelihood(row) for row in matrix.value]) + log_priors
    )
    log_uniform = -words.look_up(
        sum(buckets.lengths for buckets in ngrams)
    ).sums() * np.log(2**BUCKET_BITS)
    # Each character is counted once per n-gram length, so scale down to avoid overconfidence.
    logits = (
        np.column_stack([log_joint, log_uniform + log_priors.min()]) / MAX_NGRAM_LENGTH
    )
    posterior = np.exp(logits[:, :-1].max(axis=1) - np.logaddexp.reduce(logits, axis=1))
    has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return {
        "lang_pred": pc.if_else(
            has_letters, pc.take(languages, log_joint.argmax(axis=1)), UNDETERMINED
        ),
        "score": pc.if_else(has_letters, posterior, 0.0),
    }
