"""Tests for the class-based language model: clustering, probabilities and held-out perplexity."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import jobs, plain_sql
from martkit.llm.class_model import (
    END_TOKEN,
    ending_units,
    fit_class_model,
    score_documents,
)
from martkit.llm.documents import read_table
from martkit.llm.exchange import aggregate_bigrams_by_class, exchange_classes
from tests.llm.corpus import run_reference_sql, documents, split
from tests.support import assert_tables_equal, collect_sorted_rows

PARTS_OF_SPEECH = (
    "the a this",
    "red big old wet",
    "dog cat cow hen fox",
    "runs sleeps eats",
)


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(part.split()) for part in PARTS_OF_SPEECH * count)


TRAINING_TEXTS = [generate_sentences(n, 12) for n in range(30)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model that joins most word counts instead of broadcasting them, as on a large corpus."""
    return fit_class_model(
        documents(spark, TRAINING_TEXTS), classes=6, endings=3, broadcast_words=4
    )


def test_sample_scores_match_sql_and_outperform_unigram_model(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    result = jobs.class_perplexity(spark, sample_dir)
    expected = run_reference_sql(
        plain_sql.UNIGRAM_SCORES, docs, crc32=lambda text: zlib.crc32(text.encode())
    )
    assert_tables_equal(result.drop("score", "perplexity"), expected)
    held_out = result.where("held_out").toPandas()
    assert len(held_out) > 50 and (held_out.score > held_out.base_score).mean() > 0.8


def test_exchange_converges_to_local_optimum():
    sequence = np.random.default_rng(1).zipf(1.5, 3000) % 14
    bigrams = np.zeros((14, 14), np.int64)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(classes: np.ndarray) -> float:
        class_bigrams = aggregate_bigrams_by_class(bigrams, classes, 4)
        sums = [
            sum(n * math.log(n) for n in x.ravel() if n)
            for x in (class_bigrams, class_bigrams.sum(axis=1))
        ]
        return sums[0] - 2 * sums[1]

    fitted_classes = exchange_classes(bigrams, 4, sweeps=50)
    assert log_likelihood(fitted_classes) > log_likelihood(
        exchange_classes(bigrams, 4, sweeps=0)
    )
    for word in range(1, 14):
        for target in (1, 2, 3):
            candidate = np.where(np.arange(14) == word, target, fitted_classes)
            assert log_likelihood(candidate) <= log_likelihood(fitted_classes) + 1e-5


def test_classes_separate_parts_of_speech(model):
    classes = dict(model.word_classes().select("word", "word_class").collect())
    classes_per_part = [
        {classes[word] for word in part.split()} for part in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes_per_part)) == len(set().union(*classes_per_part))


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{prefix}{n}ing" for n in range(1200)] for prefix in "nv")
    texts = [f"the {noun} is {verb} now" for noun, verb in zip(nouns, verbs)]
    model = fit_class_model(documents(spark, texts * 5 + texts[:500]), classes=6)
    classes = dict(model.word_classes().select("word", "word_class").collect())
    assert {classes[word] for word in nouns}.isdisjoint(classes[word] for word in verbs)


def test_classes_fitted_from_bigram_table_are_locally_optimal(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 60) % 12) for _ in range(20)]
    model = fit_class_model(
        documents(spark, texts),
        4,
        1,
        endings=1,
        sweeps=50,
        broadcast_words=3,
        seed_words=0,
    )
    fitted_classes = dict(model.word_classes().select("word", "word_class").collect())
    tokens = [token for text in texts for token in [*split(text), END_TOKEN]]

    def log_likelihood(classes: dict) -> float:
        sequence = [classes[token] for token in tokens]
        ngram_counts = Counter(pairwise([0, *sequence])), Counter(sequence)
        sums = [
            sum(n * math.log(n) for n in counts.values()) for counts in ngram_counts
        ]
        return sums[0] - 2 * sums[1]

    candidates = [
        fitted_classes | {word: target}
        for word in fitted_classes
        if word != END_TOKEN
        for target in (1, 2, 3)
    ]
    assert max(map(log_likelihood, candidates)) <= log_likelihood(fitted_classes) + 1e-5


def test_score_is_sum_of_normalized_log_probabilities(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split(text), END_TOKEN]
    )
    units = dict(model.counts.select("word", "unit").collect())

    def get_unit(word: str) -> int:
        return units.get(word, ending_units(model.endings, pa.array([word]))[0])

    def bigram_probability(prev_word: str, word: str) -> float:
        prev_class, word_class = model.unit_classes.value[
            [get_unit(prev_word), get_unit(word)]
        ]
        return (
            model.transitions[prev_class, word_class]
            * (counts[word] + 0.1)
            / model.class_masses[word_class]
        )

    oov_words = {get_unit(word): word for word in map(str, range(50))}.values()
    assert sum(
        bigram_probability("red", word) for word in [*counts, *oov_words]
    ) == pytest.approx(1)

    texts = [
        generate_sentences(99, 3),
        " ".join(reversed(split(generate_sentences(99, 3)))),
        "The zebra RUNS",
        None,
    ]
    result = collect_sorted_rows(
        score_documents(documents(spark, texts), model), "doc_id", "n_known", "score"
    )
    expected = [
        sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *split(text), END_TOKEN])
        )
        for text in texts
    ]
    assert [score for *_, score in result] == pytest.approx(expected)
    assert [n_known for _, n_known, _ in result] == [13, 13, 3, 1]
    assert expected[0] > expected[1] + 10


def test_handles_edge_case_rows(odd_docs, odd_rows):
    result = score_documents(odd_docs, fit_class_model(odd_docs, sweeps=1))
    expected_counts = Counter(
        (row[0], *[len(split(row[1])) + 1] * 2) for row in odd_rows
    )
    assert (
        Counter(collect_sorted_rows(result, "doc_id", "n_tokens", "n_known"))
        == expected_counts
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(result, "score")
    )


def test_handles_empty_training_set(spark, no_docs):
    model = fit_class_model(no_docs)
    [row] = score_documents(documents(spark, ["two words"]), model).collect()
    assert (model.tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert row.base_score == pytest.approx(0) and -math.inf < row.score < 0
    assert collect_sorted_rows(score_documents(no_docs, model)) == []
