"""Tests for language identification: held-out accuracy, posterior scores and non-linguistic text."""

import math
from collections import Counter

import pytest

from martkit.llm import jobs, language
from martkit.llm.documents import read_table
from martkit.llm.language import (
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from martkit.llm.ragged import HASH_BASE
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import get_executed_plan, collect_by_key, collect_sorted_rows

EXAMPLES = [
    (n, generate_text(n, 300, lang), lang)
    for n, lang in enumerate([*SYLLABLES, "en"] * 3)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(documents(spark, EXAMPLES))


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out = (
        jobs.language_id(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert len(held_out) > 150 and held_out.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.99


def buckets(text: str) -> list[int]:
    bucket_ids = []
    for word in (f" {word} " for word in text.split()):
        for start in range(len(word)):
            ngram_hash = 0
            for character in word[start : start + language.MAX_NGRAM_LENGTH]:
                ngram_hash = (ngram_hash ^ ord(character)) * HASH_BASE % 2**64
                bucket_ids.append(ngram_hash >> 64 - language.BUCKET_BITS)
    return bucket_ids


def test_score_matches_naive_bayes_posterior(spark, identifier):
    text = "ou an"
    n_buckets = 2**language.BUCKET_BITS
    joint_scores = {}
    for lang in SYLLABLES:
        lang_examples = [example for _, example, label in EXAMPLES if label == lang]
        counts = Counter(buckets(" ".join(lang_examples)))
        likelihoods = [
            (counts[b] + 0.1) / (counts.total() + 0.1 * n_buckets)
            for b in buckets(text)
        ]
        joint_scores[lang] = (
            len(lang_examples) / len(EXAMPLES) * math.prod(likelihoods)
        ) ** 0.25
    background_score = (0.25 * n_buckets ** -len(buckets(text))) ** 0.25
    [row] = identify_languages(documents(spark, [text]), identifier).collect()
    assert row.lang_pred == max(joint_scores, key=joint_scores.get)
    posterior = max(joint_scores.values()) / (
        sum(joint_scores.values()) + background_score
    )
    assert row.score == pytest.approx(posterior, rel=1e-4) and row.score < 0.999


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark, identifier):
    texts = [
        generate_text("x", 3000, "fr") + " " + generate_text("y", 9000, "ru"),
        generate_text("z", 40, "fr").upper(),
        "天地玄黄 宇宙洪荒 日月盈昃 辰宿列张",
    ]
    docs = documents(spark, texts)
    result = collect_by_key(identify_languages(docs, identifier), "doc_id")
    assert (result[0].lang_pred, result[1].lang_pred) == ("ru", "fr")
    assert result[2].lang_pred in SYLLABLES and result[2].score < 0.01
    assert collect_sorted_rows(drop_unidentified(docs, identifier), "doc_id") == [
        (0,),
        (1,),
    ]
    assert "Exchange" not in get_executed_plan(drop_unidentified(docs, identifier))


def test_handles_edge_case_rows(odd_docs):
    identifier = fit_language_identifier(odd_docs)
    result = identify_languages(odd_docs, identifier)
    assert collect_sorted_rows(result.where("lang_pred = 'und'")) == [
        (n, "und", 0) for n in (None, 1, 2, 3, 4)
    ]
    assert collect_sorted_rows(result.where("doc_id = 8"), "lang_pred") == [
        ("en",),
        ("fr",),
    ]
    identified_docs = drop_unidentified(odd_docs, identifier)
    assert identified_docs.columns == odd_docs.columns
    assert [n for (n,) in collect_sorted_rows(identified_docs, "doc_id")] == [
        None,
        5,
        6,
        6,
        7,
        8,
        8,
    ]


def test_handles_empty_training_set(spark, no_docs):
    identifier = fit_language_identifier(no_docs)
    docs = documents(spark, ["words", "123"])
    assert collect_sorted_rows(identify_languages(docs, identifier)) == [
        (0, "und", 0),
        (1, "und", 0),
    ]
    assert collect_sorted_rows(drop_unidentified(docs, identifier), "doc_id") == [(0,)]
    assert collect_sorted_rows(identify_languages(no_docs, identifier)) == []


def test_raises_on_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_identifier(
            documents(spark, [(n, "a", str(n)) for n in range(300)])
        )
