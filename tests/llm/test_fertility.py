"""Tests for quality rules: counts against SQL, fertility against tokenizers, and synthetic noise."""

import base64
import math
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken

from martkit.llm import jobs, plain_sql, vocabularies
from martkit.llm.documents import read_table
from martkit.llm.fertility import COUNT_COLUMNS, evaluate_quality, compute_text_metrics
from martkit.llm.vocabularies import Vocabulary, default_vocabularies
from tests.llm.corpus import run_reference_sql, documents, generate_text, words
from tests.support import assert_tables_equal, collect_by_key, collect_sorted_rows


@pytest.fixture(scope="module")
def both(spark):
    return default_vocabularies(spark)


def test_sample_counts_match_sql_and_filter_agrees_with_labels(spark, sample_dir):
    result = jobs.fertility_quality(spark, sample_dir)
    expected = run_reference_sql(
        plain_sql.BASE_QUALITY_COUNTS, read_table(spark, sample_dir, "documents")
    )
    assert_tables_equal(result.select(expected.column_names), expected)
    labeled_docs = result.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = labeled_docs.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.5


def test_counts_match_hand_computed_values(spark, both):
    eight_gram = "a b c d e f g h"
    texts = [
        f"{eight_gram} x {eight_gram}\n \n \n{eight_gram.upper()}",
        "é🙂 <b>|\nz\nz\nz\r\nz",
        "a " * 9,
    ]
    metrics = compute_text_metrics(documents(spark, texts), both)
    assert collect_sorted_rows(metrics, "doc_id", *COUNT_COLUMNS) == [
        (0, 25, 25, 0, 0, 16),
        (1, 6, 10, 3, 2, 0),
        (2, 9, 9, 0, 0, 9),
    ]


@pytest.mark.parametrize("name", vocabularies.DEFAULT_FILES)
def test_fertility_matches_full_text_tokenization(spark, name):
    path = Path(os.environ[vocabularies.TOKENIZER_DIR_ENV_VAR], name)
    text = f"It's 1234, {generate_text(1, 200, 'fr')} ꙮꙮ <|endoftext|> the end."
    if path.suffix == ".model":
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
        tokens = tokenizer.encode(text)
        n_byte_tokens = sum(map(tokenizer.is_byte, tokens))
    else:
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokenizer = tiktoken.Encoding(
            "test",
            pat_str=vocabularies.SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        tokens = tokenizer.encode_ordinary(f" {text}")
        n_byte_tokens = sum("\ufffd" in tokenizer.decode([token]) for token in tokens)
    [row] = compute_text_metrics(
        documents(spark, [text]), [Vocabulary(spark, path)]
    ).collect()
    token_probs = [count / len(tokens) for count in Counter(tokens).values()]
    assert row.chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(tokens)
    )
    assert (
        row.byte_fallback_share == pytest.approx(n_byte_tokens / len(tokens))
        and n_byte_tokens
    )
    assert row.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in token_probs)
    )


def test_uses_separate_band_per_language_or_script(spark, both):
    # Deliberately corrupted or atypical texts, mapped to their expected (rejection reason, band).
    cases = {
        ("#$ ".join(words("noise", 200)).upper(), "en"): ("short tokens", "lang:en"),
        (" ".join(word + "ꙮ" for word in words("bytes", 200)), "en"): (
            "byte fallback",
            "lang:en",
        ),
        (" international ".join(words("long", 200)), "en"): ("long tokens", "lang:en"),
        (generate_text("unlabelled", 200, "ru"), None): (None, "script:Cyrillic"),
        (generate_text("rare", 200, "ru"), "uk"): (None, "script:Cyrillic"),
        (" ".join(chr(0x4E00 + n) * 3 for n in range(50)), "zh"): (None, None),
        (generate_text("short", 19), "en"): ("base rules", "lang:en"),
    }
    baseline_rows = [
        (generate_text(n, 200, lang), lang) for n in range(15) for lang in ("en", "ru")
    ]
    docs = documents(
        spark, [(n, *row) for n, row in enumerate([*cases, *baseline_rows])]
    )
    result = collect_by_key(evaluate_quality(docs, both), "doc_id")
    assert [(result[n].reason, result[n].band) for n in range(len(cases))] == list(
        cases.values()
    )
    assert all(row.kept for n, row in result.items() if n >= len(cases))


def test_handles_edge_case_rows(odd_docs, both):
    assert collect_sorted_rows(
        evaluate_quality(odd_docs, both), "doc_id", "n_words", "kept"
    ) == [
        (None, 0, False),
        (None, 80, True),
        *[(n, 0, False) for n in (1, 2, 3)],
        (4, 3, False),
        (5, 400_000, True),
        *[(n, 80, True) for n in (6, 6, 7)],
        *[(8, 70, True)] * 2,
    ]


def test_handles_empty_table(no_docs, both):
    assert collect_sorted_rows(evaluate_quality(no_docs, both)) == []
