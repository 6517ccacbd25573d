"""Tests for URL parsing, rule matching and the URL classifier. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from martkit.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, judge_urls
from martkit.operators.frames import literal_rows
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import get_executed_plan, collect_sorted_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked only for "casino" in the host or "pills" in the path."""
    rng, rows = random.Random(seed), []
    for name, topic in zip(words(seed, count), words(-seed, count), strict=True):
        cases = [
            (f"http://{name}-casino.test/{topic}", True),
            (f"http://{name}.test/buy-pills/{topic}", True),
            (f"http://{name}.test/{topic}-casino.html", False),
            (f"http://{name}.test/{topic}", False),
        ]
        rows.append(rng.choice(cases))
    return rows


def pages(spark, urls):
    return literal_rows(spark, enumerate(urls), "page_id bigint, url string")


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, False), ("http://unlabelled.test/", None)]
    training_df = literal_rows(
        spark, generate_labelled_urls(1, 300) + rows_with_nulls, LABELLED_URL_SCHEMA
    )
    return fit_url_model(with_conflicting_columns(training_df))


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark, model):
    urls, labels = zip(*generate_labelled_urls(2, 200))
    result = judge_urls(pages(spark, urls), model)
    predictions = [
        verdict == BLOCK
        for _, verdict in collect_sorted_rows(result, "page_id", "verdict")
    ]
    assert sum(a == b for a, b in zip(predictions, labels, strict=True)) >= 196
    range_df = spark.range(3).selectExpr("id AS page_id", "string(id) AS url")
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(judge_urls(range_df, model, RULES))
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "https://WWW.Example.COM/en/A?b=/c#d": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/x\ny": ("É.com:80", "/x\ny", None),
        "a/b://com/c://d": ("com", "/c://d", "com/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result = collect_sorted_rows(judge_urls(pages(spark, cases), model, RULES))
    assert [row[1:4] for row in result] == list(cases.values())
    assert [row[4] for row in result[:5]] == [ALLOW, ALLOW, BLOCK, ALLOW, ALLOW]
    assert {row[4] for row in result} == {ALLOW, BLOCK}


def test_rule_overrides_model_on_edge_case_rows(spark, model):
    urls = ["http://the-casino.com/x"] * 2 + ["http://the-casino.test/" + "x" * 300_000]
    df = with_conflicting_columns(pages(spark, urls)).withColumn("page_id", F.lit(None))
    result = judge_urls(df, model, RULES).where("block_probability > 0.5")
    assert collect_sorted_rows(result, "page_id", "verdict") == [
        (None, ALLOW),
        (None, ALLOW),
        (None, BLOCK),
    ]


def test_empty_tables(spark, model):
    assert collect_sorted_rows(judge_urls(pages(spark, []), model, RULES)) == []
    untrained_model = fit_url_model(literal_rows(spark, [], LABELLED_URL_SCHEMA))
    result = judge_urls(pages(spark, ["http://a.test/"]), untrained_model)
    assert collect_sorted_rows(result, "verdict", "block_probability") == [(ALLOW, 0.5)]
