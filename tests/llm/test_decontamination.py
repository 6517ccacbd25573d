"""Tests for greedy string tiling against brute force, and for detecting injected benchmark items."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.llm.decontamination import (
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
)
from martkit.llm.tiling import greedy_tiles
from martkit.operators.frames import literal_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import collect_by_key, collect_sorted_rows


def items(spark, rows):
    return literal_rows(spark, rows, "item_id bigint, text string")


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        matches = [(0, 0, 0)]
        for i, j in product(range(len(item)), range(len(doc))):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]:
                n += 1
            matches.append((-n, i, j))
        neg_length, i, j = min(matches)
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], doc[j : j - neg_length] = [None] * -neg_length, [
            ...
        ] * -neg_length


TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=30)


@settings(deadline=None, database=None, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    tiles = greedy_tiles(np.array(item, np.int64), np.array(doc, np.int64), min_match)
    assert tiles == brute_force_tiles(item, doc, min_match)


def test_tiling_scales_to_long_repetitive_texts():
    assert greedy_tiles(np.ones(200, np.int64), np.ones(400_000, np.int64), 4) == [
        (0, 0, 200)
    ]
    item = np.tile([1, 1, 1, 1, 2], 500)
    doc = np.tile([1, 1, 1, 1, 3], 80_000)
    assert greedy_tiles(item, doc, 4) == [
        (start, start, 4) for start in range(0, 2500, 5)
    ]


def test_detects_reordered_reformatted_and_partial_copies(spark):
    item = words("item", 40)
    chunks = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f"{generate_text(1, 400_000)} {' '.join(item)}",
        " filler ".join(reversed(chunks)),
        ",\n".join(item).upper(),
        " ".join(item[:20]),
        " ".join(item[:19]),
        " filler ".join([" ".join(item[:10])] * 4),
        " ".join(reversed(item)),
    ]
    benchmark = items(
        spark,
        [(7, " ".join(item)), (3, " ".join(item)), (4, generate_text("unused", 30))],
    )
    result = collect_by_key(
        detect_contamination(documents(spark, texts), benchmark), "doc_id"
    )
    assert [result[n].coverage for n in range(7)] == [1, 1, 1, 0.5, 0, 0, 0]
    assert [result[n].contaminated for n in range(7)] == [True] * 4 + [False] * 3
    assert (result[0].item_id, result[0].n_items, *result[0].tiles[0]) == (
        3,
        2,
        0,
        400_000,
        40,
    )
    assert len(result[1].tiles) == 8


@pytest.mark.usefixtures("as_on_a_cluster")
def test_templated_items_match_all_pairs_tiling(spark):
    rng = random.Random(4)
    template = words("template", 9)
    item_tokens = [template + words(n, rng.randint(3, 20)) for n in range(24)]
    doc_tokens = [
        rng.choice([template, []])
        + ["x"]
        + rng.choice(item_tokens)[rng.randint(5, 14) :]
        for _ in range(30)
    ]
    matches = find_benchmark_matches(
        documents(spark, map(" ".join, doc_tokens)),
        items(spark, enumerate(map(" ".join, item_tokens))),
    )
    coverages = [
        (
            doc_id,
            item_id,
            sum(tile[2] for tile in brute_force_tiles(item, doc, 4)) / len(item),
        )
        for (doc_id, doc), (item_id, item) in product(
            enumerate(doc_tokens), enumerate(item_tokens)
        )
    ]
    expected = [row for row in coverages if row[2] >= 0.5]
    assert (
        len(expected) > 30
        and collect_sorted_rows(matches, "doc_id", "item_id", "coverage") == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_flags_all_duplicates_of_contaminated_document(spark):
    leaked_text = generate_text("leak", 30)
    text = F.when(
        F.col("id") % 3 == 0, f"{generate_text(1, 20)} {leaked_text}"
    ).otherwise(generate_text(2, 50))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    result = detect_contamination(docs, items(spark, [(1, leaked_text)]))
    counts = result.groupBy(F.col("doc_id") % 3 == 0, "n_items", "coverage").count()
    assert collect_sorted_rows(counts) == [(False, 0, 0, 40_000), (True, 1, 1, 20_000)]


def test_handles_edge_case_rows(spark, odd_docs):
    leaked_text = generate_text("other", 70, "fr")
    rows = [
        (None, leaked_text),
        (None, leaked_text),
        (1, None),
        (2, ""),
        (3, "12 34"),
        (3, generate_text("twice", 80)),
    ]
    benchmark = with_conflicting_columns(items(spark, rows))
    result = detect_contamination(odd_docs, benchmark)
    assert result.count() == 12
    contaminated_rows = collect_sorted_rows(
        result.where("contaminated"), "doc_id", "item_id", "n_items"
    )
    assert contaminated_rows == [
        (None, 3, 1),
        (6, 3, 1),
        (6, 3, 1),
        (7, 3, 1),
        (8, None, 1),
    ]
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert [n for (n,) in collect_sorted_rows(clean_docs, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        8,
    ]


def test_handles_empty_tables(spark, no_docs):
    text = generate_text(1, 30)
    assert (
        collect_sorted_rows(detect_contamination(no_docs, items(spark, [(1, text)])))
        == []
    )
    result = detect_contamination(documents(spark, [text]), items(spark, []))
    assert collect_sorted_rows(result, "doc_id", "contaminated") == [(0, False)]
