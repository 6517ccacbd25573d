"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from martkit.llm import jobs, linking, plain_sql
from martkit.llm.documents import read_table
from martkit.llm.minhash import MinHash
from martkit.llm.near_duplicates import (
    SequentialTest,
    similarity_posterior,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    replace_random_words,
    run_reference_sql,
    brute_force_components,
    documents,
    generate_text,
)
from tests.support import assert_tables_equal, collect_sorted_rows


def test_sample_groups_match_sql(spark, sample_dir):
    expected = run_reference_sql(
        plain_sql.NEAR_DUPLICATE_GROUPS, read_table(spark, sample_dir, "documents")
    )
    assert False in expected["kept"].to_pylist()
    assert_tables_equal(jobs.near_dedup(spark, sample_dir), expected)


def test_threshold_boundary_transitive_matches_and_short_texts(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(f"w{n}" for n in range(start, end))

    texts = [
        *(
            make_text(0, 22),
            make_text(0, 19),
        ),  # 17 of 20 shingles: exactly at the threshold
        *(
            make_text(100, 121),
            make_text(100, 118),
        ),  # 16 of 19: just below the threshold
        *(
            make_text(200, 300),
            make_text(207, 307),
            make_text(214, 314),
        ),  # First and last match only transitively
        *("Two  Words", "two\nwords", "two", "É", "é", "a a a a a a", "A A A"),
    ]
    groups = near_duplicate_groups(documents(spark, texts), jobs.NEAR_DUPLICATE_MINHASH)
    _, shingle_counts, component_ids = zip(
        *collect_sorted_rows(groups, "doc_id", "n_shingles", "component_id")
    )
    assert component_ids == (0, 0, 2, 3, 4, 4, 4, 7, 7, 9, 10, 11, 12, 12)
    assert shingle_counts == (20, 17, 19, 16, 98, 98, 98, 1, 1, 1, 1, 1, 1, 1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force_when_large_bucket_spans_many_tiles(spark):
    base_text = generate_text("crowd", 150)
    large_group = [base_text] * 20 + [
        replace_random_words(base_text, n, 1) for n in range(60)
    ]
    # These share LSH buckets with the large group, but each matches only its own edited copy.
    outliers = [replace_random_words(base_text, n, 7) for n in range(100, 125)]
    texts = (
        large_group
        + outliers
        + [replace_random_words(text, 200 + n, 2) for n, text in enumerate(outliers)]
    )
    random.Random(1).shuffle(texts)
    coarse_minhash = MinHash(band_rows=1, miss_probability=1e-4)
    groups = near_duplicate_groups(
        documents(spark, texts), coarse_minhash, block_shingles=2000
    )
    expected = brute_force_components(dict(enumerate(texts)), 5, "0.8")
    assert 20 < len(set(expected.values())) < 40
    assert dict(collect_sorted_rows(groups, "doc_id", "component_id")) == expected


def test_skips_pairwise_comparison_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    template = generate_text("template", 100)
    remaining_counts = []
    remaining_tiles = linking._remaining_tiles

    def remaining_tiles_spy(members, block_shingles):
        remaining_counts.append(remaining_tiles(members, block_shingles).count())
        return remaining_tiles(members, block_shingles)

    monkeypatch.setattr(linking, "_remaining_tiles", remaining_tiles_spy)
    docs = documents(spark, [f"{template} {generate_text(n, 20)}" for n in range(300)])
    groups = near_duplicate_groups(docs, block_shingles=5000)
    assert groups.where("kept").count() == 300 and remaining_counts == [0]


def test_uses_minimum_bands_for_target_recall():
    minhash = MinHash(threshold=0.85, band_rows=7, miss_probability=1e-6)
    assert (1 - 0.85**7) ** minhash.bands <= 1e-6 < (1 - 0.85**7) ** (minhash.bands - 1)


def test_posterior_matches_beta_density_integral():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**25 * (1 - similarity) ** 7
    integral = density[similarity >= 0.8].sum() / density.sum()
    assert similarity_posterior(0.8, 25, 32) == pytest.approx(integral, rel=1e-3)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash, rng = MinHash(), np.random.default_rng(3)
    sequential_test = SequentialTest.plan(minhash, batch=32, miss_probability=1e-6)

    def count_unpruned_pairs(similarity: float) -> int:
        mismatches = rng.random((20_000, minhash.length)) >= similarity
        return len(
            sequential_test.survivors(np.zeros(minhash.length, bool), mismatches)
        )

    assert (count_unpruned_pairs(0.8), count_unpruned_pairs(0.45)) == (20_000, 0)


def test_handles_edge_case_rows(odd_docs):
    assert collect_sorted_rows(
        near_duplicate_groups(odd_docs).where("doc_id IS DISTINCT FROM 5")
    ) == [
        (None, 0, None, True),
        (None, 76, None, True),
        *[(n, 0, n, True) for n in (1, 2, 3)],
        (4, 1, 4, True),
        *[(6, 76, 6, True)] * 2,
        (7, 76, 6, False),
        *[(8, 66, 8, True)] * 2,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduped_docs = drop_near_duplicates(odd_docs)
    assert deduped_docs.columns == odd_docs.columns
    assert [n for (n,) in collect_sorted_rows(deduped_docs, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
    ]


def test_handles_empty_table(no_docs):
    assert collect_sorted_rows(near_duplicate_groups(no_docs)) == []
