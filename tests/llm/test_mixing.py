"""Tests for source mixing against a reference schedule computed slot by slot."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.mixing import earliest_deadline_first, mix_sources, tempered_weights
from martkit.session import using_settings
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

SOURCE_SIZES = {"books": 30, "code": 7, "web": 200}
SOURCE_WEIGHTS = {
    "books": Fraction(3, 10),
    "code": Fraction(1, 5),
    "web": Fraction(1, 2),
}


@pytest.fixture
def docs(spark):
    sources = [name for name, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target_share(shares):
    period = sum(shares)
    for share, slots in zip(shares, earliest_deadline_first(shares), strict=True):
        for time in range(period + 1):
            assert (
                abs(sum(slot < time for slot in slots) - Fraction(share * time, period))
                < 1
            )


def test_stream_follows_earliest_deadline_first_until_all_docs_are_emitted(docs):
    stream = (
        mix_sources(docs, SOURCE_WEIGHTS, block_size=3).orderBy("position").collect()
    )
    assert [row.position for row in stream] == list(range(len(stream)))
    block_counts = Counter()
    for slot, row in enumerate(stream[::3]):
        released = [
            name
            for name, w in SOURCE_WEIGHTS.items()
            if math.floor(block_counts[name] / w) <= slot
        ]
        deadline, name = min(
            (math.ceil((block_counts[name] + 1) / SOURCE_WEIGHTS[name]), name)
            for name in released
        )
        assert (row.source, row.block, row.deadline) == (
            name,
            block_counts[name],
            deadline,
        )
        assert row.release <= row.slot == slot < row.deadline
        block_counts[name] += 1
    assert block_counts["web"] == math.ceil(200 / 3) and stream[-1].source == "web"
    assert sorted(row.doc_id for row in stream if row.epoch == 0) == list(range(237))
    assert len({(row.doc_id, row.epoch) for row in stream}) == len(stream)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_resumes_from_any_slot(shares):
    full_schedule = earliest_deadline_first(shares)
    for start in range(sum(shares)):
        expected = [
            [slot for slot in slots if slot >= start] for slots in full_schedule
        ]
        assert earliest_deadline_first(shares, start) == expected


def test_long_stream_stays_within_one_block_of_requested_weights(docs):
    weights = {"books": 30**0.7, "code": 1e-4, "web": 200**0.7}
    stream = mix_sources(docs, weights, block_size=1, total_blocks=150_000)
    schedule = stream.select("slot", "source").toPandas().sort_values("slot")
    assert list(schedule.slot) == list(range(150_000))
    for name, weight in weights.items():
        target_counts = (schedule.slot + 1) * weight / sum(weights.values())
        assert ((schedule.source == name).cumsum() - target_counts).abs().max() < 1


def test_stream_respects_total_blocks_and_excludes_unweighted_sources(docs):
    stream = mix_sources(
        docs, {"web": 1, "code": 3, "absent": 9}, block_size=2, total_blocks=20
    )
    assert Counter(collect_sorted_rows(stream, "source")) == {
        ("web",): 10,
        ("code",): 30,
    }


def test_order_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_order(df, seed: int = 0) -> list:
        return collect_sorted_rows(
            mix_sources(df, SOURCE_WEIGHTS, seed=seed), "position", "doc_id"
        )

    baseline = collect_order(docs)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_order(docs.repartition(5))
            == baseline
            != collect_order(docs, seed=1)
        )


def test_handles_edge_case_rows(odd_docs):
    weights = tempered_weights(odd_docs, exponent=0)
    assert weights == {None: 1, "books": 1, "web": 1}
    stream = mix_sources(odd_docs, weights, block_size=1)
    assert len(set(stream.columns)) == len(stream.columns)
    assert collect_sorted_rows(stream, "position", "source")[:3] == [
        (0, None),
        (1, "books"),
        (2, "web"),
    ]
    columns = ("doc_id", "text", "rank", "`odd.name`")
    assert collect_sorted_rows(
        stream.where("epoch = 0"), *columns
    ) == collect_sorted_rows(odd_docs, *columns)


def test_handles_empty_table_and_rejects_invalid_weights(no_docs):
    assert collect_sorted_rows(mix_sources(no_docs, tempered_weights(no_docs))) == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(no_docs, {"web": math.nan})
