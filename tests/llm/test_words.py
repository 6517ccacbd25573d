"""Tests for the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.batches import chunk_bounds
from martkit.llm.ragged import Ragged
from martkit.llm.words import Words
from tests.llm.corpus import split

ROWS = st.lists(st.lists(st.integers(0, 3), max_size=14), max_size=5)
no_deadline = settings(deadline=None, database=None)


def make_ragged(rows: list[list[int]]) -> Ragged:
    values = np.array([value for row in rows for value in row], np.int64)
    return Ragged.from_lengths(values, np.array([len(row) for row in rows], np.int64))


@no_deadline
@given(st.lists(st.none() | st.text("aAÉ🙂 \t\n\v\f\r\x1c\x85\xa0\0"), max_size=6))
def test_tokenizes_on_ascii_whitespace_only(texts):
    words = Words.folded(pa.array(["skipped", *texts], pa.string())[1:])
    vocabulary = words.vocabulary.to_pylist()
    assert [[vocabulary[word_id] for word_id in row] for row in words.ids] == [
        split(text) for text in texts
    ]


@no_deadline
@given(ROWS, st.integers(1, 6))
def test_sliding_windows_do_not_cross_row_boundaries(rows, size):
    windows = [
        [tuple(row[n : n + size]) for n in range(len(row) - size + 1)] for row in rows
    ]
    minima = make_ragged(rows).window_minima(size)
    assert [row.tolist() for row in minima] == [list(map(min, row)) for row in windows]
    flat_windows = [window for row in windows for window in row]
    for encoded in (
        make_ragged(rows).window_hashes(size),
        make_ragged(rows).window_numbers(size),
    ):
        assert len(set(zip(flat_windows, encoded.values, strict=True))) == len(
            set(flat_windows)
        )
        assert len(set(encoded.values)) == len(set(flat_windows))


@no_deadline
@given(ROWS)
def test_sums_and_counts_by_row(rows):
    distinct, counts = make_ragged(rows).counted()
    assert make_ragged(rows).sums().tolist() == [sum(row) for row in rows]
    assert [row.tolist() for row in distinct] == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]


def test_chunks_do_not_split_rows():
    chunks = chunk_bounds(np.array([4, 4, 50, 1, 9]), limit=10)
    assert list(chunks) == [slice(0, 2), slice(2, 4), slice(4, 5)]
