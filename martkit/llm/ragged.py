"""Ragged arrays: variable-length rows in one flat array, for vectorized processing of text batches."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio. It is odd, so it has an inverse modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = list_array.value_lengths().fill_null(0)
        return cls.from_lengths(list_array.flatten().to_numpy(), lengths.to_numpy())

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self):
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Return the 64-bit sum of each row, or 0 for an empty row."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged.from_lengths(self.values[mask], self.holding(mask).sums())

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        positions = ranges(starts, self.offsets[row_indices + 1] - starts)
        return positions.holding(self.values[positions.values])

    def extended(self, counts: np.ndarray | int, fill_value: int) -> "Ragged":
        """Right-pad each row with `counts` copies of `fill_value` (a scalar or per-row count)."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], counts), fill_value)
        return Ragged.from_lengths(values, self.lengths + counts)

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values), bool)
        is_run_start[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def distinct(self) -> "Ragged":
        return self.counted()[0]

    def window_starts(self, size: int) -> "Ragged":
        """Return the flat start index of every sliding window of `size` that fits within a row."""
        return ranges(self.offsets[:-1], np.maximum(self.lengths - size + 1, 0))

    def window_hashes(self, size: int) -> "Ragged":
        """Return the Karp-Rabin hash of every window. Values should already be 64-bit hashes."""
        starts = self.window_starts(size)
        return starts.holding(rolling_hashes(self.values, size)[starts.values])

    def window_minima(self, size: int) -> "Ragged":
        """Return the minimum of every window."""
        minima, span = self.values, 1
        while span < size:
            step = min(span, size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = self.window_starts(size)
        return starts.holding(minima[starts.values])

    def window_numbers(self, size: int) -> "Ragged":
        """Assign each distinct window of small integers a dense, zero-based, collision-free ID."""
        starts = self.window_starts(size)
        radix = int(self.values.max(initial=0)) + 1
        codes = np.zeros(len(starts.values), np.int64)
        for offset in range(size):
            if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * radix + self.values[starts.values + offset]
        return starts.holding(np.unique(codes, return_inverse=True)[1])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array whose row `i` has `lengths[i]` consecutive integers from `starts[i]`."""
    indices = Ragged.from_lengths(np.arange(lengths.sum()), lengths)
    return indices.holding(
        indices.values + np.repeat(starts - indices.offsets[:-1], lengths)
    )


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash modulo 2^64 of every window of `size` values, in linear time."""
    num_windows = len(values) - size + 1
    if num_windows <= 0:
        return np.empty(0, np.int64)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.view(np.uint64) * _powers(HASH_BASE, len(values)), out=prefix[1:])
    return (
        (prefix[size:] - prefix[:num_windows])
        * _powers(pow(HASH_BASE, -1, 2**64), num_windows)
    ).view(np.int64)


def window_coverage_mask(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Return a mask of `length` marking the positions covered by windows of `size` at `starts`."""
    deltas = np.zeros(length + size, np.int32)
    deltas[starts] += 1
    deltas[starts + size] -= 1
    return np.cumsum(deltas[:length]) > 0


def runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of every run of true values."""
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
