"""Greedy string tiling of two token sequences.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from bisect import bisect_left
from collections import defaultdict, deque
from dataclasses import dataclass

import numpy as np

from martkit.llm.ragged import window_coverage_mask, rolling_hashes

Tile = tuple[int, int, int]


@dataclass(frozen=True)
class _TokenSequence:
    """A token sequence with a mask of the unmarked tokens that are still available for tiling."""

    tokens: np.ndarray
    free: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of every window of unmarked tokens."""
        marked_counts = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(marked_counts[size:] == marked_counts[:-size])
        return starts, rolling_hashes(self.tokens, size)[starts]


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Return non-overlapping tiles as (start in `item`, start in `doc`, length), longest first.

    Tokens are 64-bit hashes. Ties in length are broken by start index. Each pass finds the longest
    unmarked match by binary search and marks all tiles of that length. Matches are never
    enumerated pairwise, so repetitive text costs no more than other text.
    """
    item_seq, doc_seq = _init_token_sequences(item, doc, min_match)
    # Drop marked tokens, except for one after each unmarked run to separate it from the next.
    doc_indices = np.flatnonzero(doc_seq.free | np.roll(doc_seq.free, 1))
    doc_seq = _TokenSequence(doc[doc_indices], doc_seq.free[doc_indices])

    def has_no_match(size: int) -> bool:
        return not np.isin(item_seq.windows(size)[1], doc_seq.windows(size)[1]).any()

    tiles = []
    sizes = range(min_match, min(item_seq.free.sum(), len(doc_indices)) + 1)
    while sizes and not has_no_match(min_match):
        max_match = sizes[bisect_left(sizes, True, key=has_no_match) - 1]
        tile_starts = _mark_tiles(item_seq, doc_seq, max_match)
        tiles += [
            (item_start, int(doc_indices[doc_start]), max_match)
            for item_start, doc_start in tile_starts
        ]
        sizes = range(min_match, min(max_match, item_seq.free.sum() + 1))
    return tiles


def _init_token_sequences(
    item: np.ndarray, doc: np.ndarray, size: int
) -> tuple[_TokenSequence, _TokenSequence]:
    """Build both sequences, leaving tokens unmarked only if they are in a window common to both."""

    def build_sequence(
        tokens: np.ndarray, hashes: np.ndarray, other_hashes: np.ndarray
    ) -> _TokenSequence:
        return _TokenSequence(
            tokens,
            window_coverage_mask(
                np.flatnonzero(np.isin(hashes, other_hashes)), size, len(tokens)
            ),
        )

    item_hashes = rolling_hashes(item, size)
    doc_hashes = rolling_hashes(doc, size)
    return build_sequence(item, item_hashes, doc_hashes), build_sequence(
        doc, doc_hashes, item_hashes
    )


def _mark_tiles(
    item: _TokenSequence, doc: _TokenSequence, size: int
) -> list[tuple[int, int]]:
    """Mark each unmarked item window and its first unmarked match in `doc`; return their starts."""
    candidates, tile_starts = defaultdict(deque), []
    for doc_start, window_hash in np.column_stack(doc.windows(size)).tolist():
        candidates[window_hash].append(doc_start)
    for item_start, window_hash in np.column_stack(item.windows(size)).tolist():
        item_slice = slice(item_start, item_start + size)
        while candidates[window_hash] and item.free[item_slice].all():
            doc_start = candidates[window_hash].popleft()
            doc_slice = slice(doc_start, doc_start + size)
            if doc.free[doc_slice].all() and np.array_equal(
                item.tokens[item_slice], doc.tokens[doc_slice]
            ):
                item.free[item_slice] = doc.free[doc_slice] = False
                tile_starts.append((item_start, doc_start))
    return tile_starts
