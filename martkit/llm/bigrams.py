"""Exact bigram counts over word IDs, stored with all contexts of a word in the same row.

Each bigram is indexed under both of its words. For a vocabulary of `size` words, an entry's key is
`(2 * word + side) * size + neighbour`, where side 0 is the next word and side 1 the previous word.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from martkit.llm.batches import chunk_bounds, iter_chunks, aggregate_counts

ENTRIES_SCHEMA = (
    "shard bigint, entries bigint, first bigint, gaps binary, counts binary"
)
# These limit task memory and row width. They do not affect the counts.
SORTED_AT_ONCE = 2**20
ROW_ENTRIES = 2**13
READ_ENTRIES = 2**18
LEAST_SHARDS = 256

Entries = tuple[np.ndarray, np.ndarray]


def build_bigram_table(sequences: DataFrame, size: int, num_tokens: int) -> DataFrame:
    """Count bigrams in the `units` column, which encodes each text as 32-bit IDs ending in 0."""
    shards = max(LEAST_SHARDS, num_tokens // SORTED_AT_ONCE)
    return (
        sequences.mapInArrow(partial(_count_bigrams, size, shards), ENTRIES_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_merge_shards, size), ENTRIES_SCHEMA)
    )


def aggregate_bigrams_by_group(
    table: DataFrame, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum bigram counts into a matrix indexed by the groups of the two words."""
    groups_bc = table.sparkSession.sparkContext.broadcast(groups)
    pairs = aggregate_counts(
        table, (num_groups, num_groups), partial(_add_group_counts, groups_bc)
    )
    groups_bc.destroy()
    return pairs


def iter_contexts(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (words, sides, neighbours, counts) in chunks, keeping each word's entries together."""
    for chunk in chunk_bounds(batch["entries"].to_numpy(), READ_ENTRIES):
        keys, counts = map(
            np.concatenate, zip(*map(_unpack_entries, batch[chunk].to_pylist()))
        )
        prefixes = keys // size
        yield prefixes >> 1, prefixes & 1, keys - prefixes * size, counts


def _add_group_counts(
    groups: Broadcast, pairs: np.ndarray, batch: pa.RecordBatch
) -> None:
    for words, sides, neighbours, counts in iter_contexts(batch, len(groups.value)):
        cells = (
            groups.value[words].astype(np.int64) * len(pairs) + groups.value[neighbours]
        )
        np.add.at(pairs.ravel(), cells, counts * (1 - sides))


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for texts in iter_chunks(batch["units"]):
            buffer.append(np.frombuffer(b"".join(texts.to_pylist()), np.int32))
            if sum(map(len, buffer)) >= SORTED_AT_ONCE:
                yield np.concatenate(buffer, dtype=np.int64)
                buffer = []
    if buffer:
        yield np.concatenate(buffer, dtype=np.int64)


def _count_bigrams(
    size: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words in _iter_token_chunks(batches):
        previous = np.roll(words, 1)
        keys = np.concatenate(
            [2 * previous * size + words, (2 * words + 1) * size + previous]
        )
        keys, counts = np.unique(keys, return_counts=True)
        shard_ids = (keys // (2 * size) % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        parts = np.split(order, _run_starts(shard_ids[order])[1:])
        rows = [
            _pack_entries(int(shard_ids[part[0]]), keys[part], counts[part])
            for part in parts
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _merge_shards(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        keys, counts = _sum_incrementally(map(_unpack_entries, shard_rows))
        word_starts = _run_starts(keys // (2 * size))
        bounds = pairwise(
            [*word_starts[_run_starts(word_starts // ROW_ENTRIES)], len(keys)]
        )
        yield pa.RecordBatch.from_pylist(
            [_pack_entries(shard, keys[a:b], counts[a:b]) for a, b in bounds]
        )


def _sum_incrementally(parts: Iterable[Entries]) -> Entries:
    """Merge partial counts incrementally, so memory scales with the number of distinct keys."""
    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        num_pending += len(part[0])
        if num_pending > max(SORTED_AT_ONCE, len(buffer[0][0])):
            buffer, num_pending = [_sum_by_key(buffer)], 0
    return _sum_by_key(buffer)


def _sum_by_key(parts: list[Entries]) -> Entries:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = _run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _pack_entries(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Pack counts and delta-encoded keys as byte planes, since high-order planes compress well."""

    def encode_planes(values: np.ndarray) -> bytes:
        width = (int(values.max()).bit_length() + 7) // 8
        return b"".join(
            (values >> 8 * plane).astype(np.uint8).tobytes() for plane in range(width)
        )

    return {
        "shard": shard,
        "entries": len(keys),
        "first": int(keys[0]),
        "gaps": encode_planes(np.diff(keys, prepend=keys[0])),
        "counts": encode_planes(counts),
    }


def _unpack_entries(row: dict) -> Entries:
    def decode_planes(planes: bytes) -> np.ndarray:
        values = np.zeros(row["entries"], np.int64)
        for plane in np.frombuffer(planes, np.uint8).reshape(-1, len(values))[::-1]:
            values <<= 8
            values |= plane
        return values

    return row["first"] + np.cumsum(decode_planes(row["gaps"])), decode_planes(
        row["counts"]
    )
