"""Interleave sources in proportion to target weights, using proportionate-fair (Pfair) scheduling.

See Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).

Block `j` of a source with weight `w` is released in slot floor(j / w) and is due before slot
ceil((j + 1) / w). Assigning each slot to the released block with the earliest deadline keeps every
source less than one block from its target share throughout the stream. Weights are exact fractions.
Each chunk of the schedule can be computed independently, so the work is spread across executors.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.documents import ROW_COLUMN, pack_rows, string
from martkit.operators.frames import literal_rows
from martkit.operators.joins import join
from martkit.operators.sizes import broadcast_if_small

MAX_SOURCES = 25_200
# Minimum number of slots per schedule chunk.
SCHEDULE_CHUNK_SLOTS = 2**16
SCHEDULE_SCHEMA = (
    "lane bigint, block bigint, slot bigint, release bigint, deadline bigint"
)

Weights = Mapping[str | None, float]


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> dict[str | None, float]:
    """Weight each source by `doc_count ** exponent`. Exponents below 1 upsample small sources."""
    return {
        source: doc_count**exponent
        for source, doc_count in _count_docs_by_source(docs).items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 8,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a document stream in which each `source` has its target share of every prefix.

    Each source is shuffled by `seed` and `doc_id` and split into blocks of `block_size` documents.
    An exhausted source starts a new epoch. The stream has `total_blocks` blocks or, by default,
    ends as soon as every document has been sampled at least once.

    Returns one row per sample: the document's columns, its zero-based `position` in the stream,
    `slot`, `epoch`, its source's `block` with that block's `release` and `deadline`, and the
    source's `target_weight`. These overwrite any input columns with the same names.

    A null source is valid and uses the weight keyed by `None`. Sources without a positive weight
    are skipped, and weights are renormalized over the sources present. Every row counts as a
    document regardless of its id or text, including duplicates. Deadline ties are broken by source
    sort order. Empty input produces an empty stream.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    doc_counts = {
        name: count
        for name, count in _count_docs_by_source(docs).items()
        if weights.get(name)
    }
    shares = to_integer_shares([weights[name] for name in doc_counts])
    period = sum(shares)
    if total_blocks is None:
        total_blocks = _required_slot_count(
            shares, [(n - 1) // block_size for n in doc_counts.values()]
        )

    spark = docs.sparkSession
    quotas = [
        n_blocks * block_size for n_blocks in _count_blocks_before(shares, total_blocks)
    ]
    target_weights = [share / period for share in shares]
    sources = literal_rows(
        spark,
        zip(
            doc_counts,
            range(len(doc_counts)),
            doc_counts.values(),
            target_weights,
            quotas,
            strict=True,
        ),
        "source string, lane bigint, size bigint, weight double, quota bigint",
    )
    # A chunk replays up to one window of the lowest-weight source, so make it at least that long.
    chunk_size = min(
        max(SCHEDULE_CHUNK_SLOTS, period // min(shares, default=1)),
        max(total_blocks, 1),
    )
    schedule = spark.range(0, total_blocks if shares else 0, chunk_size).mapInArrow(
        partial(_generate_schedule_batches, shares, chunk_size, total_blocks),
        SCHEDULE_SCHEMA,
    )
    row_key = F.coalesce(F.col("doc_id").cast("string"), F.struct("*").cast("string"))
    sort_hash = F.xxhash64(F.lit(seed), row_key).alias("lot")
    # The hash reads every column, and each column listed after it would double the optimizer's work.
    rows = pack_rows(docs, string("source"), sort_hash).select(
        ROW_COLUMN, "source", "lot"
    )
    samples = (
        _rank_within_source(
            join(rows, F.broadcast(sources), "source", nulls_match=True)
        )
        .where("rank < quota")
        .withColumn("draw", F.explode(F.sequence("rank", F.col("quota") - 1, "size")))
        .withColumn("block", F.expr(f"draw div {block_size}"))
        .join(broadcast_if_small(schedule), ["lane", "block"])
    )
    slot = F.col("slot")
    schedule_cols = {
        "position": slot * block_size + F.col("draw") % block_size,
        "slot": slot,
        "epoch": F.expr("draw div size"),
        "block": F.col("block"),
        "release": F.col("release"),
        "deadline": F.col("deadline"),
        "target_weight": F.col("weight"),
    }
    doc_cols = {
        name: F.col(ROW_COLUMN)[name]
        for name in docs.columns
        if name.lower() not in schedule_cols
    }
    return samples.select(
        [column.alias(name) for name, column in (doc_cols | schedule_cols).items()]
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest integers with exactly the same ratios.

    Floats are interpreted by their decimal string representation.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*[weight.denominator for weight in exact_weights])
    shares = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def earliest_deadline_first(
    shares: Sequence[int], start: int = 0, stop: int | None = None
) -> list[list[int]]:
    """Return each source's slots in [`start`, `stop`). `stop` defaults to the sum of the shares."""
    stop = sum(shares) if stop is None else stop
    slots_by_source = [[] for _ in shares]
    for slot, source in _iter_slot_assignments(
        shares, _count_blocks_before(shares, start), start, stop
    ):
        slots_by_source[source].append(slot)
    return slots_by_source


def _iter_slot_assignments(
    shares: Sequence[int],
    block_counts: Sequence[int],
    slot: int,
    stop: float = math.inf,
) -> Iterator[tuple[int, int]]:
    """Yield (slot, source) pairs, given the `block_counts` scheduled so far. Skips idle slots."""
    period, block_counts, released = sum(shares), list(block_counts), []
    pending = sorted(
        (n * period // shares[source], source) for source, n in enumerate(block_counts)
    )
    while slot < stop:
        while pending and pending[0][0] <= slot:
            source = heapq.heappop(pending)[1]
            deadline = -(-(block_counts[source] + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source))
        if released:
            source = heapq.heappop(released)[1]
            block_counts[source] += 1
            heapq.heappush(
                pending, (block_counts[source] * period // shares[source], source)
            )
            yield slot, source
        slot += 1


def _count_blocks_before(shares: Sequence[int], slot: int) -> list[int]:
    """Count each source's blocks scheduled before `slot`, without replaying the full schedule.

    Every block that is due has been scheduled, plus at most one extra per source. Replaying from
    the earliest release of those extra blocks shows which could fit. The spare slots go to the ones
    with the earliest deadlines.
    """
    period = sum(shares)
    block_counts = [slot * share // period for share in shares]
    replay_start = min(
        (n * period // share for n, share in zip(block_counts, shares)), default=slot
    )
    replay_counts = [-(-replay_start * share // period) for share in shares]
    for _, source in _iter_slot_assignments(
        shares, tuple(replay_counts), replay_start, slot
    ):
        replay_counts[source] += 1
    early_blocks = sorted(
        (-(-n * period // shares[source]), source)
        for source, n in enumerate(replay_counts)
        if n > block_counts[source]
    )
    for _, source in early_blocks[: slot - sum(block_counts)]:
        block_counts[source] += 1
    return block_counts


def _required_slot_count(shares: Sequence[int], last_blocks: Sequence[int]) -> int:
    """Return the minimum number of slots needed to schedule every source's last block."""
    if not shares:
        return 0
    period = sum(shares)
    start = max(block * period // share for block, share in zip(last_blocks, shares))
    block_counts = _count_blocks_before(shares, start)
    unfinished = {
        source for source, n in enumerate(block_counts) if n <= last_blocks[source]
    }
    assignments = _iter_slot_assignments(shares, tuple(block_counts), start)
    while unfinished:
        slot, source = next(assignments)
        block_counts[source] += 1
        if block_counts[source] > last_blocks[source]:
            unfinished.discard(source)
    return slot + 1


def _generate_schedule_batches(
    shares: Sequence[int], stretch: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    period = sum(shares)
    column_names = [field.split()[0] for field in SCHEDULE_SCHEMA.split(",")]
    for start in (start for batch in batches for start in batch["id"].to_pylist()):
        block_counts, rows = _count_blocks_before(shares, start), []
        slots_by_source = earliest_deadline_first(
            shares, start, min(start + stretch, end)
        )
        for source, slots in enumerate(slots_by_source):
            for block, slot in enumerate(slots, block_counts[source]):
                deadline = min(-(-(block + 1) * period // shares[source]), 2**63 - 1)
                rows.append(
                    (source, block, slot, block * period // shares[source], deadline)
                )
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)], column_names
        )


def _count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    counts_df = docs.groupBy(string("source")).count()
    doc_counts = counts_df.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group the small ones first")
    return dict(doc_counts)


def _rank_within_source(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each source (`lane`), ordered by the sort hash (`lot`).

    The window is also partitioned by hash range to avoid sorting a whole source in one task.
    """
    prefix_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucketed = df.withColumn("slice", F.shiftright("lot", 64 - prefix_bits))
    running_count = F.sum("count").over(Window.partitionBy("lane").orderBy("slice"))
    offsets = (
        bucketed.groupBy("lane", "slice")
        .count()
        .select("lane", "slice", (running_count - F.col("count")).alias("before"))
    )
    bucket_window = Window.partitionBy("lane", "slice").orderBy(
        "lot", f"{ROW_COLUMN}.doc_id"
    )
    return bucketed.join(offsets, ["lane", "slice"]).withColumn(
        "rank", F.col("before") + F.row_number().over(bucket_window) - 1
    )
