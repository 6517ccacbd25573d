"""Skew-resistant ranks, running totals and runs of consecutive values.

A window function processes each group in a single task. These operators first split the rows into
evenly sized range partitions. Each window then covers one group's rows within a partition, or one
summary row per partition, so window size does not grow with the largest group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.basics import ColumnLike
from martkit.sources.scratch import materialize

GROUP, SLICE = "_group", "_slice"


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Add group and range partition IDs, materialized because range boundaries are sampled."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    group_key = F.struct(*keys) if keys else F.lit(0)
    return materialize(
        partitioned_df.withColumns({GROUP: group_key, SLICE: F.spark_partition_id()})
    )


def _sum_before(value: ColumnLike, window) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    weight_cols: Sequence[str],
    wanted: Column | None = None,
) -> DataFrame:
    """Add `<weight>_before` (the sum of preceding rows) and `<weight>_total` within each group.

    `order_by` must have no ties within a group. `wanted` is an optional filter on the weights and
    totals. It is also applied to each range partition's summary row to prune partitions before
    sorting, so it must be true for a partition whenever it is true for any of its rows.
    """
    wanted = F.lit(True) if wanted is None else wanted
    partitioned_df = _assign_range_partitions(df, keys, order_by)
    group_window = Window.partitionBy(GROUP)
    offsets_df = (
        partitioned_df.groupBy(GROUP, SLICE)
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .select(
            "*",
            *[
                _sum_before(name, group_window.orderBy(SLICE)).alias(f"{name}_before")
                for name in weight_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weight_cols
            ],
        )
        .where(wanted)
        .drop(*weight_cols)
    )
    partition_window = Window.partitionBy(GROUP, SLICE).orderBy(*order_by)
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before") + _sum_before(name, partition_window)
        for name in weight_cols
    }
    return (
        partitioned_df.join(offsets_df, [GROUP, SLICE])
        .withColumns(prefix_sums)
        .where(wanted)
        .drop(GROUP, SLICE)
    )


def rank_all(
    df: DataFrame, order_by: Sequence[ColumnLike], rank_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number. `order_by` must have no ties."""
    totals_df = running_totals(df.withColumn("_row", F.lit(1)), [], order_by, ["_row"])
    return totals_df.select(*df.columns, (F.col("_row_before") + 1).alias(rank_col))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a `rank` column.

    Spark pushes a row number limit of up to 1,000 down to each task before the shuffle, so a
    large group is never shuffled in full to a single task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn("rank", rank).where(F.col("rank") <= limit)
    return ranked_df.withColumn("rank", F.col("rank").cast("bigint"))


def value_runs(
    df: DataFrame, key: str, value_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value_col`, using null-safe equality.

    Returns one row per run: `key`, `value_col`, `run` (1-based), `starts` and `ends`. `ends` is
    the start of the next run, or null for the last run.
    """
    partition_window = Window.partitionBy(GROUP, SLICE).orderBy(time_col, tiebreak_col)
    state = F.struct(value_col)
    local_runs_df = (
        _assign_range_partitions(df, [key], [time_col, tiebreak_col])
        .withColumn("_opens", ~F.lag(state).over(partition_window).eqNullSafe(state))
        .where("_opens")
        .withColumns(
            {
                "run": F.row_number().over(partition_window),
                "ends": F.lead(time_col).over(partition_window),
            }
        )
    )

    # A partition's first run may just be a continuation of the previous partition's last run.
    group_window = Window.partitionBy(GROUP).orderBy(SLICE)
    is_first_run = F.col("run") == 1
    is_continuation = F.col("_continues")
    first_new_start = F.when(is_continuation, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    boundaries_df = (
        local_runs_df.groupBy(GROUP, SLICE)
        .agg(
            F.count("*").alias("_runs"),
            F.min_by(state, "run").alias("_first_state"),
            F.max_by(state, "run").alias("_last_state"),
            F.min(time_col).alias("_first_start"),
            F.min("ends").alias("_second_start"),
        )
        .withColumn(
            "_continues",
            F.lag("_last_state").over(group_window).eqNullSafe(F.col("_first_state")),
        )
        .select(
            GROUP,
            SLICE,
            is_continuation,
            _sum_before(
                F.col("_runs") - is_continuation.cast("int"), group_window
            ).alias("_runs_before"),
            F.min(first_new_start)
            .over(group_window.rowsBetween(1, Window.unboundedFollowing))
            .alias("_next_start"),
        )
    )
    return (
        local_runs_df.join(boundaries_df, [GROUP, SLICE])
        .where(~(is_first_run & is_continuation))
        .select(
            key,
            value_col,
            (F.col("_runs_before") + F.col("run") - is_continuation.cast("int")).alias(
                "run"
            ),
            F.col(time_col).alias("starts"),
            F.coalesce("ends", "_next_start").alias("ends"),
        )
    )


def consecutive_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Pair each distinct date with the `next_date` in the data. Dates are few enough for one array."""
    dates_df = df.agg(F.sort_array(F.collect_set(date_col)).alias("dates"))
    return dates_df.select(
        "dates", F.posexplode("dates").alias("position", date_col)
    ).select(date_col, F.get("dates", F.col("position") + 1).alias("next_date"))
