"""Exact quantiles that, unlike Spark's `percentile`, never hold a large group in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join
from martkit.operators.ordering import running_totals
from martkit.sources.scratch import materialize

Position = Callable[[Column], Column]

SMALL_GROUP_ROWS = 100_000


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's `value_count`, `value_sum` and values at the named sorted positions.

    Each position maps the group size to a 0-based index. Nulls are ignored, and all-null groups
    are omitted. Equal values are aggregated before the shuffle, and only the range partitions
    containing a requested position are sorted. Each row counts as `weight` occurrences.
    """
    frequency = F.sum(F.lit(weight))
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(
            frequency.alias("_n"),
            (frequency * F.col(value_col).cast("double")).alias("_sum"),
        )
    )
    first_index = F.col("_n_before")
    last_index = F.col("_n_before") + F.col("_n") - 1
    conditions = {
        name: position(F.col("_n_total")).between(first_index, last_index)
        for name, position in positions.items()
    }
    return (
        running_totals(
            counts_df,
            keys,
            [value_col],
            ["_n", "_sum"],
            wanted=reduce(or_, conditions.values()),
        )
        .groupBy(*keys)
        .agg(
            F.max("_n_total").alias("value_count"),
            F.max("_sum_total").alias("value_sum"),
            *[
                F.max(F.when(condition, F.col(value_col))).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    mean: str | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's `value_count` and named quantiles, linearly interpolated at p * (n - 1).

    If given, `mean` names an output column for the group mean, computed in the same pass.
    """
    positions = {}
    output_cols = (
        [(F.col("value_sum") / F.col("value_count")).alias(mean)] if mean else []
    )
    for name, probability in probabilities.items():
        positions[f"_{name}_below"] = lambda n, p=probability: F.floor((n - 1) * p)
        positions[f"_{name}_above"] = lambda n, p=probability: F.ceil((n - 1) * p)
        lower = F.col(f"_{name}_below")
        upper = F.col(f"_{name}_above")
        fraction = ((F.col("value_count") - 1) * probability) % 1
        interpolated = lower * (1 - fraction) + upper * fraction
        output_cols.append(
            F.when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    stats_df = order_statistics(df, keys, value_col, positions, weight)
    return stats_df.select(*keys, "value_count", *output_cols)


def exact_medians(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return each key's `value_count` and the medians of `value_cols`, which must have no nulls.

    Intended for many groups of varying size. Groups are counted first: small ones are sorted in
    memory with a single shuffle, and only large ones use `exact_quantiles`.
    """

    def median_expr(name: str) -> Column:
        sorted_values = F.sort_array(F.collect_list(name))
        last_index = F.count("*").cast("int") - 1
        return (
            sorted_values[F.shiftright(last_index, 1)]
            + sorted_values[F.shiftright(last_index + 1, 1)]
        ) / 2

    def aggregate_small_groups(groups_df: DataFrame) -> DataFrame:
        medians = [median_expr(name).alias(name) for name in value_cols]
        return groups_df.groupBy(key).agg(F.count("*").alias("value_count"), *medians)

    large_keys_df = df.groupBy(key).count().where(F.col("count") > small_group_rows)
    if large_keys_df.isEmpty():
        return aggregate_small_groups(df)
    large_keys_df = materialize(large_keys_df)
    unpivoted_df = join(df, large_keys_df, key, "left_semi").unpivot(
        key, list(value_cols), "_name", "_value"
    )
    large_group_medians_df = (
        exact_quantiles(unpivoted_df, [key, "_name"], "_value", {"_median": 0.5})
        .groupBy(key, "value_count")
        .pivot("_name", list(value_cols))
        .max("_median")
    )
    return aggregate_small_groups(
        join(df, large_keys_df, key, "left_anti")
    ).unionByName(large_group_medians_df)
