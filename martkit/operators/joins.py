"""Skew-aware equi-joins that distribute hot keys across multiple tasks.

A side is broadcast only when its size has been checked, by Spark or by counting its rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.basics import integer_divide
from martkit.operators.frames import union_all
from martkit.operators.sizes import broadcast_limit, broadcast_if_small, table_bytes
from martkit.sources.scratch import materialize

ROUTE = "_route"
SALT = "_salt"
SALTS = "_salts"
COPIES = "_copies"

ROWS_PER_SALT = 200_000
ROWS_PER_TASK = 500_000
# A hash bucket's row count is an upper bound for each of its keys, and counting by bucket avoids
# shuffling the keys.
BUCKETS = 4096
# Column metadata flag set on a key column once row counts confirm that it has no hot keys.
UNSKEWED_MARKER = "even"


def join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a skewed join partition only if both sides are read directly from a shuffle and
    nothing downstream relies on their partitioning. The common pattern of joining a table to
    aggregates grouped by the same key meets neither condition, so a hot key stays in one task.
    Adding the key's hash to the join keys forces dedicated shuffles, at the cost of reshuffling
    the aggregates. Inner joins can then be split on either side, other join types on the left.
    The extra shuffle is skipped if `copartition` marked the left side as unskewed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match and is_unskewed(left, *keys):
        return left.join(right, keys, how)
    key_hash = F.hash(*keys)
    left = left.withColumn(ROUTE, key_hash)
    right = right.withColumn(ROUTE, key_hash)
    if not nulls_match:
        return left.join(right, [ROUTE, *keys], how).drop(ROUTE)
    aliases = {name: f"_right_{name}" for name in (ROUTE, *keys)}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        ROUTE, *aliases.values()
    )


def copartition(tables: Mapping[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """Co-partition tables so that all aggregations and joins on `key` reuse one shuffle per table.

    If the key may be skewed, the tables are returned unchanged and `join` handles the skew.
    """
    keys = union_all(df.select(key) for df in tables.values())
    buckets = keys.groupBy(_bucket(key)).count()
    total_rows, max_rows = (
        value or 0 for value in buckets.agg(F.sum("count"), F.max("count")).first()
    )
    if max_rows > ROWS_PER_TASK:
        return dict(tables)
    if len(tables) > 1:
        parallelism = keys.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(total_rows / ROWS_PER_TASK))
        tables = {
            name: df.repartition(num_partitions, key) for name, df in tables.items()
        }
    return {
        name: df.withMetadata(key, {UNSKEWED_MARKER: True})
        for name, df in tables.items()
    }


def is_unskewed(df: DataFrame, *keys: str) -> bool:
    """Return whether `copartition` marked any of the key columns as unskewed."""
    return any(
        UNSKEWED_MARKER in field.metadata for field in df.schema if field.name in keys
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join to a table whose join key should be unique but may have any number of duplicates.

    A single scan measures the right side's row count and size in bytes, and it is broadcast only
    if it is small. AQE never splits the right side of a left join, so all its hot keys are salted:
    their rows are distributed across multiple salt values, and each matching left row is
    replicated once per salt.
    """
    right = right.where(F.col(key).isNotNull())
    size_aggs = F.count("*").alias("rows"), table_bytes(right).alias("bytes")
    buckets = right.groupBy(_bucket(key)).agg(*size_aggs)
    total_bytes, max_rows = (
        value or 0 for value in buckets.agg(F.sum("bytes"), F.max("rows")).first()
    )
    if max_rows > rows_per_salt:
        key_stats = right.groupBy(key).agg(*size_aggs)
        max_rows = key_stats.agg(F.max("rows")).first()[0]
    if max_rows <= rows_per_salt:
        if total_bytes <= broadcast_limit(right.sparkSession):
            return left.join(F.broadcast(right), key, "left")
        return join(left, right.hint("merge"), key, "left")

    num_salts = F.ceil(F.col("rows") / rows_per_salt).cast("int").alias(SALTS)
    hot_keys = broadcast_if_small(
        materialize(
            key_stats.where(F.col("rows") > rows_per_salt).select(key, num_salts)
        )
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1))
    replicated_left = (
        join(left, hot_keys, key).withColumn(SALT, salt_values).drop(SALTS)
    )
    salted_right = _assign_salts(
        join(right, hot_keys, key), F.col(SALTS), rows_per_salt
    ).drop(SALTS)
    unskewed_left, unskewed_right = (
        join(side, hot_keys, key, "left_anti") for side in (left, right)
    )
    unskewed_result = join(unskewed_left, unskewed_right.hint("merge"), key, "left")
    return unskewed_result.unionByName(
        join(replicated_left, salted_right.hint("merge"), [key, SALT]).drop(SALT)
    )


def key_filter(chosen: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter that keeps rows whose key appears in `chosen`.

    Small key sets are broadcast to avoid shuffling the table being filtered.
    """
    keys = broadcast_if_small(chosen.select(key).distinct())
    return lambda df: join(df, keys, key, "left_semi").select(*df.columns)


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def _assign_salts(df: DataFrame, num_salts: Column, rows_per_salt: int) -> DataFrame:
    """Assign deterministic salts from row values, so task retries produce the same result.

    Duplicate rows would all hash to the same salt. To avoid this, they are collapsed into counts,
    split into batches of at most `rows_per_salt`, and exploded back into rows after repartitioning.
    """
    batch_size = F.lit(rows_per_salt)
    copies = F.col(COPIES)
    batch_index = F.col("_lot")
    batches = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias(COPIES))
        .withColumn(
            "_lot",
            F.explode(F.sequence(F.lit(0), integer_divide(copies - 1, batch_size))),
        )
        .select(
            *df.columns,
            F.pmod(F.hash(*df.columns) + batch_index, num_salts)
            .cast("int")
            .alias(SALT),
            F.least(copies - batch_index * batch_size, batch_size)
            .cast("int")
            .alias(COPIES),
        )
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        batches.repartition(num_partitions, *df.columns, SALT)
        .withColumn(COPIES, F.explode(F.array_repeat(F.lit(0), copies)))
        .drop(COPIES)
    )
