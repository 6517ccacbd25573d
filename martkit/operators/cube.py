"""Cube aggregation with exact distinct counts that avoids row expansion before the shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.scratch import materialize

CELLS_PER_TASK = 500_000


def cube_with_distincts(
    rows: DataFrame,
    dimensions: Sequence[str],
    sum_cols: Sequence[str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct counts for every grouping set of `dimensions`.

    `distinct_cols` maps output names to input columns. The `level` column is the grouping ID.

    Spark's built-in cube shuffles each row once per grouping set and distinct count. Instead,
    this pre-aggregates to one row per distinct value and cube cell, so the cube size bounds the
    rows per value. After repartitioning by value, subtotal cells are expanded and deduplicated
    within each partition, and only partial aggregates are shuffled again. The partition count
    scales with the pre-aggregated row count, so larger inputs get more tasks, not larger ones.
    """
    sum_aggs = [F.sum(name).alias(name) for name in sum_cols]
    exploded_values = F.posexplode(F.array(*distinct_cols.values())).alias(
        "_kind", "_value"
    )
    preaggregated = materialize(
        rows.select(*dimensions, *sum_cols, exploded_values)
        .groupBy("_kind", "_value", *dimensions)
        .agg(*sum_aggs)
    )
    num_levels = 2 ** len(dimensions)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(preaggregated.count() * num_levels / CELLS_PER_TASK)
    )
    grouping_id = F.explode(F.lit(list(range(num_levels))).cast("array<bigint>"))
    masked_dimensions = {
        name: F.when(F.getbit("level", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    distinct_index = F.col("_kind")
    return (
        preaggregated.repartition(num_partitions, "_kind", "_value")
        .withColumn("level", grouping_id)
        .withColumns(masked_dimensions)
        .groupBy("_kind", "_value", "level", *dimensions)
        .agg(*sum_aggs)
        .groupBy("level", *dimensions)
        .agg(
            *[
                F.sum(F.when(distinct_index == 0, F.col(name))).alias(name)
                for name in sum_cols
            ],
            *[
                F.count(F.when(distinct_index == position, F.col("_value"))).alias(name)
                for position, name in enumerate(distinct_cols)
            ],
        )
    )
