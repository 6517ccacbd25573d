"""Approximate profiling: single-pass estimates that shuffle only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.frequent import most_frequent
from martkit.quality.columns import Cells
from martkit.sources.exports import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 5_000


def distinct_estimates(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    cells = Cells.of_hashes(tables)
    sketch = F.hll_sketch_agg("value", DISTINCT_SKETCH_BITS)
    estimates_df = cells.per_column(
        F.count("*").alias("non_null_count"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )
    return cells.named(estimates_df).fillna(0)


def quantile_estimates(
    tables: Tables, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles without interpolation, one row per numeric column and percentile."""
    cells = Cells.of_numbers(tables)
    fractions = [percentile / 100 for percentile in percentiles]
    estimates_df = cells.per_column(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    exploded_percentiles = F.posexplode(F.lit(list(percentiles)).cast("array<bigint>"))
    return (
        cells.named(estimates_df)
        .fillna({"value_count": 0})
        .select("*", exploded_percentiles.alias("position", "percentile"))
        .withColumn("approx_value", F.get("estimates", "position"))
        .select(
            "table_name", "column_name", "percentile", "value_count", "approx_value"
        )
    )


def find_heavy_hitters(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Return every value that makes up at least `min_share` of a string column's non-null rows.

    Values at or below half that share are never returned. The cutoff is midway between the two
    bounds, leaving a margin larger than the sketch's maximum error on each side.
    """
    cells = Cells.of_text(tables)
    candidates_df = cells.per_column(
        most_frequent("value", int(2 / min_share)).alias("leaders"),
        F.count("*").alias("total_rows"),
    )
    heavy_hitters_df = candidates_df.select(
        "column_id", F.inline("leaders").alias("value", "approx_rows"), "total_rows"
    ).where(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    return cells.named(heavy_hitters_df, how="inner")
