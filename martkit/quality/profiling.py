"""Exact column statistics for any set of tables, given as a mapping of names to DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.exact import rounded_percent
from martkit.operators.frames import union_all
from martkit.operators.ordering import top_per_group
from martkit.operators.quantiles import exact_quantiles
from martkit.quality.columns import Cells
from martkit.sources.exports import Tables


def column_completeness(tables: Tables) -> DataFrame:
    """Return each column's data type, non-null, null and distinct counts, and null percentage."""
    count_exprs = (
        F.count("*").alias("non_null_count"),
        F.count_distinct("value").alias("distinct_count"),
    )
    column_counts_df = union_all(
        cells.named(cells.per_column(*count_exprs), "position", "data_type")
        for cells in Cells.by_type(tables)
    )
    table_name_dfs = [
        df.select(F.lit(name).alias("table_name")) for name, df in tables.items()
    ]
    row_counts_df = (
        union_all(table_name_dfs)
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
    joined_df = column_counts_df.join(row_counts_df, "table_name", "left")
    null_count = F.col("row_count") - F.col("non_null_count")
    return joined_df.fillna(0).select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "non_null_count",
        null_count.alias("null_count"),
        rounded_percent(null_count, "row_count").alias("null_pct"),
        "distinct_count",
    )


def numeric_statistics(tables: Tables) -> DataFrame:
    """Return the count, mean, exact median, min, max and sample stddev of each numeric column."""
    cells = Cells.of_numbers(tables)
    aggregates_df = cells.per_column(
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("std"),
    )
    medians_df = exact_quantiles(cells.values, ["column_id"], "value", {"median": 0.5})
    stats_df = medians_df.join(aggregates_df, "column_id").select(
        "column_id", "value_count", "mean", "median", "min_value", "max_value", "std"
    )
    return cells.named(stats_df).fillna({"value_count": 0})


def text_statistics(tables: Tables) -> DataFrame:
    """Return each string column's min and max length in code points and its empty string count."""
    cells = Cells.of_text(tables)
    length = F.length("value")
    stats_df = cells.per_column(
        F.min(length).cast("bigint").alias("min_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.count_if(length == 0).alias("empty_strings"),
    )
    return cells.named(stats_df).fillna({"empty_strings": 0})


def outlier_counts(tables: Tables, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return each numeric column's quartiles and its low and high outlier counts.

    An outlier is more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.
    """
    cells = Cells.of_numbers(tables)
    quartiles_df = exact_quantiles(
        cells.values, ["column_id"], "value", {"q1": 0.25, "q3": 0.75}
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    counts_df = (
        cells.beside(quartiles_df)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.count_if(value < q1 - iqr_multiplier * (q3 - q1)).alias("low_outliers"),
            F.count_if(value > q3 + iqr_multiplier * (q3 - q1)).alias("high_outliers"),
        )
    )
    return cells.named(counts_df).fillna(
        0, ["value_count", "low_outliers", "high_outliers"]
    )


def histograms(tables: Tables, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram, from min to max, for each non-empty numeric column."""
    cells = Cells.of_numbers(tables)
    ranges_df = cells.per_column(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    low, high = F.col("min_value"), F.col("max_value")
    bin_index = F.least(
        F.floor(bins * (F.col("value") - low) / (high - low)), F.lit(bins - 1)
    )
    bins_df = (
        cells.beside(ranges_df)
        .groupBy(
            *ranges_df.columns, F.when(high > low, bin_index).otherwise(0).alias("bin")
        )
        .count()
        .groupBy(*ranges_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1).cast("bigint")))
        )
    )
    value_count = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias(
        "value_count"
    )
    return cells.named(
        bins_df.select("column_id", "bin", value_count, low, high), how="inner"
    )


def top_values(tables: Tables, count: int = 10) -> DataFrame:
    """Return each string column's most frequent values and their share of its non-null rows."""
    cells = Cells.of_text(tables)
    frequencies_df = cells.values.groupBy("column_id", "value").agg(
        F.count("*").alias("row_count")
    )
    top_values_df = top_per_group(
        frequencies_df, ["column_id"], [F.desc("row_count"), "value"], count
    )
    totals_df = cells.per_column(F.count("*").alias("total"))
    share = (F.col("row_count") / F.col("total")).alias("share")
    ranked_df = top_values_df.join(totals_df, "column_id").select(
        "column_id", "rank", "value", "row_count", share
    )
    return cells.named(ranked_df, how="inner")
