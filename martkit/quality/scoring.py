"""Score tables by their null and duplicate rates, and list their data quality issues."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.basics import quoted
from martkit.functions.classifiers import quality_band
from martkit.functions.exact import rounded_percent, to_cents
from martkit.operators.frames import union_all
from martkit.operators.sizes import MB, row_bytes
from martkit.quality.columns import present_value

# Points deducted per percent of nulls in each column, and per percent of duplicate rows.
NULL_PENALTY, DUPLICATE_PENALTY = 0.5, 2
# Percentage thresholds above which nulls and duplicate rows are reported as issues.
NULL_LIMIT, DUPLICATE_LIMIT = 10, 5

TABLE_COUNTS_SCHEMA = (
    "table_name string, column_names array<string>, row_count bigint, distinct_rows bigint,"
    " bytes bigint, null_counts array<bigint>"
)


def table_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows, distinct rows, bytes and per-column nulls in one pass, returning a single row."""
    frequency = F.col("_copies")
    null_counts = [
        F.sum(F.when(present_value(field).isNull(), frequency)) for field in df.schema
    ]
    distinct_df = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return distinct_df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(df.columns).alias("column_names"),
        F.sum(frequency).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(frequency * row_bytes(df.schema)).alias("bytes"),
        F.array(*null_counts).alias("null_counts"),
    )


def summarize_table_counts(count_dfs: Iterable[DataFrame]) -> DataFrame:
    """Derive each table's size, duplicate rate and null percentages from `table_counts` results."""
    duplicate_count = F.col("row_count") - F.col("distinct_rows")

    def build_null_pct_struct(name: Column, null_count: Column) -> Column:
        pct = rounded_percent(F.coalesce(null_count, F.lit(0)), "row_count")
        return F.struct(name.alias("column_name"), pct.alias("pct"))

    combined_df = union_all(count_dfs).fillna(0, ["row_count", "bytes"])
    return combined_df.select(
        "table_name",
        "row_count",
        F.array_size("column_names").cast("bigint").alias("column_count"),
        (F.col("bytes") / MB).alias("size_mb"),
        duplicate_count.alias("duplicate_rows"),
        rounded_percent(duplicate_count, "row_count").alias("duplicate_pct"),
        F.zip_with("column_names", "null_counts", build_null_pct_struct).alias("nulls"),
    )


def quality_scores(table_stats_df: DataFrame) -> DataFrame:
    """Add each table's quality score (0-100), its band and the mean score across tables.

    Empty tables get a null score. Null penalties are summed across columns, so two all-null
    columns are enough to score 0.
    """
    # Percentages have two decimals; integer hundredths compare exactly with the band thresholds.
    null_basis_points = F.aggregate(
        "nulls", F.lit(0).cast("bigint"), lambda acc, x: acc + to_cents(x["pct"])
    )
    penalty = NULL_PENALTY * null_basis_points + DUPLICATE_PENALTY * to_cents(
        "duplicate_pct"
    )
    score = F.when(
        F.col("row_count") > 0, F.greatest((10000 - penalty) / 100, F.lit(0.0))
    )
    scored_df = table_stats_df.withColumns(
        {
            "avg_null_pct": null_basis_points / 100 / F.col("column_count"),
            "quality_score": score,
        }
    ).drop("nulls")
    return scored_df.withColumns(
        {
            "band": quality_band("quality_score"),
            "avg_quality_score": scored_df.agg(F.avg("quality_score")).scalar(),
        }
    )


def issues(table_stats_df: DataFrame) -> DataFrame:
    """Return the columns above the null threshold and the tables above the duplicate threshold."""
    duplicate_pct_struct = F.struct(
        F.lit(None).cast("string").alias("column_name"),
        F.col("duplicate_pct").alias("pct"),
    )
    is_table_level = F.col("column_name").isNull()
    return (
        table_stats_df.select(
            "table_name", F.inline(F.concat("nulls", F.array(duplicate_pct_struct)))
        )
        .where(
            F.col("pct") > F.when(is_table_level, DUPLICATE_LIMIT).otherwise(NULL_LIMIT)
        )
        .withColumn(
            "issue", F.when(is_table_level, "duplicates").otherwise("null_values")
        )
        .select("table_name", "issue", "column_name", "pct")
    )
