"""Build a full profile from row and value frequencies, with one scan per table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from martkit.functions.basics import finite_or_null
from martkit.operators.quantiles import exact_quantiles
from martkit.operators.sizes import row_bytes
from martkit.quality.columns import column_of, present_value

# Sentinel position for the whole row; column positions start at 1.
WHOLE_ROW_POSITION = 0
DIGEST_LENGTH = 64


def is_numeric_field(field: StructField) -> bool:
    return isinstance(field.dataType, (NumericType, BooleanType))


def frequencies(table_name: str, df: DataFrame) -> DataFrame:
    """Return the `count`, `number` and `length` of each distinct value at each `position`.

    Long strings and serialized rows are shuffled as SHA-256 digests. Row length is in bytes.
    """

    def build_cell(
        value: Column, number: Column | None, length: Column | None
    ) -> Column:
        return F.struct(
            value.cast("string").alias("value"),
            F.lit(number).cast("double").alias("number"),
            F.lit(length).cast("bigint").alias("length"),
        )

    values = [present_value(field) for field in df.schema]
    string_values = [
        F.coalesce(value.cast("string"), column_of(field).cast("string"))
        for field, value in zip(df.schema, values, strict=True)
    ]
    cells = [
        build_cell(F.to_json(F.array(string_values)), None, row_bytes(df.schema))
    ] + [
        build_cell(
            value,
            finite_or_null(value) if is_numeric_field(field) else None,
            F.length(value) if isinstance(field.dataType, StringType) else None,
        )
        for field, value in zip(df.schema, values, strict=True)
    ]
    text = F.col("cell.value")
    value_key = F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
    return (
        df.select(F.posexplode(F.array(cells)).alias("position", "cell"))
        .groupBy("position", value_key.alias("value"), "cell.number", "cell.length")
        .count()
        .withColumns(
            {"table_name": F.lit(table_name), "present": F.col("value").isNotNull()}
        )
        .drop("value")
    )


def compute_column_statistics(value_counts: DataFrame) -> DataFrame:
    """Aggregate stored `frequencies` into one row of statistics per table and position."""
    keys = ["table_name", "position"]
    count = F.col("count")
    number = F.col("number")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    basic_stats = value_counts.groupBy(keys).agg(
        count_rows_where(F.col("present")).alias("non_null_count"),
        count_rows_where(~F.col("present")).alias("null_count"),
        F.count_if("present").alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.sum(count * F.col("length")).alias("total_length"),
        count_rows_where(F.col("length") == 0).alias("empty_strings"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    averages = exact_quantiles(
        value_counts, keys, "number", {"median": 0.5}, "mean", weight=count
    )
    sum_of_squares = F.sum(count * (number - F.col("mean")) ** 2)
    numeric_stats = (
        value_counts.join(
            F.broadcast(averages), keys
        )  # Safe to broadcast: one row per column
        .groupBy(averages.columns)
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1)).alias("std")
        )
    )
    return basic_stats.join(numeric_stats, keys, "left")
