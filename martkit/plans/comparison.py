"""Diff two builds of the same tables by key and by column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from martkit.operators.frames import literal_rows, union_all
from martkit.operators.joins import join
from martkit.operators.narrowing import rough_key_filter
from martkit.sources.exports import Tables
from martkit.sources.scratch import materialize
from martkit.sources.tables import Warehouse

# Bit flags indicating which builds contain a row, key or value.
OLD, NEW, BOTH = 1, 2, 3
DECIMALS = 6
KEY_COLUMNS = ["table_name", "key"]
COLUMNS_SCHEMA = "table_name string, place int, column_name string"
# A row digest is a truncated SHA-256, split into chunks of hex digits that each fit in a bigint.
DIGEST, PART_DIGITS = ("high", "low"), 15


def compare_builds(old: Tables, new: Tables, report_warehouse: Warehouse) -> DataFrame:
    """Count the added, removed, common and changed keys for each table and column.

    A table's key is its first column. A common key has changed in a column if its set of distinct
    values differs, so duplicate rows are ignored; doubles are compared to six decimal places.
    Writes `comparison/keys` and `comparison/values` to `report_warehouse`. The latter has one row
    for each value found only in the 'old' or only in the 'new' build.

    The first pass shuffles only keys and 120-bit row digests. Rows of common keys with more than
    one digest are then read again and compared column by column.
    """
    rows = union_all(
        _normalize_for_comparison(name, build[name].select(old[name].columns), side)
        for name in old
        for build, side in ((old, OLD), (new, NEW))
    )
    sides = F.col("sides")
    key_diff_df = materialize(_diff_keys(rows))
    change_type = F.when(sides == NEW, "added").otherwise("removed").alias("change")
    report_warehouse.table("comparison", "keys").replace(
        key_diff_df.where(sides != BOTH).select(*KEY_COLUMNS, change_type)
    )

    column_entries = [
        (name, *column) for name in old for column in enumerate(old[name].columns[1:])
    ]
    columns_df = literal_rows(report_warehouse.spark, column_entries, COLUMNS_SCHEMA)
    mismatched_keys_df = key_diff_df.where((sides == BOTH) & F.col("differs")).select(
        KEY_COLUMNS
    )
    candidates_df = rows.transform(rough_key_filter(mismatched_keys_df, "key"))
    value_diff_df = report_warehouse.table("comparison", "values").replace(
        join(
            candidates_df,
            mismatched_keys_df,
            KEY_COLUMNS,
            "left_semi",
            nulls_match=True,
        )
        .select(*KEY_COLUMNS, sides, F.posexplode("cells").alias("place", "value"))
        .groupBy(*KEY_COLUMNS, "place", "value")
        .agg(F.bit_or(sides).alias("sides"))
        .where(sides != BOTH)
        .join(columns_df, ["table_name", "place"])
        .withColumn("build", F.when(sides == OLD, "old").otherwise("new"))
        .select(*KEY_COLUMNS, "column_name", "build", "value")
    )

    side_by_metric = {"added_keys": NEW, "removed_keys": OLD, "common_keys": BOTH}
    key_counts_df = key_diff_df.groupBy("table_name").agg(
        *[
            F.sum(F.when(sides == side, F.col("count"))).alias(name)
            for name, side in side_by_metric.items()
        ]
    )
    change_counts_df = value_diff_df.groupBy("table_name", "column_name").agg(
        F.count_distinct(F.struct("key")).alias("changed_keys"),
        F.min("key").alias("example_key"),
    )
    summary_df = columns_df.drop("place").join(key_counts_df, "table_name", "left")
    return summary_df.join(
        change_counts_df, ["table_name", "column_name"], "left"
    ).fillna(0)


def _diff_keys(rows: DataFrame) -> DataFrame:
    """Return the builds containing each key (`sides`) and whether its row digest `differs`.

    Unchanged keys are collapsed into one count per table.
    """
    lengths = F.array_join(
        F.transform("cells", lambda cell: F.octet_length(cell)), ",", "null"
    )
    hashed_df = rows.withColumn("sha", F.sha2(F.concat_ws(":", lengths, "cells"), 256))
    digest_parts = {
        name: F.conv(F.substring("sha", 1 + i * PART_DIGITS, PART_DIGITS), 16, 10).cast(
            "bigint"
        )
        for i, name in enumerate(DIGEST)
    }
    has_digest_mismatch = F.greatest(*[F.min(name) != F.max(name) for name in DIGEST])
    return (
        hashed_df.withColumns(digest_parts)
        .groupBy(KEY_COLUMNS)
        .agg(F.bit_or("sides").alias("sides"), has_digest_mismatch.alias("differs"))
        .withColumn(
            "key", F.when((F.col("sides") != BOTH) | F.col("differs"), F.col("key"))
        )
        .groupBy(*KEY_COLUMNS, "sides", "differs")
        .count()
    )


def _normalize_for_comparison(table_name: str, rows: DataFrame, side: int) -> DataFrame:
    key_col, *value_cols = map(_cast_to_string, rows.schema)
    return rows.select(
        F.lit(table_name).alias("table_name"),
        key_col.alias("key"),
        F.array(value_cols).alias("cells"),
        F.lit(side).alias("sides"),
    )


def _cast_to_string(field: StructField) -> Column:
    is_double = isinstance(field.dataType, DoubleType)
    return (
        F.round(field.name, DECIMALS) + 0.0 if is_double else F.col(field.name)
    ).cast("string")
