"""Validate a delivery before loading: completeness, headers, data types and malformed records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.classifiers import first_matching_label
from martkit.functions.numbers import parse_as_type
from martkit.ingest.delivery import (
    field_at,
    read_file_headers,
    read_file_records,
    profile_files,
)
from martkit.ingest.streams import UNBALANCED
from martkit.operators.joins import join
from martkit.operators.sizes import MB
from martkit.sources.schemas import INTEGER, NUMBER, RAW_SCHEMAS, RAW_TABLES, TEXT


def _lookup_by_table(schema_to_literal: Callable[[StructType], Column]) -> Column:
    """Look up a literal built from the schema of the row's table; null for an unknown table."""
    literals = F.array(*map(schema_to_literal, RAW_SCHEMAS.values()))
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(RAW_TABLES)), literals), "table_name"
    )


def expected_column_names() -> Column:
    """Return the declared column names of the row's table, or null for an unknown table."""
    return _lookup_by_table(lambda schema: F.lit(schema.names))


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's size, row and column counts, and an `error` if it fails to parse."""
    extra_fields_error = F.format_string(
        "a record has %d fields, the header %d", "widest", "column_count"
    )
    error = (
        F.when(F.col("form") == UNBALANCED, "a quoted field is never closed")
        .when(F.col("column_count").isNull(), "there is no header")
        .when(F.col("widest") > F.col("column_count"), extra_fields_error)
    )
    return profile_files(files).withColumn("error", error).drop("form", "widest")


def build_inventory(audited_files: DataFrame) -> DataFrame:
    """Return the status, size and error `message` per load date and expected table.

    The status is 'ok', 'missing' or 'error'.
    """
    has_error = F.col("error").isNotNull()
    error_message = F.format_string("file %d: %s", "file_id", "error")
    delivered = audited_files.groupBy("load_date", "table_name").agg(
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.max("column_count").cast("bigint").alias("column_count"),
        (F.sum("bytes") / MB).alias("size_mb"),
        F.min_by(error_message, F.when(has_error, F.col("file_id"))).alias("message"),
    )
    expected = (
        audited_files.select("load_date")
        .distinct()
        .withColumn("table_name", F.explode(F.lit(list(RAW_TABLES))))
    )
    is_missing = F.col("file_count").isNull()
    is_error_free = F.col("message").isNull()
    return expected.join(delivered, ["load_date", "table_name"], "left").select(
        "load_date",
        "table_name",
        first_matching_label(
            [(is_missing, "missing"), (is_error_free, "ok")], "error"
        ).alias("status"),
        F.coalesce("file_count", F.lit(0)).alias("file_count"),
        *[
            F.when(is_error_free, F.coalesce(name, F.lit(0))).alias(name)
            for name in ("row_count", "column_count", "size_mb")
        ],
        F.bool_and(~is_missing).over(Window.partitionBy("load_date")).alias("complete"),
        "message",
    )


def compare_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the declared schema, listing missing and extra columns."""
    header = F.col("header")
    declared = F.col("declared")
    status = first_matching_label(
        [
            (declared.isNull(), "unknown_table"),
            (header.isNull(), "no_header"),
            (header == declared, "ok"),
            (F.sort_array(header) == F.sort_array(declared), "reordered"),
        ],
        "changed",
    )
    extra_columns = F.when(
        declared.isNotNull(), F.filter(header, lambda n: ~F.array_contains(declared, n))
    )
    headers = read_file_headers(files).withColumn("declared", expected_column_names())
    return headers.select(
        "file_id",
        "load_date",
        "table_name",
        status.alias("status"),
        F.array_join(F.array_except(declared, header), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per load date, table and header column."""
    header = F.col("header")
    column_positions = F.transform(
        F.array_distinct(header),
        lambda name: F.struct(
            name.alias("column_name"),
            (F.array_position(header, name) - 1).cast("int").alias("position"),
        ),
    )
    layouts = read_file_headers(files).select(
        "file_id", column_positions.alias("columns")
    )
    field_values = (
        join(read_file_records(files), layouts, "file_id")
        .where("record_number IS NOT NULL")
        .select("*", F.inline("columns"))
        .withColumn(
            "value", F.when(F.col("record_number") > 0, field_at(F.col("position")))
        )
    )
    type_rank = (
        F.when(parse_as_type("value", INTEGER).isNotNull(), 0)
        .when(parse_as_type("value", NUMBER).isNotNull(), 1)
        .when(F.col("value").isNotNull(), 2)
    )
    max_rank = F.max(type_rank)
    inferred_type = first_matching_label(
        [(max_rank == 0, "bigint"), (max_rank == 1, "double")], "string"
    )
    return field_values.groupBy("load_date", "table_name", "column_name").agg(
        inferred_type.alias("inferred_type"), F.count("value").alias("non_null_count")
    )


def _first_invalid_number() -> Column:
    """Return the `position` and `name` of the record's first unparseable number, or null."""

    def is_unparseable(column: Column) -> Column:
        text = field_at(column["position"])
        as_integer = parse_as_type(text, INTEGER)
        as_double = parse_as_type(text, NUMBER)
        return (
            text.isNotNull()
            & F.when(column["is_whole"], as_integer).otherwise(as_double).isNull()
        )

    return F.get(F.filter(_lookup_by_table(_numeric_columns), is_unparseable), 0)


def _numeric_columns(schema: StructType) -> Column:
    columns = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("name"),
            F.lit(field.dataType == INTEGER).alias("is_whole"),
        )
        for position, field in enumerate(schema)
        if field.dataType != TEXT
    ]
    return F.array(*columns)


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Find invalid files and records with extra fields or unparseable numbers, keeping `fields`."""
    known_table_files = files.where(F.col("table_name").isin(*RAW_TABLES)).select(
        "file_id",
        "table_name",
        F.array_size(expected_column_names()).alias("declared_width"),
        "content",
        "path",
    )
    field_count = F.array_size("fields")
    has_extra_fields = field_count > F.col("declared_width")
    records = (
        read_file_records(known_table_files)
        .where("record_number IS DISTINCT FROM 0")
        .withColumn(
            "bad",
            F.explode(F.array(F.when(~has_extra_fields, _first_invalid_number()))),
        )
    )
    error_type = first_matching_label(
        [
            (F.col("record_number").isNull(), "broken_file"),
            (has_extra_fields, "extra_fields"),
            (F.col("bad").isNotNull(), "bad_number"),
        ]
    )
    return records.where(error_type.isNotNull()).select(
        "file_id",
        "table_name",
        F.coalesce("record_number", F.lit(0)).cast("bigint").alias("record_number"),
        error_type.alias("fault"),
        field_count.cast("bigint").alias("field_count"),
        F.col("bad.name").alias("column_name"),
        field_at(F.col("bad.position")).alias("bad_value"),
        "fields",
    )
