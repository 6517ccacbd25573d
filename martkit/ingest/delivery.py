"""List delivered files as a DataFrame and read their records.

Each row describes one file: the `FILE_KEY` columns, its size in `bytes`, and its `content` or its
`path`. The fingerprint changes whenever the file may have changed.
"""

from collections.abc import Callable, Mapping
from datetime import date
from urllib.parse import quote

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.numbers import parse_as_type
from martkit.functions.times import parse_date
from martkit.ingest import streams
from martkit.operators.frames import literal_rows
from martkit.operators.sizes import spread
from martkit.sources.exports import Export
from martkit.sources.files import Location
from martkit.sources.schemas import RAW_TABLES

FILE_KEY = ["file_id", "load_date", "table_name", "fingerprint"]
FILE_NAMES = {f"{name.removeprefix('raw_')}.csv": name for name in RAW_TABLES}


def parse_load_date(value: date | str | None) -> date:
    """Parse a load date, defaulting to today. Strings must be valid yyyy-MM-dd dates."""
    if isinstance(value, str) and date.fromisoformat(value).isoformat() != value:
        raise ValueError(f"the load date {value!r} isn't written yyyy-MM-dd")
    return (
        date.fromisoformat(value) if isinstance(value, str) else value or date.today()
    )


def delivered_files(
    spark: SparkSession,
    source_dir: str,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Return the folder's `csv_files` table or, if absent, its mapped CSV files as one load."""
    export = Export(spark, source_dir)
    if not (export.folder / "csv_files.parquet").exists():
        files = list_delivery_folder(
            spark, source_dir, parse_load_date(load_date), mapping
        )
        return files.where("table_name IS NOT NULL").drop("file_name")
    return spread(export["csv_files"], "file_id").withColumns(
        {
            "fingerprint": F.xxhash64("content"),
            "bytes": F.octet_length("content").cast("bigint"),
            "path": F.lit(None).cast("string"),
        }
    )


def list_delivery_folder(
    spark: SparkSession,
    folder: str,
    load_date: date,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Recursively list a folder's CSV files, including empty ones, with their `file_name`.

    `mapping` maps exact file names to tables. Unmapped files have a null `table_name`.
    """
    uri = streams.to_uri(Location(spark, str(folder)))
    fs, root = streams.resolve_uri(uri)
    rows = [
        (
            quote(f.path[len(root) :]),
            f.base_name,
            mapping.get(f.base_name),
            f.size,
            f.mtime_ns,
        )
        for f in fs.get_file_info(FileSelector(root, recursive=True))
        if f.is_file and (f.base_name in mapping or f.extension.lower() == "csv")
    ]
    schema = "place string, file_name string, table_name string, bytes bigint, modified bigint"
    load_date_col = F.lit(load_date.isoformat())
    path = F.concat(F.lit(uri), "place")
    return spread(literal_rows(spark, rows, schema)).select(
        F.xxhash64(load_date_col, "place").alias("file_id"),
        load_date_col.alias("load_date"),
        "table_name",
        F.xxhash64(path, "bytes", "modified").alias("fingerprint"),
        "bytes",
        "file_name",
        F.lit(None).cast("string").alias("content"),
        path.alias("path"),
    )


def filter_valid_load_dates(files: DataFrame) -> DataFrame:
    """Parse `load_date` as a yyyy-MM-dd date and drop the files where it is invalid."""
    return files.withColumn("load_date", parse_date("load_date")).where(
        "load_date IS NOT NULL"
    )


def process_changed_files(
    files: DataFrame,
    previous_results: DataFrame | None,
    process: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `process` to new or changed files and reuse `previous_results` for the rest."""
    if previous_results is None:
        return process(files)
    reused = previous_results.join(files.select(FILE_KEY), FILE_KEY, "left_semi")
    return process(
        files.join(previous_results.select(FILE_KEY), FILE_KEY, "left_anti")
    ).unionByName(reused)


def read_file_headers(files: DataFrame) -> DataFrame:
    """Return each file's metadata and its `header`, which is null if the file has no records."""
    return streams.map_files(files, streams.header_row, "header array<string>")


def profile_files(files: DataFrame) -> DataFrame:
    """Return each file's metadata with its `form`, `column_count`, `row_count` and `widest`.

    `widest` is the maximum field count of any data record.
    """
    profile_schema = "form string, column_count bigint, row_count bigint, widest bigint"
    return streams.map_files(files, streams.shape_row, profile_schema)


def skipped_files(profiles: DataFrame) -> DataFrame:
    """Return the files that readers skip as invalid, with `form` renamed to `reason`."""
    return profiles.where(
        F.col("form").isin(*streams.INVALID_FORMATS)
    ).withColumnRenamed("form", "reason")


def read_file_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with the file's metadata, `record_number` and `fields`.

    The header is record 0, and an invalid file yields one row of nulls. Uses the standard
    library's CSV reader because Spark's can't number records or report their field counts.
    """
    schema = "record_number bigint, fields array<string>"
    return streams.map_files(
        files.drop("fingerprint", "bytes"), streams.record_rows, schema
    )


def field_at(position: int | Column) -> Column:
    """Return the field at `position` in a `read_file_records` row, or null if missing or empty."""
    field = F.get("fields", position)
    return F.when(field != "", field)


def read_with_schema(files: DataFrame, schema: StructType) -> DataFrame:
    """Read the files' records, applying `schema` by position and keeping the file metadata.

    Invalid files are skipped and header names are ignored. Missing, empty and unparseable fields
    are null, and extra fields are dropped.
    """
    columns = {
        field.name: parse_as_type(field_at(position), field.dataType)
        for position, field in enumerate(schema)
    }
    records = read_file_records(files).where("record_number > 0")
    return records.withColumns(columns).drop("record_number", "fields")
