"""Bronze tables: schema-on-read over the raw zone's CSV files, using the declared schemas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.numbers import parse_as_type
from martkit.ingest.delivery import read_with_schema
from martkit.ingest.raw_zone import Load, RawZone
from martkit.ingest.streams import IRREGULAR, PLAIN, to_uri
from martkit.ingest.upload import FILE_SUFFIX
from martkit.operators.frames import literal_rows, union_all
from martkit.session import run_concurrently
from martkit.sources.descriptions import with_descriptions
from martkit.sources.exports import CSV_OPTIONS, Tables
from martkit.sources.schemas import RAW_SCHEMAS, RAW_TABLES, TEXT
from martkit.sources.tables import Warehouse


def read_loads(zone: RawZone, table_name: str, loads: Sequence[Load]) -> DataFrame:
    """Read the given loads of a table, with their `load_date`. File contents are streamed."""
    schema, dfs = RAW_SCHEMAS[table_name], []
    if any(load.plain_files for load in loads):
        dfs.append(_read_plain_csv(zone, table_name, loads))
    if irregular_loads := [load for load in loads if load.irregular_files]:
        path = F.concat_ws("/", F.lit(to_uri(zone.location)), "folder", "name").alias(
            "path"
        )
        files = zone.files_of(irregular_loads).where(F.col("form") == IRREGULAR)
        num_partitions = zone.location.spark.sparkContext.defaultParallelism
        content = F.lit(None).cast("string").alias("content")
        files = files.select(
            F.col("load_date").cast("date"), content, path
        ).repartition(num_partitions)
        dfs.append(read_with_schema(files, schema))
    output_schema = StructType([*StructType.fromDDL("load_date date"), *schema])
    return union_all(dfs or [literal_rows(zone.location.spark, [], output_schema)])


def _read_plain_csv(zone: RawZone, table_name: str, loads: Sequence[Load]) -> DataFrame:
    """Read plain files with Spark's CSV reader, using LF as the only line separator.

    This preserves quoted line breaks but leaves the CR of a CRLF on the last field. Trimming it
    is safe because no value in a plain file ends in CR.
    """
    schema = RAW_SCHEMAS[table_name]
    reader = zone.location.spark.read.options(
        basePath=(zone.location / table_name).path,
        pathGlobFilter=f"*.{PLAIN}{FILE_SUFFIX}",
        lineSep="\n",
        **CSV_OPTIONS,
    )
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    folders = [(zone.location / load.path).path for load in loads if load.plain_files]
    df = reader.csv(folders, string_schema)
    if len(df.inputFiles()) != sum(load.plain_files for load in loads):
        current_files = zone.files_of(loads).select(
            F.concat_ws("/", "folder", "name").alias("file")
        )
        relative_path = F.substring_index("_metadata.file_path", "/", -5)
        df = df.withColumn("file", relative_path).join(
            current_files, "file", "left_semi"
        )

    def parse_column(name: str) -> Column:
        text = F.rtrim(name, F.lit("\r"))
        return parse_as_type(F.when(text != "", text), schema[name].dataType).alias(
            name
        )

    is_empty_line = F.col(schema.names[0]).eqNullSafe("\r")
    load_date = F.make_date("year", "month", "day").alias("load_date")
    return df.where(~is_empty_line).select(load_date, *map(parse_column, schema.names))


def read_bronze(zone: RawZone, table_name: str) -> DataFrame:
    """Read all loads of a table, with their `load_date`. Filtering on it prunes partitions."""
    loads = [load for load in zone.loads() if load.table_name == table_name]
    return read_loads(zone, table_name, loads)


def register_bronze(zone: RawZone, prefix: str = "bronze_") -> Tables:
    """Create or replace the nine `<prefix><table>` temporary views over all loads.

    Other sessions of the application can query them under the same names in `global_temp`.
    """
    spark = zone.location.spark
    loads = list(zone.loads())

    def register_view(name: str) -> DataFrame:
        df = read_loads(zone, name, [load for load in loads if load.table_name == name])
        df.createOrReplaceTempView(prefix + name)
        df.createOrReplaceGlobalTempView(prefix + name)
        return spark.table(prefix + name)

    return {name: register_view(name) for name in RAW_TABLES}


def store_latest_loads(warehouse: Warehouse, up_to: date | None = None) -> Tables:
    """Parse each table's last load on or before `up_to` into the warehouse's bronze layer.

    Each load is a full export. One that the layer already holds isn't parsed again.
    """
    zone = RawZone.of(warehouse)

    def store_table(name: str) -> DataFrame:
        loads = zone.latest_load(name, up_to)
        table = warehouse.table("bronze", name)
        if table.properties() != _build_commit_metadata(loads):
            df = read_loads(zone, name, loads).drop("load_date")
            table.replace(
                with_descriptions(name, df), properties=_build_commit_metadata(loads)
            )
        return table.read()

    return dict(
        zip(
            RAW_TABLES,
            run_concurrently(warehouse.spark, store_table, RAW_TABLES),
            strict=True,
        )
    )


def read_latest_load(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table's latest load from the bronze layer if up to date, otherwise from raw files."""
    zone = RawZone.of(warehouse)
    table = warehouse.table("bronze", table_name)
    loads = zone.latest_load(table_name)
    if table.properties() == _build_commit_metadata(loads):
        return table.read()
    return read_loads(zone, table_name, loads).drop("load_date")


def _build_commit_metadata(loads: Sequence[Load]) -> dict:
    return {"loads": [[load.load_date, load.digest] for load in loads]}


def bronze_control_totals(tables: Tables) -> DataFrame:
    """Compute row counts, non-null counts and control totals per table, load date and column.

    The control total is the sum of a numeric column's values or of a string column's lengths.
    """

    def compute_totals(table_name: str) -> DataFrame:
        column_stats = []
        for field in RAW_SCHEMAS[table_name]:
            measure = (
                F.length(field.name) if field.dataType == TEXT else F.col(field.name)
            )
            column_stats.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.count("*").alias("row_count"),
                    F.count(field.name).alias("non_null_count"),
                    F.coalesce(F.sum(measure.cast("double")), F.lit(0.0)).alias(
                        "control_total"
                    ),
                )
            )
        by_date = (
            tables[table_name]
            .groupBy("load_date")
            .agg(F.array(*column_stats).alias("columns"))
        )
        return by_date.select(
            F.lit(table_name).alias("table_name"), "load_date", F.inline("columns")
        )

    return union_all(map(compute_totals, tables))
