"""Ingestion jobs that read a `csv_files` table or individual CSV files from `source_dir`.

Individual files are treated as the delivery for `load_date`, which defaults to today, and
`mapping` maps their file names to tables.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.ingest import bronze, folders, inspection
from martkit.ingest.acceptance import accept_delivery
from martkit.ingest.delivery import (
    FILE_NAMES,
    delivered_files,
    profile_files,
    skipped_files,
)
from martkit.ingest.raw_zone import RawZone
from martkit.sources.tables import Warehouse


def _raw_zone(spark: SparkSession, output_dir: str | None) -> RawZone:
    return RawZone.of(Warehouse(spark, output_dir))


def source_inventory(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    require_complete: bool = False,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Report the tables delivered in each load, with their parse status and size."""
    files = delivered_files(spark, source_dir, load_date, mapping)
    return accept_delivery(files, Warehouse(spark, output_dir), require_complete)


def land_raw_zone(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Archive delivered files unchanged by table and load date, with a manifest for each date."""
    return _raw_zone(spark, output_dir).land(
        delivered_files(spark, source_dir, load_date, mapping)
    )


def load_delivery_folder(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Backfill or reload one date from CSV files and return the delivery report for all dates."""
    zone = _raw_zone(spark, output_dir)
    folders.load_folder(zone, source_dir, load_date, mapping)
    return folders.delivery_report(zone)


def register_bronze_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Land the delivery, register the nine `bronze_` views and return their control totals."""
    zone = _raw_zone(spark, output_dir)
    zone.land(delivered_files(spark, source_dir, load_date, mapping))
    return bronze.bronze_control_totals(bronze.register_bronze(zone))


def read_bronze_reviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the review files and read back all their loads, preserving free-text fields."""
    zone = _raw_zone(spark, output_dir)
    zone.land(
        delivered_files(spark, source_dir).where("table_name = 'raw_reviews'"),
        partial=True,
    )
    return bronze.read_bronze(zone, "raw_reviews")


def validate_file_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect schema drift. Columns are read by position, so a changed header shifts values."""
    return inspection.compare_headers(delivered_files(spark, source_dir))


def infer_csv_types(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer column types from every delivered value, and store the list of skipped files."""
    files = delivered_files(spark, source_dir)
    skipped = skipped_files(
        profile_files(files).select("file_id", "load_date", "table_name", "form")
    )
    Warehouse(spark, output_dir).table("quality", "skipped_files").replace(skipped)
    return inspection.infer_types(files)


def quarantine_csv_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine files and records that would lose data in bronze, storing their raw fields."""
    malformed = inspection.find_malformed_records(delivered_files(spark, source_dir))
    quarantined = (
        Warehouse(spark, output_dir)
        .table("quarantine", "csv_records")
        .replace(malformed)
    )
    return quarantined.drop("fields")
