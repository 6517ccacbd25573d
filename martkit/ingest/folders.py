"""Load folders of CSV files for given load dates and report on each date's delivery."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.ingest.bronze import read_bronze
from martkit.ingest.delivery import FILE_NAMES, parse_load_date, list_delivery_folder
from martkit.ingest.raw_zone import RawZone
from martkit.operators.frames import literal_rows, union_all
from martkit.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)

REPORT_SCHEMA = "load_date date, file_name string, table_name string, status string, file_count bigint"


def load_folder(
    zone: RawZone,
    folder: str,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> dict[str, dict]:
    """Land a folder's files as the full delivery for `load_date`, which defaults to today.

    Returns the `table_name`, `file_count` and `status` of each file name that is mapped or
    present. The status is 'landed', 'missing' or 'unmapped' (not loaded). An invalid date is
    rejected before any write, and a storage error is raised after the other tables have landed.
    """
    parsed_date = parse_load_date(load_date)
    files = list_delivery_folder(zone.location.spark, folder, parsed_date, mapping)
    file_counts = dict.fromkeys(mapping, 0) | dict(
        files.groupBy("file_name").count().collect()
    )
    results = {
        name: {
            "table_name": mapping.get(name),
            "status": (
                "unmapped" if name not in mapping else "landed" if count else "missing"
            ),
            "file_count": count,
        }
        for name, count in sorted(file_counts.items())
    }
    if not_landed := {
        name: e["status"] for name, e in results.items() if e["status"] != "landed"
    }:
        log.warning("delivery of %s: %s", parsed_date, not_landed)
    notes = {parsed_date.isoformat(): {"file_names": results}}
    load_summary = zone.land(files.where("table_name IS NOT NULL"), notes=notes)
    if not load_summary.where("status = 'failed'").isEmpty():
        raise OSError(
            f"some tables didn't land; see the manifests in {zone.location.path}"
        )
    return results


def delivery_report(zone: RawZone) -> DataFrame:
    """Return the latest `load_folder` results per date, with the current bronze `row_count`."""
    entries = [
        (date.fromisoformat(day), name, *entry.values())
        for day in zone.dates()
        for name, entry in (zone.manifests(day).latest() or {})
        .get("file_names", {})
        .items()
    ]
    records = union_all(
        read_bronze(zone, name).select("load_date", F.lit(name).alias("table_name"))
        for name in RAW_TABLES
    )
    row_counts = records.groupBy(records.columns).agg(F.count("*").alias("row_count"))
    report = literal_rows(zone.location.spark, entries, REPORT_SCHEMA)
    report_with_counts = report.join(row_counts, records.columns, "left").fillna(
        {"row_count": 0}
    )
    return report_with_counts.select(*report.columns, "row_count")
