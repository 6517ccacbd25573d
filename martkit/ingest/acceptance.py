"""Delivery acceptance: build an inventory, persist it and report missing tables."""

import logging
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row

from martkit.ingest.delivery import process_changed_files, filter_valid_load_dates
from martkit.ingest.inspection import audit_files, build_inventory
from martkit.operators.frames import literal_rows
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)


class IncompleteDeliveryError(RuntimeError):
    """Raised when an expected table has no file for a load date."""


def accept_delivery(
    files: DataFrame, warehouse: Warehouse, require_complete: bool = False
) -> DataFrame:
    """Persist the file audits and the delivery's JSON metadata, and return the inventory.

    Missing tables are logged and flagged in the `complete` column. With `require_complete` they
    also raise `IncompleteDeliveryError`, after everything has been persisted. Files that are
    unchanged since the last run reuse their audits and aren't parsed again.
    """
    audit_table = warehouse.table("quality", "delivered_files")
    previous_audits = audit_table.read() if audit_table.exists() else None
    inventory = build_inventory(
        audit_table.replace(
            process_changed_files(
                filter_valid_load_dates(files), previous_audits, audit_files
            )
        )
    )
    entries = sorted(
        inventory.collect()
    )  # Safe to collect: only nine rows per load date
    by_date = groupby(entries, attrgetter("load_date"))
    loads = {str(day): _build_load_metadata(list(rows)) for day, rows in by_date}
    warehouse.reports("deliveries").append({"loads": loads})
    if missing := {
        day: load["missing"] for day, load in loads.items() if load["missing"]
    }:
        log.warning("incomplete delivery, missing: %s", missing)
        if require_complete:
            raise IncompleteDeliveryError(f"missing tables: {missing}")
    return literal_rows(warehouse.spark, entries, inventory.schema).drop("message")


def _build_load_metadata(entries: list[Row]) -> dict:
    valid_entries = [entry for entry in entries if entry.status == "ok"]
    return {
        "tables": {
            e.table_name: {
                "rows": e.row_count,
                "columns": e.column_count,
                "size_mb": e.size_mb,
            }
            for e in valid_entries
        },
        "total_rows": sum(entry.row_count for entry in valid_entries),
        "total_size_mb": sum(entry.size_mb for entry in valid_entries),
        "errors": {
            entry.table_name: entry.message for entry in entries if entry.message
        },
        "missing": [entry.table_name for entry in entries if entry.status == "missing"],
    }
