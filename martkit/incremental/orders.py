"""Apply a batch of order changes to the stored orders or their status history.

Both operations are idempotent, and their results do not depend on batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.incremental.changes import (
    VERSION_COLUMNS,
    filter_newer_changes,
    with_null_version,
)
from martkit.operators.joins import key_filter
from martkit.operators.ordering import value_runs
from martkit.sources.tables import StoredTable


def build_initial_orders(raw_orders: DataFrame) -> DataFrame:
    """Build the initial orders table from the snapshot, adding version and `action` columns."""
    valid_orders = raw_orders.where("order_id IS NOT NULL")
    return with_null_version(valid_orders).withColumn("action", F.lit("unchanged"))


def merge_batch(
    orders: StoredTable, changes: DataFrame, progress: dict | None = None
) -> None:
    """Upsert changes that are newer than the stored version.

    `action` is "updated" for orders in the initial snapshot and "inserted" for all others.
    """
    in_snapshot = F.bool_or(F.col("action") != "inserted").alias("exported")
    action = F.when(F.col("exported"), "updated").otherwise("inserted")
    updates = filter_newer_changes(changes, orders, in_snapshot).withColumn(
        "action", action
    )
    orders.upsert(updates.drop("exported"), ["order_id"], properties=progress)


def _select_statuses(changes: DataFrame) -> DataFrame:
    status = F.upper("order_status").alias("order_status")
    return changes.where("order_id IS NOT NULL").select(
        "order_id", *VERSION_COLUMNS, status
    )


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per order and contiguous period with the same uppercase status."""
    status_runs = value_runs(
        _select_statuses(changes).distinct(),
        "order_id",
        "order_status",
        *VERSION_COLUMNS
    )
    return status_runs.select(
        "order_id",
        F.col("run").alias("version"),
        "order_status",
        F.col("starts").alias("valid_from"),
        F.col("ends").alias("valid_to"),
        F.col("ends").isNull().alias("is_current"),
    )


def extend_history(
    history: StoredTable,
    status_log: StoredTable,
    changes: DataFrame,
    progress: dict | None = None,
) -> None:
    """Append the batch to the status log and rebuild the history of the affected orders.

    The full log is needed because periods collapse consecutive versions with the same status, and
    a late-arriving change can split a period at one of those versions.
    """
    status_log.append(_select_statuses(changes))
    periods = build_status_periods(
        status_log.read(keep=key_filter(changes, "order_id"))
    )
    history.upsert(periods, ["order_id"], properties=progress)
