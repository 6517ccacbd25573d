"""Streaming transformations and sinks for the order change feed.

Changes can arrive weeks late and none may be dropped, so there are no watermarks. Instead, state
is limited to a few values per key and stored on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.commerce import DELIVERED, FAILED_STATUSES
from martkit.functions.times import calendar_days, day_of, elapsed_hours, parse_time
from martkit.incremental.changes import VERSION_COLUMNS
from martkit.operators.joins import join
from martkit.quality.rules import ORDER_RULES
from martkit.sources.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from martkit.sources.tables import StoredTable
from martkit.streaming.runner import is_new_batch

LATE_AFTER_DAYS = 3


def current_states(changes: DataFrame) -> DataFrame:
    """Return each order's latest change, first change time and distinct change count."""
    latest_change = F.max(F.struct(*VERSION_COLUMNS, "order_status", DELIVERED_AT))
    return (
        changes.select("order_id", *VERSION_COLUMNS, "order_status", DELIVERED_AT)
        .where("order_id IS NOT NULL")
        .dropDuplicates(["change_id"])
        .groupBy("order_id")
        .agg(
            latest_change.alias("latest"),
            F.min("changed_at").alias("first_changed_at"),
            F.count("*").alias("change_count"),
        )
        .select(
            "order_id",
            "latest.change_id",
            "latest.changed_at",
            F.upper("latest.order_status").alias("order_status"),
            parse_time(f"latest.{DELIVERED_AT}").alias("delivered_at"),
            "first_changed_at",
            "change_count",
        )
    )


def deduplicate_changes(
    changes: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Deduplicate changes and set `is_late` where the load delay exceeds `late_after_days`."""
    is_late = calendar_days("changed_at", "load_date") > late_after_days
    return changes.dropDuplicates(["change_id"]).withColumn("is_late", is_late)


def add_status_counts(
    counts: StoredTable, late_changes: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Store a batch's late changes and update the on-time and late counts per day and status."""
    progress = {"batch": batch_id}
    key = ["day", "order_status"]
    if is_new_batch(late_changes, batch_id):
        late_changes.append(batch.where("is_late").drop("is_late"), properties=progress)
    if is_new_batch(counts, batch_id):
        totals = batch.groupBy(
            day_of("changed_at").alias("day"),
            F.upper("order_status").alias("order_status"),
        ).agg(
            F.count_if(~F.col("is_late")).alias("change_count"),
            F.count_if("is_late").alias("late_count"),
        )
        if counts.exists():
            existing = join(
                counts.read(), totals.select(*key), key, "left_semi", nulls_match=True
            )
            totals = (
                totals.unionByName(existing).groupBy(*key).sum().toDF(*totals.columns)
            )
        counts.upsert(totals, key, properties=progress)


def rule_results(changes: DataFrame) -> DataFrame:
    """Count total and failing rows for each load date and row-level order rule."""
    results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.test).alias("test"),
            F.count("*").alias("row_count"),
            F.count_if(rule.suspects()).alias("failing_rows"),
        )
        for rule in ORDER_RULES
        if rule.is_row_level
    ]
    return (
        changes.groupBy("load_date")
        .agg(F.array(*results).alias("results"))
        .select("load_date", F.inline_outer("results"))
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def deadlines(changes: DataFrame) -> DataFrame:
    """Return each order's earliest delivery estimate, first close time and last change time."""
    is_closed = F.upper("order_status").isin(DELIVERED, *FAILED_STATUSES)
    return changes.groupBy("order_id").agg(
        F.min(parse_time(ESTIMATED_DELIVERY_AT)).alias("due_at"),
        F.min(F.when(is_closed, F.col("changed_at"))).alias("closed_at"),
        F.max("changed_at").alias("seen_at"),
    )


def update_alerts(
    alerts: StoredTable, open_orders: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Insert, update and delete overdue alerts for a batch of `deadlines`.

    The feed's maximum event time serves as the current time. Open orders are stored and checked
    against it after every batch, so they can become overdue without receiving a change event.
    Only alerts that are new or whose order changed are written.
    """
    previous_ts = F.lit(alerts.properties().get("clock")).cast("timestamp_ntz")
    max_event_time = batch.agg(
        F.greatest(F.max("seen_at"), previous_ts).cast("string")
    ).first()[0]
    as_of_ts = F.lit(max_event_time).cast("timestamp_ntz")
    progress = {"batch": batch_id, "clock": max_event_time}

    orders_with_due_date = batch.where(
        "order_id IS NOT NULL AND due_at IS NOT NULL"
    ).drop("seen_at")
    closed_orders = orders_with_due_date.where("closed_at IS NOT NULL")
    open_orders.upsert(
        orders_with_due_date.where("closed_at IS NULL"),
        ["order_id"],
        closed_orders,
        progress,
    )
    overdue = orders_with_due_date.where(
        F.col("due_at") < F.coalesce("closed_at", as_of_ts)
    )
    newly_overdue = open_orders.read().where(
        (F.col("due_at") >= previous_ts) & (F.col("due_at") < as_of_ts)
    )
    alert_updates = overdue.unionByName(newly_overdue).distinct()
    alerts.upsert(
        alert_updates,
        ["order_id"],
        closed_orders.where("closed_at <= due_at"),
        progress,
    )


def current_alerts(alerts: StoredTable) -> DataFrame:
    """Return alerts with `overdue_hours`, as of the stored maximum event time for open orders."""
    as_of_ts = F.lit(alerts.properties().get("clock")).cast("timestamp_ntz")
    overdue_hours = elapsed_hours("due_at", F.coalesce("closed_at", as_of_ts))
    return alerts.read().withColumn("overdue_hours", overdue_hours)
