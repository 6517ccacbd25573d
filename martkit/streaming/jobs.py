"""Streaming jobs. Each processes all available data, stops, and returns its output table.

When rerun with the same `output_dir`, a job processes only new files. An interrupted job resumes
without losing or duplicating rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martkit.ingest.delivery import delivered_files
from martkit.sources.tables import Warehouse
from martkit.streaming import orders, reviews, sales
from martkit.streaming.runner import (
    FILES_PER_BATCH,
    with_cached_batch,
    run_stream_to_table,
    stream_table,
    make_upsert_sink,
)

LAYER = "live"


def stream_order_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track every order's current status from the change feed."""
    table = Warehouse(spark, output_dir).table(LAYER, "order_states")
    changes = stream_table(spark, source_dir, "order_changes", files_per_batch)
    return run_stream_to_table(
        orders.current_states(changes),
        "update",
        make_upsert_sink(table, "order_id"),
        table,
    )


def stream_daily_status_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count distinct changes per day and status, tracking those over three days late separately."""
    warehouse = Warehouse(spark, output_dir)
    counts = warehouse.table(LAYER, "daily_status_counts")
    sink = partial(
        orders.add_status_counts, counts, warehouse.table(LAYER, "late_changes")
    )
    changes = stream_table(spark, source_dir, "order_changes", files_per_batch)
    return run_stream_to_table(
        orders.deduplicate_changes(changes), "append", with_cached_batch(sink), counts
    )


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate changes against the row-level order rules and aggregate results by load date."""
    table = Warehouse(spark, output_dir).table(LAYER, "order_tests")
    changes = stream_table(spark, source_dir, "order_changes", files_per_batch)
    return run_stream_to_table(
        orders.rule_results(changes),
        "update",
        make_upsert_sink(table, "load_date"),
        table,
    )


def stream_overdue_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain an alert for every order that is, or was, open past its estimated delivery date."""
    warehouse = Warehouse(spark, output_dir)
    alerts = warehouse.table(LAYER, "overdue_alerts")
    sink = partial(orders.update_alerts, alerts, warehouse.table(LAYER, "open_orders"))
    changes = stream_table(spark, source_dir, "order_changes", files_per_batch)
    run_stream_to_table(
        orders.deadlines(changes), "update", with_cached_batch(sink), alerts
    )
    return orders.current_alerts(alerts)


def stream_seller_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep every seller's orders, units, revenue and tier up to date as items arrive."""
    table = Warehouse(spark, output_dir).table(LAYER, "seller_sales")
    items = stream_table(spark, source_dir, "raw_order_items", files_per_batch)
    return run_stream_to_table(
        sales.aggregate_seller_totals(items),
        "update",
        make_upsert_sink(table, "seller_id"),
        table,
    )


def stream_file_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upload delivered item files to the inbox and append their cleaned records exactly once."""
    warehouse = Warehouse(spark, output_dir)
    inbox = warehouse.root / "inbox"
    items = warehouse.table("silver", "arrived_order_items")
    sales.deliver_to_inbox(delivered_files(spark, source_dir), inbox, "raw_order_items")
    sink = partial(
        sales.append_items, items, warehouse.table("quality", "skipped_item_files")
    )
    files = sales.stream_inbox_files(inbox, "raw_order_items", files_per_batch)
    return run_stream_to_table(files, "append", with_cached_batch(sink), items)


def stream_delivery_reviews(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Record negative reviews written within 30 days of delivery, regardless of arrival order."""
    warehouse = Warehouse(spark, output_dir)
    matches = warehouse.table(LAYER, "bad_delivery_reviews")
    sink = partial(
        reviews.append_matches, matches, warehouse.table(LAYER, "delivery_events")
    )
    events = reviews.deliveries_and_complaints(
        stream_table(spark, source_dir, "raw_orders", files_per_batch),
        stream_table(spark, source_dir, "raw_reviews", files_per_batch),
    )
    return run_stream_to_table(events, "append", with_cached_batch(sink), matches)
