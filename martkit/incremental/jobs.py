"""Jobs that apply `order_changes` to stored tables.

The first run against an `output_dir` performs the initial load. Later runs and restarts resume
from the last committed batch. The order fact and seller dimension are refreshed in place in the
gold layer, so updates are visible to analyses and through published table names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martkit.incremental import marts, orders
from martkit.incremental.changes import CATCH_UP_BATCHES, VERSION_COLUMNS, PendingLoads
from martkit.incremental.snapshots import diff_loads
from martkit.ingest.delivery import (
    read_with_schema,
    delivered_files,
    filter_valid_load_dates,
)
from martkit.inputs import Sources
from martkit.models.audit import drop_audit_columns
from martkit.models.catalog import ITEMS, Models, get_model_table
from martkit.plans.publishing import republish
from martkit.sources.schemas import RAW_SCHEMAS
from martkit.sources.tables import StoredTable, Warehouse

LAYER = "current"


def _has_column(table: StoredTable, col_name: str) -> bool:
    """Return whether the table exists and has the given column.

    A full rebuild of a gold table drops the columns required for incremental refreshes.
    """
    return table.exists() and col_name in table.read().columns


def merge_order_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Upsert the latest version of each order into a table, handling out-of-order changes."""
    sources = Sources(spark, source_dir)
    table = Warehouse(spark, output_dir).table(LAYER, "orders")
    if not table.exists():
        table.replace(orders.build_initial_orders(sources["raw_orders"]))
    PendingLoads(table, sources["order_changes"]).apply(
        partial(orders.merge_batch, table), batches
    )
    return table.read().drop("changed_at")


def order_status_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Maintain an SCD Type 2 history of order statuses, handling late-arriving changes."""
    warehouse = Warehouse(spark, output_dir)
    history = warehouse.table(LAYER, "order_status_history")
    apply_batch = partial(
        orders.extend_history, history, warehouse.table(LAYER, "order_status_log")
    )
    changes = Sources(spark, source_dir)["order_changes"]
    PendingLoads(history, changes).apply(apply_batch, batches)
    if (
        not history.exists()
    ):  # an empty feed yields no batches, so create the table here
        apply_batch(changes)
    return history.read()


def incremental_fct_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Refresh the order fact for changed orders only, with the same result as a full rebuild."""
    models = Models.over(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    fact = get_model_table(warehouse, "fct_orders")
    if not _has_column(fact, VERSION_COLUMNS[0]):
        fact.replace(marts.build_initial_order_fact(models))
    if pending_loads := PendingLoads(fact, models["order_changes"]):
        filtered_models = marts.filter_models_for_changes(models, pending_loads.changes)
        pending_loads.apply(
            partial(marts.refresh_order_fact, fact, filtered_models), batches
        )
    republish(warehouse, ["fct_orders"])
    return drop_audit_columns(fact.read()).drop(*VERSION_COLUMNS)


def upsert_dim_sellers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and flag sellers whose delivery or rating measures are affected by order changes."""
    models = Models.over(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    dimension = get_model_table(warehouse, "dim_sellers")
    if not _has_column(dimension, marts.BASELINE_MEASURES):
        dimension.replace(
            marts.build_initial_seller_dimension(models.computing_once(ITEMS))
        )
    apply_batch = partial(marts.refresh_seller_dimension, dimension, models)
    PendingLoads(dimension, models["order_changes"]).apply(apply_batch, batches=1)
    republish(warehouse, ["dim_sellers"])
    return drop_audit_columns(dimension.read()).drop(marts.BASELINE_MEASURES)


def diff_order_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders added, removed or changed between consecutive snapshots."""
    files = filter_valid_load_dates(
        delivered_files(spark, source_dir).where("table_name = 'raw_orders'")
    )
    records = read_with_schema(
        files.select("load_date", "content", "path"), RAW_SCHEMAS["raw_orders"]
    )
    return diff_loads(records, "order_id")
