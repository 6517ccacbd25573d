"""Incrementally refresh stored marts by running the standard models on affected rows only."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.classifiers import delivery_performance
from martkit.incremental.changes import (
    VERSION_COLUMNS,
    filter_newer_changes,
    with_null_version,
    apply_order_changes,
)
from martkit.models.audit import add_audit_columns
from martkit.models.catalog import ITEMS, ORDERS, REVIEWS, Models, prepare_for_storage
from martkit.models.rollups import seller_totals
from martkit.operators.joins import join, key_filter
from martkit.operators.narrowing import rough_key_filter
from martkit.operators.sizes import without_broadcasts
from martkit.session import run_concurrently
from martkit.sources.schemas import ORDER_COLUMNS
from martkit.sources.scratch import materialize
from martkit.sources.tables import StoredTable

# Seller measures that depend on order headers. Order changes cannot affect the other measures.
ORDER_DRIVEN_MEASURES = (
    "total_items_reviewed",
    "on_time_items",
    "on_time_pct",
    "avg_days_late",
    "avg_seller_rating",
    "positive_reviews",
)
BASELINE_MEASURES = "starting_measures"


def build_initial_order_fact(models: Models) -> DataFrame:
    """Build the full order fact with the version columns needed for incremental updates."""
    return prepare_for_storage("fct_orders", with_null_version(models["fct_orders"]))


def _filter_sources_by_orders(
    models: Models, orders: DataFrame, make_key_filter: Callable
) -> dict[str, DataFrame]:
    """Filter customers, items, payments and reviews to the given orders using `make_key_filter`."""
    filter_by_orders = make_key_filter(orders, "order_id")
    customers = models["raw_customers"].transform(
        make_key_filter(orders, "customer_id")
    )
    detail_tables = ("raw_order_items", "raw_payments", "raw_reviews")
    return {
        "raw_customers": customers,
        **{name: filter_by_orders(models[name]) for name in detail_tables},
    }


def filter_models_for_changes(models: Models, changes: DataFrame) -> Models:
    """Materialize the source rows these changes may need, avoiding a full scan per batch."""
    filtered_sources = _filter_sources_by_orders(models, changes, rough_key_filter)
    materialized = dict(
        zip(
            filtered_sources,
            run_concurrently(
                changes.sparkSession, materialize, filtered_sources.values()
            ),
        )
    )
    for name, join_key in (
        ("raw_products", "product_id"),
        ("raw_sellers", "seller_id"),
    ):
        materialized[name] = materialize(
            rough_key_filter(materialized["raw_order_items"], join_key)(models[name])
        )
    return models.with_sources(**materialized)


def refresh_order_fact(
    fact: StoredTable, models: Models, changes: DataFrame, progress: dict | None = None
) -> None:
    """Recompute and upsert fact rows for orders with newer changes. Other rows are not rewritten.

    Broadcast joins are disabled: both sides of each join scale with the number of changes, so
    broadcasting would repeatedly collect the batch to the driver.
    """
    with without_broadcasts(changes.sparkSession):
        changed_orders = materialize(filter_newer_changes(changes, fact))
        order_headers = changed_orders.select(*ORDER_COLUMNS)
        filtered_models = models.with_sources(
            raw_orders=order_headers,
            **_filter_sources_by_orders(models, changed_orders, key_filter)
        )
        updates = join(
            filtered_models["fct_orders"],
            changed_orders.select("order_id", *VERSION_COLUMNS),
            "order_id",
        )
        fact.upsert(
            add_audit_columns(updates, "gold"), ["order_id"], properties=progress
        )


def build_initial_seller_dimension(models: Models) -> DataFrame:
    """Build the full seller dimension with baseline measures for flagging later changes."""
    tracking_cols = {
        "was_updated": F.lit(False),
        BASELINE_MEASURES: F.struct(*ORDER_DRIVEN_MEASURES),
    }
    return prepare_for_storage(
        "dim_sellers", models["dim_sellers"].withColumns(tracking_cols)
    )


def refresh_seller_dimension(
    dimension: StoredTable,
    models: Models,
    changes: DataFrame,
    progress: dict | None = None,
) -> None:
    """Recompute sellers affected by the order changes and upsert those whose measures changed.

    Model inputs are limited to these sellers' items, orders, change history and reviews.
    """
    all_items = models["raw_order_items"]
    affected_sellers = (
        all_items.transform(key_filter(changes, "order_id"))
        .select("seller_id")
        .distinct()
    )
    seller_items = materialize(
        all_items.transform(key_filter(materialize(affected_sellers), "seller_id"))
    )
    filter_by_orders = key_filter(seller_items, "order_id")
    filtered_models = models.with_sources(
        raw_orders=apply_order_changes(
            filter_by_orders(models["raw_orders"]),
            filter_by_orders(models["order_changes"]),
        ),
        raw_order_items=seller_items,
        raw_reviews=filter_by_orders(models["raw_reviews"]),
    )
    measures = F.struct(*ORDER_DRIVEN_MEASURES)
    new_measures = F.col("fresh")
    totals = seller_totals(
        filtered_models[ITEMS], filtered_models[ORDERS], filtered_models[REVIEWS]
    )

    stored_sellers = dimension.read()
    changed_sellers = (
        join(
            stored_sellers,
            totals.select("seller_id", measures.alias("fresh")),
            "seller_id",
        )
        .where(new_measures != measures)
        .withColumns({name: new_measures[name] for name in ORDER_DRIVEN_MEASURES})
        .withColumn("delivery_performance", delivery_performance("on_time_pct"))
        .withColumn("was_updated", new_measures != F.col(BASELINE_MEASURES))
    )
    updates = add_audit_columns(changed_sellers, "gold").select(*stored_sellers.columns)
    dimension.upsert(updates, ["seller_id"], properties=progress)
