"""Analytics jobs that compute business metrics directly from the source data."""

from pyspark.sql import DataFrame, SparkSession

from martkit.incremental.orders import build_status_periods
from martkit.insights import customers, delivery, geography, sales
from martkit.models.catalog import ITEMS, ORDERS, Models
from martkit.models.star import zip_locations
from martkit.sources.scratch import materialize
from martkit.sources.tables import Warehouse


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend; VIPs score 4+ on all three."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_measures(Models.over(spark, source_dir)["fct_orders"])
    )


def person_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's lifetime value and longest purchase gap across all their accounts."""
    models = Models.over(spark, source_dir)
    return customers.compute_lifetime_values(
        models["stg_orders"], models["stg_customers"], models["stg_order_items"]
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    models = Models.over(spark, source_dir)
    return customers.compute_cohort_retention(
        models["stg_orders"], models["stg_customers"]
    )


def approx_buyers_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per month and state, then roll them up into approximate buyer counts."""
    models = Models.over(spark, source_dir)
    sketches = customers.buyer_sketches(models["stg_orders"], models["stg_customers"])
    stored_sketches = (
        Warehouse(spark, output_dir).table("gold", "buyer_sketches").replace(sketches)
    )
    return customers.roll_up_buyers(stored_sketches)


def seller_rankings(spark: SparkSession, source_dir: str, count: int = 20) -> DataFrame:
    """Return the top sellers by revenue and by rating."""
    return sales.top_sellers(Models.over(spark, source_dir)["dim_sellers"], count)


def payment_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare payment methods by the share of their orders that weren't canceled or unavailable."""
    models = Models.over(spark, source_dir)
    return sales.payment_outcomes(models["stg_payments"], models["stg_orders"])


def installment_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split payments into installments to compute monthly receipts and receivables."""
    models = Models.over(spark, source_dir)
    return sales.cash_flow(models["stg_payments"], models["stg_orders"])


def top_categories_by_state(
    spark: SparkSession, source_dir: str, count: int = 3
) -> DataFrame:
    """Return the top categories by units sold in each customer state."""
    models = Models.over(spark, source_dir)
    return sales.top_categories(models[ORDERS], models[ITEMS], count)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by month, region and category with all subtotals, for use in dashboards."""
    models = Models.over(spark, source_dir)
    return sales.cube(models[ORDERS], models[ITEMS])


def product_revenue_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products as A (the top 80% of cumulative revenue), B (the next 15%) or C."""
    return sales.revenue_classes(Models.over(spark, source_dir)["stg_order_items"])


def products_bought_together(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find cross-selling candidates: product pairs that co-occur in orders."""
    return sales.product_pairs(
        Models.over(spark, source_dir)["raw_order_items"], min_orders
    )


def regional_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare customer regions by orders, revenue, delivery time and on-time rate."""
    return delivery.aggregate_by_region(Models.over(spark, source_dir)["fct_orders"])


def review_delays(
    spark: SparkSession, source_dir: str, limit_days: int = 30
) -> DataFrame:
    """Compute the days from delivery to each review and flag delays over `limit_days`."""
    models = Models.over(spark, source_dir)
    return delivery.compute_review_delays(
        models["stg_reviews"], models["stg_orders"], limit_days
    )


def fulfilment_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approval, handling, transit and total duration statistics per purchase month."""
    return delivery.compute_stage_durations(
        Models.over(spark, source_dir)["stg_orders"]
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count and duration statistics of each observed order status transition."""
    changes = Models.over(spark, source_dir)["order_changes"]
    return delivery.compute_status_transitions(build_status_periods(changes))


def rating_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate review scores by the number of days the delivery was early or late."""
    models = Models.over(spark, source_dir)
    return delivery.ratings_by_days_late(models["stg_orders"], models["stg_reviews"])


def seller_rolling_scorecard(
    spark: SparkSession, source_dir: str, days: int = 30
) -> DataFrame:
    """Compute each seller's sales and late shipment rate over a rolling window."""
    models = Models.over(spark, source_dir)
    return delivery.compute_rolling_scorecard(
        models["stg_order_items"], models["stg_orders"], days
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open and overdue orders per state and day."""
    return delivery.compute_order_backlog(Models.over(spark, source_dir)[ORDERS])


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales and mean shipping distance by seller state and customer state."""
    models = Models.over(spark, source_dir)
    return geography.aggregate_shipping_lanes(
        models["stg_order_items"],
        models["stg_orders"],
        models["stg_customers"],
        models["stg_sellers"],
        materialize(zip_locations(models["raw_geolocation"])),
    )


def sellers_near_customers(
    spark: SparkSession, source_dir: str, radius_km: int = 50
) -> DataFrame:
    """Count nearby sellers and find the nearest per zip prefix to identify underserved areas."""
    models = Models.over(spark, source_dir)
    locations = materialize(zip_locations(models["raw_geolocation"]))
    return geography.compute_seller_coverage(
        models["stg_customers"], models["stg_sellers"], locations, radius_km
    )


def place_regional_hubs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the hub location that minimises the total distance to each state's customers."""
    models = Models.over(spark, source_dir)
    return geography.compute_hub_locations(
        models["stg_customers"], zip_locations(models["raw_geolocation"])
    )
