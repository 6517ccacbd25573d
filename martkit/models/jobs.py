"""Jobs that rebuild a single silver or gold table directly from the sources.

Each job overwrites its table under `output_dir`, adding audit timestamps, and returns the written
rows without the audit columns. `plans.jobs.build_warehouse` rebuilds the core tables together.
"""

from pyspark.sql import DataFrame, SparkSession

from martkit.inputs import Sources
from martkit.models import star
from martkit.models.audit import overwrite_with_audit_columns, drop_audit_columns
from martkit.models.catalog import (
    ITEMS,
    ORDERS,
    REVIEWS,
    Models,
    prepare_for_storage,
    get_model_table,
)
from martkit.plans.publishing import republish
from martkit.sources.tables import Warehouse


def _rebuild(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    name: str,
    *reused_models: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    model_df = Models(Sources(spark, source_dir)).computing_once(*reused_models)[name]
    stored_df = get_model_table(warehouse, name).replace(
        prepare_for_storage(name, model_df)
    )
    republish(warehouse, [name])
    return drop_audit_columns(stored_df)


def stg_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean order headers and derive delivery delay metrics."""
    return _rebuild(spark, source_dir, output_dir, "stg_orders")


def stg_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean order items, compute their total cost and flag negative amounts."""
    return _rebuild(spark, source_dir, output_dir, "stg_order_items")


def stg_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean customer accounts and derive their region."""
    return _rebuild(spark, source_dir, output_dir, "stg_customers")


def stg_sellers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean sellers and derive their region."""
    return _rebuild(spark, source_dir, output_dir, "stg_sellers")


def stg_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean products, compute their volume and flag records with missing required fields."""
    return _rebuild(spark, source_dir, output_dir, "stg_products")


def stg_payments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep payments with a positive amount and classify their installment terms."""
    return _rebuild(spark, source_dir, output_dir, "stg_payments")


def stg_reviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep scored reviews and add their sentiment and the seller's response time."""
    return _rebuild(spark, source_dir, output_dir, "stg_reviews")


def int_orders_enhanced(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich orders with customer attributes, payment totals and days to delivery."""
    return _rebuild(spark, source_dir, output_dir, "int_orders_enhanced")


def int_order_items_enriched(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich order items with product and seller attributes."""
    return _rebuild(spark, source_dir, output_dir, "int_order_items_enriched")


def fct_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the order fact table, with customer, delivery, payment, item and review measures."""
    return _rebuild(spark, source_dir, output_dir, "fct_orders")


def dim_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension, with order counts, lifetime value, ratings and segment."""
    return _rebuild(spark, source_dir, output_dir, "dim_customers")


def dim_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension, with sales and review measures and their categories."""
    return _rebuild(spark, source_dir, output_dir, "dim_products")


def dim_sellers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the seller dimension, with assortment, sales, on-time delivery and rating measures."""
    return _rebuild(spark, source_dir, output_dir, "dim_sellers", ITEMS)


def dim_customers_literal_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the customer dimension with case-sensitive status checks to validate a migration."""
    return Models(Sources(spark, source_dir), literal_status=True)["dim_customers"]


def dim_sellers_literal_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the seller dimension with a case-sensitive on-time check to validate a migration."""
    models = Models(Sources(spark, source_dir), literal_status=True)
    return models.computing_once(ITEMS)["dim_sellers"]


def fct_orders_literal_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the order fact table with a case-sensitive on-time check to validate a migration."""
    return Models(Sources(spark, source_dir), literal_status=True)["fct_orders"]


def dim_date(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension, from the first purchase date to the last."""
    dates = star.date_dimension(Models.over(spark, source_dir)["stg_orders"])
    return overwrite_with_audit_columns(dates, output_dir, "gold", "dim_date")


def fct_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the item fact table, with dimension keys and order payments allocated to items."""
    models = Models.over(spark, source_dir)
    fact = star.item_fact(models[ITEMS], models[ORDERS], models[REVIEWS])
    return overwrite_with_audit_columns(fact, output_dir, "gold", "fct_order_items")


def dim_geography(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the geography dimension, with one location, city and state per zip prefix."""
    geography = star.geography_dimension(
        Models.over(spark, source_dir)["raw_geolocation"]
    )
    return overwrite_with_audit_columns(geography, output_dir, "gold", "dim_geography")
