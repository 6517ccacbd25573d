"""The order fact and the customer, product and seller dimensions.

Each keeps every row of its base table. An entity without activity has null measures, not zeros,
and revenue includes canceled orders and negative amounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import classifiers
from martkit.functions.exact import from_cents, mean_money
from martkit.models import rollups
from martkit.models.audit import LOADED_AT, get_inherited_audit_columns
from martkit.models.intermediate import CUSTOMER_COLUMNS
from martkit.operators.joins import join
from martkit.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)


def order_fact(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the order fact table from enhanced orders and their item and review aggregates."""
    return rollups.with_order_activity(orders, items, reviews).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        F.col("region").alias("customer_region"),
        "order_status",
        PURCHASED_AT,
        APPROVED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
        "days_to_delivery",
        "days_late",
        "delivered_on_time",
        F.col("total_payment").alias("payment_amount"),
        "payment_method_count",
        "max_installments",
        "item_count",
        from_cents("price_cents").alias("total_items_price"),
        from_cents("freight_cents").alias("total_freight"),
        from_cents("cost_cents").alias("total_order_value"),
        mean_money("price_cents", "priced_items").alias("avg_item_price"),
        "review_count",
        "avg_rating",
        "max_rating",
        "min_rating",
        classifiers.order_rating_category("avg_rating").alias("rating_category"),
        *get_inherited_audit_columns(orders),
    )


def customer_dimension(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    literal_status: bool = False,
) -> DataFrame:
    """Build the customer dimension, with order counts, lifetime value, ratings and segment."""
    totals = rollups.customer_totals(orders, items, reviews, literal_status)
    return join(customers, totals, "customer_id", "left").select(
        *CUSTOMER_COLUMNS,
        *totals.columns[1:],
        classifiers.customer_segment("total_lifetime_value").alias("customer_segment"),
        *get_inherited_audit_columns(customers),
    )


def product_dimension(
    products: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the product dimension, with sales and review measures and their categories."""
    product_attrs = products.withColumnRenamed("product_photos_qty", "photo_count")
    totals = rollups.product_totals(items, reviews)
    return join(product_attrs, totals, "product_id", "left").select(
        *[name for name in product_attrs.columns if name != LOADED_AT],
        *totals.columns[1:],
        classifiers.sales_category("total_items_sold").alias("sales_category"),
        classifiers.product_rating_category("avg_rating").alias("rating_category"),
        *get_inherited_audit_columns(products),
    )


def seller_dimension(
    sellers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build the seller dimension, with assortment, sales, delivery and rating measures.

    Each seller is also assigned a revenue tier and a delivery performance category.
    """
    totals = rollups.seller_products(items, products).join(
        rollups.seller_totals(items, orders, reviews), "seller_id", "right"
    )
    return join(sellers, totals, "seller_id", "left").select(
        "seller_id",
        "seller_city",
        "seller_state",
        "region",
        *totals.columns[1:],
        classifiers.seller_tier("total_revenue").alias("seller_tier"),
        classifiers.delivery_performance("on_time_pct").alias("delivery_performance"),
        *get_inherited_audit_columns(sellers),
    )
