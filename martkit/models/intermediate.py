"""Intermediate order and item models shared by the marts. Duplicate join keys cause fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.times import calendar_days
from martkit.models.audit import get_inherited_audit_columns
from martkit.models.rollups import order_payment_totals
from martkit.operators.joins import join, skew_safe_left_join
from martkit.sources.schemas import DELIVERED_AT, ORDER_TIME_COLUMNS, PURCHASED_AT

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "region",
)


def enhance_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Enrich staged orders with customer attributes, payment totals and days to delivery."""
    with_payments = join(orders, order_payment_totals(payments), "order_id", "left")
    return skew_safe_left_join(
        with_payments, customers.select(*CUSTOMER_COLUMNS), "customer_id"
    ).select(
        "order_id",
        *CUSTOMER_COLUMNS,
        "order_status",
        *ORDER_TIME_COLUMNS,
        "days_late",
        "delivered_on_time",
        "total_payment",
        "payment_method_count",
        "max_installments",
        calendar_days(PURCHASED_AT, DELIVERED_AT).alias("days_to_delivery"),
        *get_inherited_audit_columns(orders),
    )


def enrich_items(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Enrich staged items with product and seller attributes, which are null when unmatched."""
    product_attrs = products.select(
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_volume_liters",
    )
    seller_attrs = sellers.select(
        "seller_id",
        "seller_city",
        "seller_state",
        F.col("region").alias("seller_region"),
    )
    with_product = skew_safe_left_join(items, product_attrs, "product_id")
    return skew_safe_left_join(with_product, seller_attrs, "seller_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        *seller_attrs.columns,
        "price",
        "freight_value",
        "total_item_cost",
        "product_weight_g",
        "product_volume_liters",
        "has_invalid_values",
        "shipping_limit_date",
        *get_inherited_audit_columns(items),
    )
