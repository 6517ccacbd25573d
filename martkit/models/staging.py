"""Staging models: one cleaned table per source, with no trimming, deduplication or shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import classifiers, commerce
from martkit.functions.times import calendar_days, elapsed_days, parse_time
from martkit.sources.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT, TIME_COLUMNS


def with_parsed_times(df: DataFrame, table_name: str) -> DataFrame:
    """Parse a source table's time columns as timestamps. Invalid values become null."""
    return df.withColumns({name: parse_time(name) for name in TIME_COLUMNS[table_name]})


def clean_orders(raw_orders: DataFrame, literal_status: bool = False) -> DataFrame:
    """Drop orders with a null ID, uppercase the status and derive delivery delay metrics.

    With `literal_status`, an order is on time only if its raw status is exactly 'DELIVERED'.
    This reproduces warehouses with case-sensitive comparisons, for migration validation.
    """
    status = F.upper("order_status")
    status_to_check = F.col("order_status") if literal_status else status
    return with_parsed_times(
        raw_orders.where("order_id IS NOT NULL"), "raw_orders"
    ).withColumns(
        {
            "order_status": status,
            "days_late": calendar_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT),
            "delivered_on_time": commerce.delivered_on_time(
                status_to_check, DELIVERED_AT, ESTIMATED_DELIVERY_AT
            ),
        }
    )


def clean_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Drop items missing an order, product or seller ID, add total cost and flag invalid values."""
    items_with_ids = raw_order_items.where(
        ~commerce.any_missing("order_id", "product_id", "seller_id")
    )
    return with_parsed_times(items_with_ids, "raw_order_items").withColumns(
        {
            "total_item_cost": commerce.total_item_cost("price", "freight_value"),
            "has_invalid_values": commerce.has_invalid_values("price", "freight_value"),
        }
    )


def _normalize_addresses(df: DataFrame, entity: str) -> DataFrame:
    """Drop rows with a null ID, uppercase the city and state, and derive the region.

    The region lookup uses the raw state value, so 'sp' maps to 'Unknown'.
    """
    city, state = f"{entity}_city", f"{entity}_state"
    return df.where(F.col(f"{entity}_id").isNotNull()).withColumns(
        {
            city: F.upper(city),
            state: F.upper(state),
            "region": classifiers.region(state),
        }
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Drop customers with a null ID, uppercase the address and derive the region."""
    return _normalize_addresses(raw_customers, "customer")


def clean_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Drop sellers with a null ID, uppercase the address and derive the region."""
    return _normalize_addresses(raw_sellers, "seller")


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Drop products with a null ID, compute the volume and flag incomplete records."""
    size_columns = ("product_length_cm", "product_height_cm", "product_width_cm")
    required_columns = (
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
    )
    return raw_products.where("product_id IS NOT NULL").withColumns(
        {
            "product_volume_liters": commerce.volume_liters(*size_columns),
            "incomplete_info": commerce.any_missing(*required_columns),
        }
    )


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Keep positive payments with an order ID, lowercase the type and classify the term."""
    is_valid = F.col("order_id").isNotNull() & commerce.is_valid_payment(
        "payment_value"
    )
    return raw_payments.where(is_valid).withColumns(
        {
            "payment_type": F.lower("payment_type"),
            "payment_term_category": classifiers.payment_term_category(
                "payment_installments"
            ),
        }
    )


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Keep reviews with an order ID and a score, and add sentiment and seller response time."""
    valid_reviews = raw_reviews.where(
        "order_id IS NOT NULL AND review_score IS NOT NULL"
    )
    return with_parsed_times(valid_reviews, "raw_reviews").withColumns(
        {
            "sentiment": classifiers.sentiment("review_score"),
            "seller_responded": F.col("review_answer_timestamp").isNotNull(),
            "days_to_respond": elapsed_days(
                "review_creation_date", "review_answer_timestamp"
            ),
        }
    )
