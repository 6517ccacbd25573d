"""Aggregations for the marts at order, customer, product and seller grain.

Several measures are defined over many-to-many joins, such as an order's items joined to its
reviews. To avoid the fan-out, each side is pre-aggregated to sums and counts per order, which are
then multiplied. This gives the same results at a cost that is linear in the input size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.commerce import (
    DELIVERED,
    FAILED_STATUSES,
    NEGATIVE_UP_TO,
    POSITIVE_FROM,
)
from martkit.functions.exact import (
    from_cents,
    mean_money,
    rounded_mean_money,
    rounded_percent,
    rounded_ratio,
    sum_money,
    to_cents,
)
from martkit.operators.joins import is_unskewed, join, skew_safe_left_join
from martkit.sources.schemas import PURCHASED_AT


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Compute the total payment, payment method count and maximum installments per order."""
    installments = F.col("payment_installments")
    return payments.groupBy("order_id").agg(
        sum_money("payment_value").alias("total_payment"),
        F.count_distinct("payment_type").alias("payment_method_count"),
        F.max(F.when(installments > 1, installments)).alias("max_installments"),
    )


def item_totals(items: DataFrame, *keys: str) -> DataFrame:
    """Aggregate items by `keys` into re-aggregatable counts, sums in cents and min/max prices."""
    return items.groupBy(*keys).agg(
        F.count("*").alias("item_count"),
        F.count(to_cents("price")).alias("priced_items"),
        F.sum(to_cents("price")).alias("price_cents"),
        F.sum(to_cents("freight_value")).alias("freight_cents"),
        F.sum(to_cents("total_item_cost")).alias("cost_cents"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def order_review_totals(reviews: DataFrame) -> DataFrame:
    """Compute review counts and score statistics per order."""
    score = F.col("review_score")
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.count("review_id").alias("identified_reviews"),
        F.sum(score.cast("double")).alias(
            "score_sum"
        ),  # Cast to avoid overflow on extreme scores
        F.avg(score).alias("avg_rating"),
        F.max(score).alias("max_rating"),
        F.min(score).alias("min_rating"),
        F.count_if(score >= POSITIVE_FROM).alias("positive_reviews"),
        F.count_if(score <= NEGATIVE_UP_TO).alias("negative_reviews"),
    )


def with_order_activity(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join item and review totals to each order, shuffling the orders only once."""
    item_stats = item_totals(items, "order_id")
    review_stats = order_review_totals(reviews)
    if is_unskewed(orders, "order_id"):
        return orders.join(item_stats, "order_id", "left").join(
            review_stats, "order_id", "left"
        )
    return join(
        orders, item_stats.join(review_stats, "order_id", "full"), "order_id", "left"
    )


def customer_order_aggs(literal_status: bool = False) -> list[Column]:
    """Return aggregate expressions for a customer's order counts by outcome and on-time rate.

    `literal_status` compares against lowercase statuses, which never match staged orders.
    """
    convert_case = str.lower if literal_status else str.upper
    status = F.col("order_status")
    on_time_count = F.count_if("delivered_on_time")
    return [
        F.count("*").alias("total_orders"),
        on_time_count.alias("on_time_orders"),
        rounded_percent(on_time_count, F.count("*")).alias("on_time_pct"),
        F.count_if(status == convert_case(DELIVERED)).alias("completed_orders"),
        F.count_if(status.isin(*map(convert_case, FAILED_STATUSES))).alias(
            "canceled_orders"
        ),
    ]


def customer_value_aggs() -> list[Column]:
    """Return aggregate expressions for a customer's spend and first and last order dates.

    `avg_order_value` is averaged per item, not per order.
    """
    return [
        from_cents(F.sum("cost_cents")).alias("total_lifetime_value"),
        mean_money(F.sum("cost_cents"), F.sum("priced_items")).alias("avg_order_value"),
        F.max(PURCHASED_AT).alias("last_order_date"),
        F.min(PURCHASED_AT).alias("first_order_date"),
    ]


def customer_satisfaction_aggs() -> list[Column]:
    """Return aggregate expressions for a customer's average rating and review counts."""
    return [
        rounded_ratio(F.sum("score_sum"), F.sum("review_count")).alias(
            "avg_customer_rating"
        ),
        _total("identified_reviews").alias("total_reviews"),
        _total("positive_reviews").alias("positive_reviews"),
    ]


def customer_totals(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    literal_status: bool = False,
) -> DataFrame:
    """Compute order, spend and review measures per customer with orders in one aggregation."""
    return (
        with_order_activity(orders, items, reviews)
        .groupBy("customer_id")
        .agg(
            *customer_order_aggs(literal_status),
            *customer_value_aggs(),
            *customer_satisfaction_aggs()
        )
    )


def _units_and_revenue_aggs() -> list[Column]:
    """Return aggregate expressions for order count, units sold and revenue.

    Expects `item_totals` per product or seller and order, so a group has one row per order.
    """
    return [
        F.count("*").alias("total_orders"),
        F.sum("item_count").alias("total_items_sold"),
        from_cents(F.sum("price_cents")).alias("total_revenue"),
    ]


def product_sales_aggs() -> list[Column]:
    """Return aggregate expressions for a product's orders, units sold, revenue and prices."""
    return [
        *_units_and_revenue_aggs(),
        rounded_mean_money(F.sum("price_cents"), F.sum("priced_items")).alias(
            "avg_price"
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        from_cents(F.sum("cost_cents")).alias("total_cost_value"),
    ]


def product_review_aggs() -> list[Column]:
    """Return aggregate expressions for a product's reviews, weighted by its units in each order."""

    def unit_weighted_sum(measure: str) -> Column:
        return _total(F.col("item_count") * F.col(measure))

    return [
        unit_weighted_sum("identified_reviews").alias("total_reviews"),
        rounded_ratio(
            unit_weighted_sum("score_sum"), unit_weighted_sum("review_count")
        ).alias("avg_rating"),
        unit_weighted_sum("positive_reviews").alias("positive_reviews"),
        unit_weighted_sum("negative_reviews").alias("negative_reviews"),
    ]


def product_totals(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute sales and review measures for each product with sales."""
    product_order_totals = item_totals(items, "product_id", "order_id")
    return (
        join(product_order_totals, order_review_totals(reviews), "order_id", "left")
        .groupBy("product_id")
        .agg(*product_sales_aggs(), *product_review_aggs())
    )


def seller_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute assortment measures for each seller with sales.

    The average photo count is weighted by units sold.
    """
    units_sold = items.groupBy("seller_id", "product_id").agg(
        F.count("*").alias("units")
    )
    product_attrs = products.select(
        "product_id", "product_category_name", "product_photos_qty"
    )
    units = F.col("units")
    photos = F.col("product_photos_qty").cast("double")
    avg_photos = rounded_ratio(
        F.sum(units * photos), F.sum(F.when(photos.isNotNull(), units))
    )
    return (
        skew_safe_left_join(units_sold, product_attrs, "product_id")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.count_distinct("product_category_name").alias("category_count"),
            avg_photos.alias("avg_photos_per_product"),
        )
    )


def seller_sales() -> list[Column]:
    """Return aggregate expressions for a seller's orders, units sold and revenue.

    Items without a matching order header are included.
    """
    return [
        *_units_and_revenue_aggs(),
        rounded_mean_money(F.sum("price_cents"), F.sum("priced_items")).alias(
            "avg_item_price"
        ),
        from_cents(F.sum("cost_cents")).alias("total_gross_cost"),
    ]


def seller_performance_aggs() -> list[Column]:
    """Return aggregate expressions for a seller's delivery performance and ratings.

    Measures are weighted as if items were joined to order headers and left joined to reviews.
    """

    def weighted_header_sum(measure: str) -> Column:
        return F.sum(
            F.col("item_count") * F.coalesce("review_count", F.lit(1)) * F.col(measure)
        )

    def weighted_review_sum(measure: str) -> Column:
        return F.sum(
            F.col("item_count") * F.col("headers") * F.coalesce(measure, F.lit(0))
        )

    total_count = weighted_header_sum("headers")
    on_time_count = weighted_header_sum("on_time_headers")
    avg_days_late = rounded_ratio(
        weighted_header_sum("days_late_sum"), weighted_header_sum("dated_headers")
    )
    avg_rating = rounded_ratio(
        weighted_review_sum("score_sum"), weighted_review_sum("review_count")
    )
    return [
        total_count.alias("total_items_reviewed"),
        on_time_count.alias("on_time_items"),
        rounded_percent(on_time_count, total_count).alias("on_time_pct"),
        avg_days_late.alias("avg_days_late"),
        avg_rating.alias("avg_seller_rating"),
        weighted_review_sum("positive_reviews").alias("positive_reviews"),
    ]


def seller_totals(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute sales, delivery and rating measures for each seller with sales."""
    order_stats = (
        orders.groupBy("order_id")
        .agg(
            F.count("*").alias("headers"),
            F.count_if("delivered_on_time").alias("on_time_headers"),
            F.count("days_late").alias("dated_headers"),
            F.sum("days_late").alias("days_late_sum"),
        )
        .join(order_review_totals(reviews), "order_id", "left")
    )
    return (
        join(
            item_totals(items, "seller_id", "order_id"), order_stats, "order_id", "left"
        )
        .groupBy("seller_id")
        .agg(*seller_sales(), *seller_performance_aggs())
    )
