"""Additional star schema models: the item fact table and the date and geography dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.commerce import surrogate_key
from martkit.functions.exact import from_cents
from martkit.functions.geo import is_valid_coordinate
from martkit.functions.times import date_key, day_of
from martkit.models.rollups import item_totals, order_review_totals
from martkit.operators.joins import join, skew_safe_left_join
from martkit.operators.quantiles import exact_medians
from martkit.sources.schemas import PURCHASED_AT

SUNDAY, SATURDAY = 1, 7


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first purchase to the last."""
    purchase_date = day_of(PURCHASED_AT)
    day_of_week = F.dayofweek("full_date")
    date_range = orders.agg(
        F.sequence(F.min(purchase_date), F.max(purchase_date)).alias("days")
    )
    return date_range.select(F.explode("days").alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("bigint").alias("year"),
        F.month("full_date").cast("bigint").alias("month"),
        day_of_week.cast("bigint").alias("day_of_week"),
        day_of_week.isin(SATURDAY, SUNDAY).alias("is_weekend"),
    )


def item_fact(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the item fact table, with one row per item and matching order header.

    Each order's payment is allocated to its items in proportion to their cost.
    """
    headers = orders.select(
        "order_id", "customer_id", "order_status", "total_payment", PURCHASED_AT
    )
    order_stats = (
        item_totals(items, "order_id")
        .join(
            orders.groupBy("order_id").agg(F.count("*").alias("headers")),
            "order_id",
            "left",
        )
        .join(order_review_totals(reviews), "order_id", "left")
        .select(
            "order_id",
            from_cents(F.col("cost_cents") * F.col("headers")).alias("order_cost"),
            F.col("avg_rating").alias("review_score"),
        )
    )
    allocated_payment = F.try_divide(
        F.col("total_payment") * F.col("total_item_cost"), "order_cost"
    )
    return join(
        items, skew_safe_left_join(order_stats, headers, "order_id"), "order_id"
    ).select(
        "order_id",
        "order_item_id",
        "customer_id",
        "seller_id",
        "product_id",
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("seller_id").alias("seller_key"),
        surrogate_key("product_id").alias("product_key"),
        date_key(PURCHASED_AT).alias("date_key"),
        "order_status",
        "price",
        "freight_value",
        allocated_payment.alias("payment_value"),
        "review_score",
    )


def _geolocation_points(raw_geolocation: DataFrame) -> DataFrame:
    column_names = [
        name.removeprefix("geolocation_") for name in raw_geolocation.columns
    ]
    return raw_geolocation.toDF(*column_names).where("zip_code_prefix IS NOT NULL")


def zip_locations(raw_geolocation: DataFrame) -> DataFrame:
    """Compute the median of each zip prefix's valid coordinates, which is robust to outliers."""
    points = _geolocation_points(raw_geolocation).where(
        is_valid_coordinate("lat", "lng")
    )
    medians = exact_medians(points, "zip_code_prefix", ["lat", "lng"])
    return medians.withColumnRenamed("value_count", "point_count")


def geography_dimension(raw_geolocation: DataFrame) -> DataFrame:
    """Return one row per zip prefix, with its location and its most frequent city and state."""
    has_city_and_state = F.col("city").isNotNull() & F.col("state").isNotNull()
    sort_key = F.struct((-F.col("rows")).alias("rarity"), "state", "city")
    zip_cities = (
        _geolocation_points(raw_geolocation)
        .groupBy(
            "zip_code_prefix",
            F.upper("state").alias("state"),
            F.upper("city").alias("city"),
        )
        .agg(F.count("*").alias("rows"))
        .groupBy("zip_code_prefix")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(F.when(has_city_and_state, sort_key)).alias("place"),
        )
    )
    return zip_cities.join(
        zip_locations(raw_geolocation), "zip_code_prefix", "left"
    ).select(
        "zip_code_prefix",
        "row_count",
        F.coalesce("point_count", F.lit(0)).alias("point_count"),
        "lat",
        "lng",
        "place.city",
        "place.state",
    )
