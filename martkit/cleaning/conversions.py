"""Convert timestamps to UTC, amounts to US dollars and category names to English."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.times import MARKETPLACE_ZONE, day_of, parse_time, to_utc
from martkit.operators.joins import join
from martkit.operators.ordering import consecutive_dates
from martkit.sources.schemas import PURCHASED_AT, TIME_COLUMNS


def convert_to_utc(
    df: DataFrame, table_name: str, zone: str = MARKETPLACE_ZONE
) -> DataFrame:
    """Convert a source table's timestamp columns to UTC. Invalid timestamps become null."""
    timestamp_cols = TIME_COLUMNS[table_name]
    return df.withColumns(
        {name: to_utc(parse_time(name), zone) for name in timestamp_cols}
    )


def with_exchange_rate(df: DataFrame, date_col: str, fx_rates: DataFrame) -> DataFrame:
    """Add `rate_date` and `usd_per_brl` from the latest rate on or before each row's `date_col`.

    Rates are forward-filled, which turns the as-of join into an equi-join against at most one row
    per day. Dates after the latest rate are clamped to that rate's date for the lookup.
    """
    valid_rates = fx_rates.where("usd_per_brl IS NOT NULL")
    valid_to = F.coalesce(F.date_sub("next_date", 1), "rate_date")
    daily_rates = (
        consecutive_dates(valid_rates, "rate_date")
        .join(valid_rates, "rate_date")
        .select(
            F.explode(F.sequence("rate_date", valid_to)).alias("_day"),
            *valid_rates.columns,
        )
    )
    max_rate_date = valid_rates.agg(F.max("rate_date")).scalar()
    lookup_date = F.when(F.col(date_col).isNotNull(), F.least(date_col, max_rate_date))
    return join(df.withColumn("_day", lookup_date), daily_rates, "_day", "left").drop(
        "_day"
    )


def convert_items_to_usd(
    raw_order_items: DataFrame, orders: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Convert item price and freight to USD as of the order's earliest purchase date."""
    purchases = orders.groupBy("order_id").agg(
        day_of(F.min(PURCHASED_AT)).alias("purchase_date")
    )
    items = raw_order_items.select(
        "order_id", "order_item_id", "price", "freight_value"
    )
    order_rates = with_exchange_rate(purchases, "purchase_date", fx_rates)
    return join(items, order_rates, "order_id", "left").withColumns(
        {
            "price_usd": F.col("price") * F.col("usd_per_brl"),
            "freight_usd": F.col("freight_value") * F.col("usd_per_brl"),
        }
    )


def with_english_category(
    products: DataFrame, raw_category_names: DataFrame
) -> DataFrame:
    """Add the English category name, falling back to the original with `translated` false."""
    original_col = "product_category_name"
    english_col = "product_category_name_english"
    translations = raw_category_names.groupBy(original_col).agg(
        F.min(english_col).alias(english_col)
    )
    return join(products, translations, original_col, "left").select(
        *products.columns,
        F.coalesce(english_col, original_col).alias(english_col),
        F.col(english_col).isNotNull().alias("translated"),
    )
