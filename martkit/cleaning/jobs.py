"""Jobs that clean or convert source data."""

from pyspark.sql import DataFrame, SparkSession

from martkit.cleaning import conversions, duplicates, places
from martkit.functions.times import MARKETPLACE_ZONE
from martkit.inputs import Sources
from martkit.models.catalog import Models
from martkit.operators.frames import union_all
from martkit.session import run_concurrently
from martkit.sources.schemas import TIME_COLUMNS
from martkit.sources.tables import Warehouse

# Tables with addresses, mapped to the prefix of their city and state columns.
ADDRESS_PREFIXES = {
    "raw_customers": "customer",
    "raw_sellers": "seller",
    "raw_geolocation": "geolocation",
}


def latest_review_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest review for each order, dropping duplicates and earlier versions."""
    return duplicates.deduplicate_reviews(Models.over(spark, source_dir)["stg_reviews"])


def link_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve customer ids that share an account or a review to a single identity."""
    sources = Sources(spark, source_dir)
    return duplicates.resolve_identities(
        sources["raw_customers"], sources["raw_orders"], sources["raw_reviews"]
    )


def timestamps_to_utc(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    zone: str = MARKETPLACE_ZONE,
) -> DataFrame:
    """Write copies of orders, items and reviews with UTC timestamps, and return the orders."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)

    def convert_table(name: str) -> tuple[str, DataFrame]:
        utc_df = conversions.convert_to_utc(sources[name], name, zone)
        return name, warehouse.table("utc", name.removeprefix("raw_")).replace(utc_df)

    return dict(run_concurrently(spark, convert_table, TIME_COLUMNS))["raw_orders"]


def convert_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert item amounts to US dollars at the latest exchange rate as of the purchase date."""
    models = Models.over(spark, source_dir)
    return conversions.convert_items_to_usd(
        models["raw_order_items"], models["stg_orders"], models["fx_rates"]
    )


def translate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translate product category names to English where a translation exists."""
    models = Models.over(spark, source_dir)
    products = models["stg_products"].select("product_id", "product_category_name")
    return conversions.with_english_category(products, models["raw_category_names"])


def impute_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing coordinates with the city mean and flag the imputed rows."""
    return places.impute_coordinates(Sources(spark, source_dir)["raw_geolocation"])


def standardize_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map city names in customer, seller and geolocation data to their canonical spelling."""
    sources = Sources(spark, source_dir)
    return places.build_city_name_mapping(
        union_all(
            sources[name]
            .select(f"{prefix}_state", f"{prefix}_city")
            .toDF("state", "city")
            for name, prefix in ADDRESS_PREFIXES.items()
        )
    )
