"""Geospatial customer and seller analytics. `locations` maps zip prefixes to `lat` and `lng`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.exact import from_cents
from martkit.functions.geo import great_circle_km
from martkit.models.rollups import item_totals
from martkit.operators.geometric_median import geometric_medians
from martkit.operators.joins import join
from martkit.operators.spatial import neighbourhoods


def with_coordinates(
    df: DataFrame, entity: str, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `<entity>_lat` and `<entity>_lng` by joining on `<entity>_zip_code_prefix`."""
    location_cols = ("zip_code_prefix", "lat", "lng")
    coordinates = locations.select(
        *[F.col(name).alias(f"{entity}_{name}") for name in location_cols]
    )
    return join(df, coordinates, f"{entity}_zip_code_prefix", how)


def aggregate_shipping_lanes(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Aggregate units, revenue, freight and mean distance by seller state and customer state.

    Duplicate rows multiply the totals, but are pre-aggregated to counts to avoid join fan-out.
    """

    def aggregate_addresses(df: DataFrame, entity: str) -> DataFrame:
        group_cols = [f"{entity}_{name}" for name in ("id", "zip_code_prefix", "state")]
        address_counts = df.groupBy(group_cols).agg(
            F.count("*").alias(f"{entity}_rows")
        )
        return with_coordinates(address_counts, entity, locations, "left")

    seller_addresses = aggregate_addresses(sellers, "seller")
    order_headers = orders.groupBy("order_id", "customer_id").agg(
        F.count("*").alias("order_rows")
    )
    destinations = join(
        order_headers, aggregate_addresses(customers, "customer"), "customer_id"
    )
    shipments = join(
        item_totals(items, "order_id", "seller_id"), seller_addresses, "seller_id"
    )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    multiplicity = F.col("seller_rows") * F.col("order_rows") * F.col("customer_rows")
    units = F.col("item_count") * multiplicity
    has_coordinates = (
        F.col("seller_lat").isNotNull() & F.col("customer_lat").isNotNull()
    )
    geocoded_units = F.sum(F.when(has_coordinates, units).otherwise(0))
    return (
        join(shipments, destinations, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum(units).alias("items_sold"),
            from_cents(F.sum(F.col("price_cents") * multiplicity)).alias("revenue"),
            from_cents(F.sum(F.col("freight_cents") * multiplicity)).alias("freight"),
            geocoded_units.alias("located_items"),
            F.try_divide(F.sum(distance_km * units), geocoded_units).alias(
                "avg_distance_km"
            ),
        )
        .fillna(0, ["revenue", "freight"])
    )


def compute_seller_coverage(
    customers: DataFrame, sellers: DataFrame, locations: DataFrame, radius_km: int = 50
) -> DataFrame:
    """Count sellers within `radius_km` of each geocoded customer zip prefix.

    Also returns the nearest seller, even if it is outside the radius.
    """
    customer_counts = customers.groupBy(
        F.col("customer_zip_code_prefix").alias("origin")
    ).agg(F.count_distinct("customer_id").alias("customer_count"))
    origins = customer_counts.join(
        locations.withColumnRenamed("zip_code_prefix", "origin"), "origin"
    )
    seller_locations = with_coordinates(sellers, "seller", locations).select(
        "seller_id", "seller_lat", "seller_lng"
    )
    return neighbourhoods(
        origins, seller_locations.toDF("member", "lat", "lng"), radius_km
    ).select(
        F.col("origin").alias("zip_code_prefix"),
        "customer_count",
        F.col("members_within").alias(f"sellers_within_{radius_km}km"),
        F.col("nearest_member").alias("nearest_seller_id"),
        "nearest_km",
    )


def compute_hub_locations(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the geometric median of each state's customers, treating lat/lng as planar."""
    customer_counts = (
        customers.where("customer_state IS NOT NULL")
        .groupBy("customer_state", "customer_zip_code_prefix")
        .count()
    )
    weighted_points = (
        with_coordinates(customer_counts, "customer", locations)
        .select("customer_state", "customer_lat", "customer_lng", "count")
        .toDF("customer_state", "x", "y", "weight")
    )
    return geometric_medians(weighted_points, "customer_state").withColumnsRenamed(
        {"weight": "customer_count", "hub_x": "hub_lat", "hub_y": "hub_lng"}
    )
