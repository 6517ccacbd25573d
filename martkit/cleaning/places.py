"""Clean location data: impute missing coordinates and standardize city names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.basics import nan_to_null
from martkit.functions.text import fold
from martkit.operators.joins import join
from martkit.operators.spelling import most_frequent_within_one_edit
from martkit.sources.scratch import materialize

COORDINATE_COLUMNS = ("geolocation_lat", "geolocation_lng")
CITY_KEY = ("geolocation_state", "geolocation_city")


def impute_coordinates(raw_geolocation: DataFrame) -> DataFrame:
    """Fill missing coordinates with the mean for their state and city, and set `imputed`."""
    points = raw_geolocation.withColumns(
        {name: nan_to_null(name) for name in COORDINATE_COLUMNS}
    )
    city_means = points.groupBy(*CITY_KEY).agg(
        *[F.avg(name).alias(f"{name}_mean") for name in COORDINATE_COLUMNS]
    )
    lat_imputed, lng_imputed = (
        F.col(name).isNull() & F.col(f"{name}_mean").isNotNull()
        for name in COORDINATE_COLUMNS
    )
    return (
        join(points, city_means, CITY_KEY, "left")
        .withColumn("imputed", lat_imputed | lng_imputed)
        .withColumns(
            {name: F.coalesce(name, f"{name}_mean") for name in COORDINATE_COLUMNS}
        )
        .select(*raw_geolocation.columns, "imputed")
    )


def build_city_name_mapping(locations: DataFrame) -> DataFrame:
    """Map each (`state`, `city`) pair to its canonical spelling, `standard_city`.

    Spellings are grouped by normalized name. To correct typos, each name maps to the most frequent
    name in its state within edit distance 1, whose most frequent spelling is taken as canonical.
    """
    spelling_counts = materialize(
        locations.where("state IS NOT NULL AND city IS NOT NULL")
        .groupBy(F.upper("state").alias("state"), "city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded_city", fold("city"))
    )
    normalized_names = spelling_counts.groupBy("state", "folded_city").agg(
        F.sum("row_count").alias("rows"),
        F.min_by("city", F.struct(-F.col("row_count"), "city")).alias("standard_city"),
    )
    canonical_names = most_frequent_within_one_edit(
        normalized_names, "state", "folded_city", "rows", "standard_city"
    )
    return join(spelling_counts, canonical_names, ["state", "folded_city"]).select(
        *spelling_counts.columns, "standard_city"
    )
