"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.basics import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnLike, lng: ColumnLike) -> Column:
    """Return whether latitude and longitude are both non-null and in range."""
    return as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)


def great_circle_km(
    lat_a: ColumnLike, lng_a: ColumnLike, lat_b: ColumnLike, lng_b: ColumnLike
) -> Column:
    """Compute the haversine distance in km, which is exactly 0 for identical points."""
    lat_a, lng_a, lat_b, lng_b = map(as_column, (lat_a, lng_a, lat_b, lng_b))
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    lng_term = F.sin(F.radians(lng_b - lng_a) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term * lng_term
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def cartesian_km(lat: ColumnLike, lng: ColumnLike) -> dict[str, Column]:
    """Convert to geocentric `x`, `y` and `z`, avoiding edge cases at the poles and antimeridian."""
    lat, lng = F.radians(lat), F.radians(lng)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lng),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lng),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
