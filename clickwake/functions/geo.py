"""Coordinate parsing, distances and store geofencing. A position is a ``struct<lat, lng>`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.scalars import NUMBER_PATTERN, is_full_match

EARTH_RADIUS_KM = 6371.0088
GEOFENCE_RADIUS_KM = 5.0

_COORDINATE_PART_PATTERN = r"[^,0-9]*[0-9][^,]*"


def clean_coordinate(text: Column) -> Column:
    """Return the text if it has two comma-separated parts that each contain a digit, else ''.

    Trailing commas are allowed.
    """
    return F.when(
        is_full_match(text, f"{_COORDINATE_PART_PATTERN},{_COORDINATE_PART_PATTERN},*"),
        text,
    ).otherwise("")


def position(lat: Column, lng: Column) -> Column:
    """Build a position from degrees. Return null if out of range or 0,0 (a device with no GPS fix)."""
    return F.when(
        _is_valid_coordinate(lat, lng), F.struct(lat.alias("lat"), lng.alias("lng"))
    )


def parse_position(text: Column) -> Column:
    """Parse a ``lat,lng`` string into a position, allowing any number of trailing commas."""
    parts = F.split(text, ",")
    lat, lng = (F.get(parts, index).try_cast("double") for index in (0, 1))
    is_valid = _is_valid_coordinate(lat, lng) & is_full_match(
        text, f"{NUMBER_PATTERN},{NUMBER_PATTERN},*"
    )
    return F.when(is_valid, F.struct(lat.alias("lat"), lng.alias("lng")))


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(end["lat"] - start["lat"]) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(end["lng"] - start["lng"]) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * lng_term
    )
    # Clamp to 1: for antipodal points, floating-point error can push the sum outside the domain of asin.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def is_within_geofence(
    dist_km: Column, radius_km: float | Column = GEOFENCE_RADIUS_KM
) -> Column:
    """Return whether the distance is strictly between 0 and the radius. A null distance returns false."""
    return F.coalesce((dist_km > 0) & (dist_km < radius_km), F.lit(False))


def _is_valid_coordinate(lat: Column, lng: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ((lat != 0) | (lng != 0))
