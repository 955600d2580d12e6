"""Lookup joins against the member profile and store tables.

Neither table is bounded in size, so there are no broadcast hints: Spark broadcasts a side that it
measures as small, and otherwise splits the skewed partitions of the shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.geo import distance_km, position
from clickwake.functions.scalars import parse_number

# Sentinel values for members without a profile: a nonexistent store and an impossible age.
_PROFILE_DEFAULTS = {"storeid": "0000", "fsbabyage": "-99999"}


def with_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the profile columns on ``userid`` and add a ``has_profile`` flag."""
    joined = df.join(profiles.withColumn("has_profile", F.lit(True)), "userid", "left")
    return with_profile_defaults(
        joined.withColumn("has_profile", F.col("has_profile").isNotNull())
    )


def with_profile_defaults(df: DataFrame) -> DataFrame:
    """Fill in default values for rows without a profile. Nulls in an existing profile are preserved."""
    return df.withColumns(
        {
            name: F.when(F.col("has_profile"), F.col(name)).otherwise(default)
            for name, default in _PROFILE_DEFAULTS.items()
        }
    )


def store_position() -> Column:
    """Parse a position from the store table's ``latitude`` and ``longitude`` columns."""
    return position(parse_number(F.col("latitude")), parse_number(F.col("longitude")))


def get_store_positions(stores: DataFrame) -> DataFrame:
    """Return each store's ``storeid`` and ``position``, dropping stores that lack either."""
    return stores.select("storeid", store_position().alias("position")).filter(
        "storeid != '' AND position IS NOT NULL"
    )


def with_store_distance(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``km``, the distance from a row's ``position`` to its store, or null if either position is unknown."""
    store_positions = get_store_positions(stores).withColumnRenamed(
        "position", "_store"
    )
    joined = df.join(store_positions, "storeid", "left")
    return joined.withColumn(
        "km", distance_km(F.col("position"), F.col("_store"))
    ).drop("_store")
