"""Parameter sweeps and lookup coverage checks for the presence job, computed from the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.geo import is_within_geofence
from clickwake.functions.scalars import non_empty
from clickwake.functions.times import utc_date
from clickwake.operators.hits import parse_hits
from clickwake.operators.members import (
    store_position,
    with_profile,
    with_store_distance,
)
from clickwake.operators.throttle import MEMBER_DAY_KEYS, throttle_for_gaps
from clickwake.plans.presence.daily import get_archived_throttle_candidates
from clickwake.sources.tables import load_archive, load_lookups

CANDIDATE_GAPS_SECONDS = (60, 300, 900, 3_600)
CANDIDATE_RADII_M = (200, 1_000, 5_000, 20_000)


def throttle_costs(
    archive: DataFrame, gaps_seconds: Sequence[int] = CANDIDATE_GAPS_SECONDS
) -> DataFrame:
    """Compute online members, total writes and maximum writes per member for each day and throttle gap."""
    accepted = throttle_for_gaps(
        get_archived_throttle_candidates(archive), gaps_seconds
    )
    member_writes = accepted.groupBy(*MEMBER_DAY_KEYS, "gap_seconds").agg(
        F.count("*").alias("writes")
    )
    return member_writes.groupBy("dt", "gap_seconds").agg(
        F.count("*").alias("members"),
        F.sum("writes").alias("writes"),
        F.max("writes").alias("most_writes"),
    )


def fence_coverage(
    archive: DataFrame,
    profiles: DataFrame,
    stores: DataFrame,
    radii_m: Sequence[int] = CANDIDATE_RADII_M,
) -> DataFrame:
    """Count members with a known position, and those ever inside the geofence, per store and radius."""
    positions = (
        parse_hits(archive, "member", "position")
        .select("userid", "position")
        .distinct()
    )
    distances = with_store_distance(positions.join(profiles, "userid"), stores).filter(
        "km IS NOT NULL"
    )
    # Group by userid only: adding the join key (storeid) would keep a busy store's rows in one skewed task.
    members = distances.groupBy("userid").agg(
        F.max("storeid").alias("storeid"),
        F.expr("min(km) FILTER (WHERE km > 0) AS closest_km"),
    )
    member_radii = members.withColumn("radius_m", F.explode(F.lit(list(radii_m))))
    is_inside = is_within_geofence(F.col("closest_km"), F.col("radius_m") / 1000)
    return member_radii.groupBy("storeid", "radius_m").agg(
        F.count("*").alias("located_members"),
        F.count_if(is_inside).alias("members_inside"),
    )


def placement_obstacles(
    archive: DataFrame, profiles: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count each day's online members by the first reason, if any, that their in-store status cannot be determined."""
    hits = parse_hits(archive, "member", "server_time", optional=["position"])
    activity = hits.groupBy(utc_date("server_time").alias("day"), "userid").agg(
        F.count("position").alias("fixes")
    )
    known_stores = stores.select(
        "storeid", store_position().isNotNull().alias("store_is_located")
    )
    failure_reason = (
        F.when(~F.col("has_profile"), "no_profile")
        .when(non_empty(F.col("storeid")).isNull(), "no_store")
        .when(F.col("store_is_located").isNull(), "unknown_store")
        .when(~F.col("store_is_located"), "store_not_located")
        .when(F.col("fixes") == 0, "member_not_located")
        .otherwise("none")
    )
    members = with_profile(activity, profiles).join(known_stores, "storeid", "left")
    return members.groupBy("day", failure_reason.alias("obstacle")).agg(
        F.count("*").alias("members")
    )


def throttle_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily writes to the presence table for throttle gaps from one minute to one hour."""
    return throttle_costs(load_archive(spark, data_dir))


def fence_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's members that would be flagged as in store at geofence radii from 200 m to 20 km."""
    return fence_coverage(load_archive(spark, data_dir), *load_lookups(spark, data_dir))


def presence_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, why online members cannot be flagged as in store: missing profile, store or position."""
    return placement_obstacles(
        load_archive(spark, data_dir), *load_lookups(spark, data_dir)
    )
