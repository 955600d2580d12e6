"""Detection of stolen, shared or farmed member accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.geo import distance_km
from clickwake.functions.times import HOUR, MINUTE, window_end
from clickwake.operators.hits import parse_hits
from clickwake.operators.running import (
    with_ordered_chunks,
    last,
    row_count,
    with_preceding_aggregates,
)
from clickwake.sources.tables import load_archive, load_table


def account_fanout(
    archive: DataFrame,
    profiles: DataFrame,
    min_members: int = 5,
    window_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Find IPs that used at least ``min_members`` accounts within a tumbling window of server time."""
    hits = parse_hits(archive, "server_time", "address", "member", optional=["device"])
    window_end_col = window_end("server_time", window_seconds).alias("window_end")
    logins = hits.groupBy("ip", window_end_col, "userid", "device").agg(
        F.count("*").alias("hits")
    )
    logins = logins.join(
        profiles.select("userid", F.lit(True).alias("known")), "userid", "left"
    )
    window_stats = logins.groupBy("ip", "window_end").agg(
        F.count_distinct("userid").alias("members"),
        F.count_distinct(F.when(F.col("known").isNull(), F.col("userid"))).alias(
            "unknown_members"
        ),
        F.count_distinct("device").alias("devices"),
        F.sum("hits").alias("hits"),
    )
    return window_stats.filter(F.col("members") >= min_members)


def impossible_journeys(
    archive: DataFrame, min_km: float = 100, max_km_per_hour: float = 900
) -> DataFrame:
    """Find consecutive member locations over ``min_km`` apart that imply a speed above ``max_km_per_hour``."""
    hits = parse_hits(archive, "member", "server_time", "position")
    order_cols = ["server_time", "lat", "lng"]
    locations = with_ordered_chunks(
        hits.select("userid", "server_time", "position.*").distinct(),
        ["userid"],
        order_cols,
    )
    locations = with_preceding_aggregates(
        locations, ["userid"], previous=last(F.struct(*order_cols)), earlier=row_count()
    )
    journeys = locations.select(
        "userid",
        (F.col("earlier") + 1).alias("fix_no"),
        F.col("previous.server_time").alias("from_at"),
        F.col("server_time").alias("to_at"),
        distance_km(F.col("previous"), F.struct("lat", "lng")).alias("km"),
    )
    max_feasible_km = (
        (F.unix_seconds("to_at") - F.unix_seconds("from_at")) * max_km_per_hour / HOUR
    )
    return journeys.filter((F.col("km") > min_km) & (F.col("km") > max_feasible_km))


def ip_account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that use five or more member accounts in a ten-minute window."""
    return account_fanout(
        load_archive(spark, data_dir), load_table(spark, data_dir, "member_profiles")
    )


def member_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose consecutive locations imply travel faster than an airliner."""
    return impossible_journeys(load_archive(spark, data_dir))
