"""Batch reports on the IP addresses with the highest traffic and peak rates in the archive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.times import MINUTE, utc_date
from clickwake.operators.hits import parse_hits
from clickwake.operators.ranking import top_n_per_group
from clickwake.operators.windows import with_trailing_sums
from clickwake.sources.tables import load_archive

# The count error of Spark's frequent-items sketch is at most this factor * total rows / items tracked.
_SKETCH_ERROR_FACTOR = 3.5


def top_addresses(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top IPs by hit count per app and server date, with their ``share`` of the total."""
    hits = parse_hits(archive, "server_time", "app", "address")
    counts = hits.groupBy(
        F.col("app").alias("appid"), utc_date("server_time").alias("day"), "ip"
    )
    counts = counts.agg(F.count("*").alias("hits"))
    totals = counts.groupBy("appid", "day").agg(F.sum("hits").alias("total"))
    top_ips = top_n_per_group(counts, ["appid", "day"], [F.desc("hits"), "ip"], top_n)
    return top_ips.join(totals, ["appid", "day"]).selectExpr(
        "appid", "day", "place", "ip", "hits", "hits / total AS share"
    )


def find_heavy_hitter_ips(
    archive: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Find IPs with at least ``min_share`` of a day's hits, using a fixed-size sketch.

    Counts are accurate to within ``max_error`` of the day's hits, and no IP below ``min_share - max_error``
    is reported. The sketch is sized for half that error and the threshold is lowered by the other half.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(2 * _SKETCH_ERROR_FACTOR / max_error), top_k)
    daily = parse_hits(archive, "server_time", "address").groupBy(
        utc_date("server_time").alias("day")
    )
    daily = daily.agg(
        F.expr(f"approx_top_k(ip, {top_k}, {max_items_tracked}) AS top"),
        F.count("*").alias("day_hits"),
    )
    candidates = daily.selectExpr("day", "inline(top) AS (ip, est_hits)", "day_hits")
    return candidates.filter(
        F.col("est_hits") >= F.col("day_hits") * (min_share - max_error / 2)
    )


def peak_rates(archive: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each IP's peak hit count over a sliding window and over a single clock minute."""
    hits = parse_hits(archive, "server_time", "address")
    hits_per_second = hits.groupBy(
        "ip", F.unix_seconds("server_time").alias("second")
    ).agg(F.count("*").alias("hits"))
    rates = with_trailing_sums(
        hits_per_second, ["ip"], "second", window_seconds, rate=F.col("hits")
    )
    minute_stats = rates.groupBy("ip", F.floor(F.col("second") / MINUTE)).agg(
        F.sum("hits").alias("hits"),
        F.expr("max(struct(rate, -second AS earliness)) AS peak"),
    )
    return minute_stats.groupBy("ip").agg(
        F.sum("hits").alias("hits"),
        F.max("peak")["rate"].alias("peak_hits"),
        F.timestamp_seconds(-F.max("peak")["earliness"]).alias("peak_at"),
        F.max("hits").alias("busiest_minute_hits"),
    )


def top_ips_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs per app and day, with their share of the traffic."""
    return top_addresses(load_archive(spark, data_dir))


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with at least 0.2% of a day's hits, using approximate counts."""
    return find_heavy_hitter_ips(load_archive(spark, data_dir))


def ip_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's peak hit count in any 60 seconds, which catches bursts across minute boundaries."""
    return peak_rates(load_archive(spark, data_dir))
