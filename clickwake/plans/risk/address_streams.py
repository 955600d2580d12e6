"""Streaming hit counts per client IP, windowed by arrival time because clients cannot forge it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.times import MINUTE
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.windows import aggregate_windows, format_interval
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table
from clickwake.streaming.screening import validate_job_input


def count_hits_by_ip(events: DataFrame, window_seconds: float = MINUTE) -> DataFrame:
    """Count events per IP and window as ``cip``. The count is 0 for a null IP."""
    return aggregate_windows(
        events, "arrived_at", window_seconds, ["ip"], cip=F.count("ip")
    )


def find_top_ip_per_window(
    events: DataFrame, window_seconds: float = MINUTE
) -> DataFrame:
    """Return the IP with the most events in each window, breaking ties by the smallest IP.

    Streaming DataFrames do not support ranking, so this uses a second aggregation over the closed windows.
    """
    counts = _aggregate_ip_windows(events.filter("ip IS NOT NULL"), window_seconds)
    top_ips = counts.groupBy("window").agg(
        F.min_by("ip", F.struct(-F.col("hits"), "ip")).alias("ip"),
        F.max("hits").alias("cip"),
        F.sum("hits").alias("total_hits"),
    )
    return top_ips.select(
        F.col("window.end").alias("window_end"), "ip", "cip", "total_hits"
    )


def attack_episodes(
    events: DataFrame, rate_limit: int = 20, window_seconds: float = MINUTE
) -> DataFrame:
    """Return one row per run of consecutive windows in which an IP has at least ``rate_limit`` events."""
    high_rate_windows = _aggregate_ip_windows(events, window_seconds).filter(
        F.col("hits") >= rate_limit
    )
    high_rate_windows = high_rate_windows.select(
        "ip",
        "hits",
        "window.start",
        "window.end",
        F.window_time("window").alias("closed_at"),
    )
    # Adjacent windows are exactly one session gap apart, so they still merge into the same session.
    episodes = high_rate_windows.groupBy(
        "ip", F.session_window("closed_at", format_interval(window_seconds))
    ).agg(
        F.min("start").alias("started_at"),
        F.max("end").alias("ended_at"),
        F.sum("hits").alias("hits"),
        F.max("hits").alias("peak_hits"),
    )
    return episodes.drop("session_window")


def _aggregate_ip_windows(events: DataFrame, window_seconds: float) -> DataFrame:
    return events.groupBy(
        "ip", F.window("arrived_at", format_interval(window_seconds))
    ).agg(F.count("*").alias("hits"))


def run_ip_traffic(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: float = MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append hit counts per IP and arrival-time window to ``output/ip_traffic``.

    Messages that are not events or have no valid server time go to ``output/quarantine``.
    """
    job = StreamJob(spark, source, output, options)
    events = job.by_arrival(
        validate_job_input(job, "server_time", fields=["ip"]), window_seconds
    ).filter("reason IS NULL")
    return job.run_to_table("ip_traffic", count_hits_by_ip(events, window_seconds))


def run_busiest_ip(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: float = MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append each window's busiest IP to ``output/busiest_ip`` when the window closes."""
    job = StreamJob(spark, source, output, options)
    events = parse_tracker_events(
        job.by_arrival(job.input(), window_seconds), "server_time", fields=["ip"]
    )
    return job.run_to_table(
        "busiest_ip", find_top_ip_per_window(events, window_seconds)
    )


def run_attack_episodes(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    rate_limit: int = 20,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append one alert to ``output/alerts`` per run of consecutive minutes in which an IP reaches ``rate_limit``."""
    job = StreamJob(spark, source, output, options)
    events = parse_tracker_events(job.by_arrival(job.input(), MINUTE), "address")
    return job.run_to_table("alerts", attack_episodes(events, rate_limit))


def job_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per client IP and minute of arrival, streaming from the raw topic."""
    return drain_table(run_ip_traffic, spark, data_dir, "tracker_messages")


def job_busiest_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP with the most hits in each minute of arrival."""
    return drain_table(run_busiest_ip, spark, data_dir, "tracker_messages")


def stream_ip_attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run of consecutive minutes in which an IP sends at least 20 hits per minute."""
    return drain_table(run_attack_episodes, spark, data_dir, "tracker_messages")
