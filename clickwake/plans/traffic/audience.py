"""Distinct device, member and IP address counts per app."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.times import MINUTE, utc_date
from clickwake.operators.hits import filter_by_server_date, parse_hits
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.windows import aggregate_windows
from clickwake.scratch import new_scratch_path
from clickwake.sinks.folder_table import DayRange, FolderTable
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import load_archive, read_current_snapshot, get_table_path
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

NO_APP = -1

# A HyperLogLog sketch with 2^14 registers takes about 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MEMBER_SKETCHES_SCHEMA = "appid bigint, day date, members binary"


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def compute_traffic_totals(archive: DataFrame) -> DataFrame:
    """Compute exact daily totals by app and platform. A null app or platform marks a subtotal row.

    Each identifier is pre-aggregated to one row per day, app and platform. Only those rows are
    expanded into the grouping sets, instead of every hit once per subtotal and distinct count.
    """
    hits = parse_hits(
        archive,
        "server_time",
        optional=["app", "platform_code", "device", "member", "address"],
    )
    identifiers = hits.select(
        utc_date("server_time").alias("day"),
        F.coalesce("app", F.lit(NO_APP)).alias("appid"),
        F.col("platform_code").alias("platform"),
        F.expr(
            "stack(3, 'device', device, 'member', member, 'ip', address) AS (kind, id)"
        ),
    )
    hits_per_id = identifiers.groupBy(*identifiers.columns).agg(
        F.count("*").alias("hits")
    )

    id_columns = ["day", "kind", "id"]
    grouping_sets = [
        [*id_columns, *dimensions]
        for dimensions in (["appid", "platform"], ["appid"], ["platform"], [])
    ]
    hits_per_id = hits_per_id.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("hits").alias("hits")
    )
    return hits_per_id.groupBy("day", "appid", "platform").agg(
        F.expr("sum(hits) FILTER (WHERE kind = 'device') AS hits"),
        F.expr("count(id) FILTER (WHERE kind = 'device') AS devices"),
        F.expr("count(id) FILTER (WHERE kind = 'member') AS members"),
        F.expr("count(id) FILTER (WHERE kind = 'ip') AS ips"),
    )


def run_app_visitors(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: int = 10 * MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append approximate distinct IP and device counts per app and window to ``output/app_visitors``.

    State is bounded at two sketches per app and window, regardless of cardinality.
    """
    job = StreamJob(spark, source, output, options)
    events = parse_tracker_events(
        job.by_arrival(job.input(), window_seconds),
        "app",
        optional=["address", "device"],
    )
    visitors = aggregate_windows(
        events.withColumn("appid", F.col("app")),
        "arrived_at",
        window_seconds,
        ["appid"],
        hits=F.count("*"),
        ips=F.hll_sketch_estimate(_hll_sketch("address")),
        devices=F.hll_sketch_estimate(_hll_sketch("device")),
    )
    return job.run_to_table("app_visitors", visitors)


def run_member_sketches(
    spark: SparkSession,
    archive_path: str,
    output: str,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Write an HLL sketch of members per app and day to ``output``, overwriting only the given days."""
    hits = filter_by_server_date(
        read_current_snapshot(spark, archive_path, schemas.ARCHIVE), first_day, last_day
    )
    hits = parse_hits(hits, "server_time", "app", "member")
    by_app_and_day = hits.groupBy(
        F.col("app").alias("appid"), utc_date("server_time").alias("day")
    )
    table = FolderTable(spark, output, _MEMBER_SKETCHES_SCHEMA, partition_by="day")
    table.replace(
        by_app_and_day.agg(_hll_sketch("member").alias("members")),
        DayRange(first_day, last_day),
    )
    return table.read()


def estimate_distinct_members(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each app's distinct ``members`` over a date range from the stored sketches."""
    sketches_in_range = sketches.filter(F.col("day").between(first_day, last_day))
    return sketches_in_range.groupBy("appid").agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members")
    )


def estimate_rolling_members(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct members for each app and day with members."""
    weeks = sketches.withColumn(
        "week_end", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    daily_estimate = F.when(
        F.col("day") == F.col("week_end"), F.hll_sketch_estimate("members")
    )
    estimates = weeks.groupBy("appid", "week_end").agg(
        F.max(daily_estimate).alias("daily_members"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("weekly"),
    )
    return estimates.filter("daily_members IS NOT NULL").selectExpr(
        "appid",
        "week_end AS day",
        "daily_members",
        "greatest(weekly, daily_members) AS weekly_members",
    )


def daily_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits, devices, members and IP addresses by app and platform, with exact subtotals."""
    return compute_traffic_totals(load_archive(spark, data_dir))


def stream_approx_app_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and estimate distinct IP addresses and devices per app and ten-minute arrival window."""
    return drain_table(run_app_visitors, spark, data_dir, "tracker_messages")


def approx_rolling_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's daily and seven-day active members from stored daily sketches."""
    output = new_scratch_path(spark, "member_sketches")
    return estimate_rolling_members(
        run_member_sketches(spark, get_table_path(data_dir, "tracker_archive"), output)
    )
