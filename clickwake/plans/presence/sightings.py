"""Streaming jobs over sightings, which are events with a member ID and a client timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.identities import member_day_key
from clickwake.functions.times import DAY, micros_between, format_utc_date
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.throttle import MEMBER_DAY_KEYS, THROTTLE_SECONDS
from clickwake.operators.windows import format_interval
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table
from clickwake.streaming.throttle import (
    add_accepted_sightings_output,
    build_sighting_stream,
)

_ACCEPTED_SCHEMA = "dt string, userid string, slot_end timestamp, fronttime bigint, partition_id bigint, msg_offset bigint"
_LAST_SEEN_SCHEMA = "dt string, userid string, last_seen bigint, written_at timestamp, heard_at timestamp"


def run_member_throttle(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    throttle_seconds: float = THROTTLE_SECONDS,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append each sighting that the throttle accepts to ``output/accepted``."""
    job = StreamJob(spark, source, output, options)
    table = job.table("accepted", _ACCEPTED_SCHEMA)

    def write_batch(accepted: DataFrame, batch_id: int) -> None:
        table.append(accepted.withColumnRenamed("client_ms", "fronttime"), batch_id)

    add_accepted_sightings_output(
        job, build_sighting_stream(job), throttle_seconds, write_batch
    )
    job.run()
    return table.read()


def compute_last_seen(sightings: DataFrame) -> DataFrame:
    """Return the maximum client time per member and arrival date, with its latest arrival time as ``written_at``.

    ``heard_at`` is the member's latest arrival time, whether or not that event advanced ``last_seen``.
    """
    daily_latest = sightings.groupBy(
        "userid", F.window("arrived_at", format_interval(DAY))
    ).agg(
        F.max(F.struct("client_ms", "arrived_at")).alias("newest"),
        F.max("arrived_at").alias("heard_at"),
    )
    return daily_latest.withColumn("dt", format_utc_date("window.start")).selectExpr(
        *MEMBER_DAY_KEYS,
        "newest.client_ms AS last_seen",
        "newest.arrived_at AS written_at",
        "heard_at",
    )


def with_expiry(last_seen: DataFrame, lifetime_seconds: int = DAY) -> DataFrame:
    """Return the last-seen entries with their lookup keys and an ``expired`` flag as of the latest sighting."""
    latest_arrival = last_seen.agg(F.max("heard_at")).scalar()
    return last_seen.select(
        member_day_key(F.col("written_at"), F.col("userid")).alias("state_key"),
        "last_seen",
        "written_at",
        (
            micros_between("written_at", latest_arrival) >= lifetime_seconds * 1_000_000
        ).alias("expired"),
    )


def run_last_seen(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    lifetime_seconds: int = DAY,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each member's last-seen time per day in ``output/last_seen``. The value never decreases.

    Spark's state store holds the timestamps and evicts a day's entries once all of them have
    expired. The table retains every entry, and the result flags the expired ones.
    """
    job = StreamJob(spark, source, output, options)
    table = FolderTable(
        spark,
        job.path("last_seen"),
        _LAST_SEEN_SCHEMA,
        MEMBER_DAY_KEYS,
        partition_by="dt",
    )
    messages = job.by_arrival(job.input(), DAY, extra_slack_seconds=lifetime_seconds)
    last_seen = compute_last_seen(parse_tracker_events(messages, "member", "client_ms"))
    job.each_batch(
        "last_seen", last_seen, lambda batch, _: table.upsert(batch), updates=True
    )
    job.run()
    return with_expiry(table.read(), lifetime_seconds)


def stream_member_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first sighting of the day, then those over five minutes after the last accepted one."""
    return drain_table(run_member_throttle, spark, data_dir, "tracker_messages")


def stream_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's last-seen time per day, flagged as expired one day after it was written."""
    return drain_table(run_last_seen, spark, data_dir, "tracker_messages")
