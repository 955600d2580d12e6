"""Hit counts per client time window, streamed from the topic or backfilled from the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.times import DAY, HOUR, MINUTE, gap_exceeds, window_end
from clickwake.operators.hits import parse_hits
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.windows import aggregate_windows
from clickwake.scratch import new_scratch_path
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import read_current_snapshot, get_table_path
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table
from clickwake.streaming.screening import validate_job_input

WINDOW_SECONDS = 30
MAX_AHEAD_SECONDS = 20
ROLLUP_SECONDS = (10 * MINUTE, HOUR, DAY)

_ROLLUP_SCHEMA = "width_seconds int, appid bigint, window_end timestamp, hits bigint"


def with_app_and_client_time(hits: DataFrame) -> DataFrame:
    """Add typed ``appid`` and ``client_time`` columns from the parsed ``app`` and ``client_ms`` columns."""
    return hits.withColumns(
        {"appid": F.col("app"), "client_time": F.timestamp_millis("client_ms")}
    )


def get_traffic_events(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the events that count as traffic: those with an ``appid`` and a ``client_time``."""
    return with_app_and_client_time(
        parse_tracker_events(messages, "client_ms", "app", fields=fields)
    )


def is_client_time_plausible(max_ahead_seconds: float = MAX_AHEAD_SECONDS) -> Column:
    """Check that an event's client time is at most ``max_ahead_seconds`` ahead of its arrival time."""
    return ~gap_exceeds("arrived_at", "client_time", max_ahead_seconds)


def app_hits(events: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count events per app and client time window."""
    return aggregate_windows(
        events, "client_time", window_seconds, ["appid"], hits=F.count("*")
    )


def run_app_traffic(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
    slack_seconds: float = 0,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append hit counts per app and client time window to ``output/app_traffic``.

    A window closes once a plausible client time is ``slack_seconds`` past its end. Messages that
    are not events, or lack an app or a client time, go to ``output/quarantine``.
    """
    job = StreamJob(spark, source, output, options)
    events = with_app_and_client_time(
        validate_job_input(job, "client_ms", "app").filter("reason IS NULL")
    )
    events = job.by_event_time(
        events, "client_time", slack_seconds, is_client_time_plausible()
    )
    return job.run_to_table("app_traffic", app_hits(events, window_seconds))


def run_total_hits(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: int = 20,
    slack_seconds: float = 0,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append site-wide counts of hits with an IP address, per client time window, to ``output/total_hits``."""
    job = StreamJob(spark, source, output, options)
    events = get_traffic_events(job.input(), fields=["ip"])
    events = job.by_event_time(
        events, "client_time", slack_seconds, is_client_time_plausible()
    )
    totals = aggregate_windows(
        events, "client_time", window_seconds, [], hits=F.count("ip")
    )
    return job.run_to_table("total_hits", totals)


def compute_app_hit_rollups(
    archive: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    rollup_seconds: Sequence[int] = ROLLUP_SECONDS,
) -> DataFrame:
    """Count hits per app at several window sizes, rolling up the larger windows from the smallest."""
    if any(width % window_seconds for width in rollup_seconds):
        raise ValueError("every rollup must be a whole number of windows wide")
    windows = app_hits(
        with_app_and_client_time(parse_hits(archive, "client_ms", "app")),
        window_seconds,
    )
    windows = windows.withColumn(
        "width_seconds", F.explode(F.lit(sorted({window_seconds, *rollup_seconds})))
    )
    window_start = F.timestamp_seconds(F.unix_seconds("window_end") - window_seconds)
    rollup_end = window_end(window_start, F.col("width_seconds")).alias("window_end")
    return windows.groupBy("width_seconds", "appid", rollup_end).agg(
        F.sum("hits").alias("hits")
    )


def run_app_traffic_backfill(
    spark: SparkSession, archive_path: str, output: str
) -> DataFrame:
    """Recompute app traffic and its rollups from the archive, overwriting the table at ``output``."""
    table = FolderTable(spark, output, _ROLLUP_SCHEMA)
    table.replace(
        compute_app_hit_rollups(
            read_current_snapshot(spark, archive_path, schemas.ARCHIVE)
        )
    )
    return table.read()


def job_app_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per app and 30-second client time window, streaming from the raw topic."""
    return drain_table(run_app_traffic, spark, data_dir, "tracker_messages")


def stream_total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide hits with an IP address per 20-second client time window."""
    return drain_table(run_total_hits, spark, data_dir, "tracker_messages")


def app_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived hits per app in 30-second, ten-minute, hourly and daily client time windows."""
    output = new_scratch_path(spark, "app_traffic_backfill")
    return run_app_traffic_backfill(
        spark, get_table_path(data_dir, "tracker_archive"), output
    )
