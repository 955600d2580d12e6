"""Ad hoc SQL over the decoded tracker stream, windowed by arrival time or client time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickwake.functions.times import MINUTE, gap_exceeds
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.statements import chain_statements, find_referenced_columns
from clickwake.plans.tracker.decoding import VIEW_FIELDS, valid_events
from clickwake.plans.traffic.apps import MAX_AHEAD_SECONDS
from clickwake.schemas import TRACKER_FIELDS
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

NETWORK_MIX_STATEMENTS = {
    "connections": "SELECT ip, nettype, platform, arrived_at FROM tracker_stream",
    "network_mix": """
        SELECT platform, nettype, window.end AS window_end, count(*) AS hits, count(ip) AS cip
        FROM connections
        GROUP BY platform, nettype, window(arrived_at, '1 minute')
    """,
}

APP_ADDRESS_STATEMENTS = {
    "app_hits": "SELECT appid, ip, fronttime FROM valid_events",
    "app_windows": """
        SELECT appid, window.end AS window_end, count(*) AS hits, count(ip) AS cip
        FROM app_hits
        GROUP BY appid, window(fronttime, '30 seconds')
    """,
}


def run_stream_sql(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    statements: Mapping[str, str],
    fields: Sequence[str] = TRACKER_FIELDS,
    window_seconds: float = MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Run chained SQL statements over the events and append the last result to ``output/result``.

    The ``tracker_stream`` view exposes the tracker ``fields`` as strings, plus ``arrived_at`` for windowed
    aggregations. Only fields referenced by the statements are decoded. ``window_seconds`` is the interval
    between their window ends, used to pace the live clock and to detect late rows.
    """
    job = StreamJob(spark, source, output, options)
    fields = find_referenced_columns(statements, fields)
    events = parse_tracker_events(
        job.by_arrival(job.input(), window_seconds), fields=fields
    ).select(*fields, "arrived_at")
    return job.run_to_table(
        "result", chain_statements("tracker_stream", events, statements)
    )


def run_event_time_sql(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    statements: Mapping[str, str],
    slack_seconds: float = 0,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Run chained SQL statements over the valid events and append the last result to ``output/result``.

    The ``valid_events`` view exposes eleven columns for events with an app and a client time. A window
    on ``fronttime`` closes once a plausible client time is ``slack_seconds`` past its end.
    """
    job = StreamJob(spark, source, output, options)
    events = valid_events(job.input(), find_referenced_columns(statements, VIEW_FIELDS))
    is_plausible = ~gap_exceeds("arrived_at", "fronttime", MAX_AHEAD_SECONDS)
    events = job.by_event_time(events, "fronttime", slack_seconds, is_plausible).drop(
        "arrived_at"
    )
    return job.run_to_table(
        "result", chain_statements("valid_events", events, statements)
    )


def sql_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per platform, network type and minute using two chained streaming SQL statements."""
    return drain_table(
        run_stream_sql,
        spark,
        data_dir,
        "tracker_messages",
        statements=NETWORK_MIX_STATEMENTS,
    )


def sql_over_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all hits and hits with an IP address per app and 30-second client time window using chained SQL."""
    return drain_table(
        run_event_time_sql,
        spark,
        data_dir,
        "tracker_messages",
        statements=APP_ADDRESS_STATEMENTS,
    )
