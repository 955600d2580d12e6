"""Late event auditing and watermark delay tuning for client time windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.times import window_end
from clickwake.operators.copies import expand_copies
from clickwake.operators.running import (
    max_aggregate,
    with_ordered_chunks,
    with_preceding_aggregates,
)
from clickwake.plans.traffic.apps import (
    MAX_AHEAD_SECONDS,
    WINDOW_SECONDS,
    app_hits,
    is_client_time_plausible,
    get_traffic_events,
)
from clickwake.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_ID_COLUMNS
from clickwake.scratch import materialize, new_scratch_path
from clickwake.sinks.batch_table import BatchTable
from clickwake.sinks.folder_table import FolderTable
from clickwake.sinks.reports import report
from clickwake.sources.feeds import Feed, TableFeed
from clickwake.sources.tables import (
    load_messages,
    read_current_snapshot,
    get_table_path,
)
from clickwake.streaming.job import StreamJob, share_via_shuffle
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import replay_in_order

CANDIDATE_WATERMARK_DELAYS_MS = (0, 3_500, 20_000, 60_000, 300_000, 3_600_000)

_WINDOW_HITS_SCHEMA = "appid bigint, window_end timestamp, hits bigint"
_LATE_MESSAGES_SCHEMA = f"{schemas.MESSAGES}, copies bigint, appid bigint, window_end timestamp, late_ms bigint"


def run_bounded_lateness(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
    slack_seconds: float = 3.5,
    max_ahead_seconds: float = MAX_AHEAD_SECONDS,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append app traffic to ``output/app_traffic`` with a bounded watermark delay, tracking dropped events.

    Future-dated events are ignored. Spark's late-row metric counts partial aggregates, not
    events, so each batch's input counts are also written to ``output/offered``, from which
    :func:`count_dropped_events` computes the exact number dropped.
    """
    job = StreamJob(spark, source, output, options)
    events = get_traffic_events(job.input()).filter(
        is_client_time_plausible(max_ahead_seconds)
    )
    events = share_via_shuffle(events.select("appid", "client_time"))
    input_counts_table = job.table("offered", _WINDOW_HITS_SCHEMA)

    def write_input_counts(batch: DataFrame, batch_id: int) -> None:
        input_counts_table.append(app_hits(batch, window_seconds), batch_id)

    job.each_batch("offered", events, write_input_counts)
    watermarked_events = job.by_event_time(
        events, "client_time", slack_seconds, trusted=F.lit(True)
    )
    return job.run_to_table("app_traffic", app_hits(watermarked_events, window_seconds))


def count_dropped_events(spark: SparkSession, output: str) -> DataFrame:
    """Count the events ``dropped`` by :func:`run_bounded_lateness`, per app and closed window."""
    input_counts = BatchTable(spark, f"{output}/offered", _WINDOW_HITS_SCHEMA).read()
    emitted_counts = BatchTable(
        spark, f"{output}/app_traffic", _WINDOW_HITS_SCHEMA
    ).read()
    closed_windows = input_counts.filter(
        F.col("window_end") <= emitted_counts.agg(F.max("window_end")).scalar()
    )
    signed_counts = closed_windows.union(
        emitted_counts.withColumn("hits", -F.col("hits"))
    )
    return (
        signed_counts.groupBy("appid", "window_end")
        .agg(F.sum("hits").alias("dropped"))
        .filter("dropped > 0")
    )


def compute_event_lateness(
    messages: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the lateness of plausible events in arrival order, advancing the watermark after each one.

    Returns one row per message, with its delivery count in ``copies``. ``late_ms`` is the maximum preceding
    client time minus the event's window end: negative for an on-time event, null for the first event.
    """
    events = get_traffic_events(messages).filter(is_client_time_plausible())
    deduplicated = events.groupBy(*ARRIVAL_ORDER_COLUMNS, "appid", "client_time").agg(
        F.count("*").alias("copies")
    )
    with_watermark = with_preceding_aggregates(
        with_ordered_chunks(deduplicated, [], ARRIVAL_ORDER_COLUMNS),
        [],
        mark=max_aggregate("client_time"),
    )
    end_time = window_end("client_time", window_seconds)
    late_ms = F.unix_millis("mark") - F.unix_millis(end_time)
    return with_watermark.select(
        *MESSAGE_ID_COLUMNS,
        "copies",
        "appid",
        end_time.alias("window_end"),
        late_ms.alias("late_ms"),
    )


def late_messages(
    messages: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the late rows from :func:`compute_event_lateness`, joined with their payloads."""
    # Materialize the late rows so Spark knows how few there are and filters the payloads before any shuffle.
    late_events = materialize(
        compute_event_lateness(messages, window_seconds).filter("late_ms >= 0")
    )
    payloads = messages.join(
        late_events, list(MESSAGE_ID_COLUMNS), "left_semi"
    ).dropDuplicates(list(MESSAGE_ID_COLUMNS))
    return payloads.join(late_events, list(MESSAGE_ID_COLUMNS))


def run_late_message_audit(
    spark: SparkSession,
    messages_path: str,
    output: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Write the events dropped at zero watermark delay, with their payloads, to the table at ``output``.

    A redelivered message is stored once, with its delivery count in ``copies``.
    """
    table = FolderTable(spark, output, _LATE_MESSAGES_SCHEMA)
    table.replace(
        late_messages(
            read_current_snapshot(spark, messages_path, schemas.MESSAGES),
            window_seconds,
        )
    )
    return table.read()


def slack_losses(
    lateness: DataFrame, delays_ms: Sequence[int] = CANDIDATE_WATERMARK_DELAYS_MS
) -> DataFrame:
    """Count late events and affected windows per app and watermark delay, from :func:`compute_event_lateness`."""
    events_by_delay = lateness.withColumn(
        "slack_ms", F.explode(F.lit(list(delays_ms)).cast("array<bigint>"))
    )
    windows = events_by_delay.groupBy("appid", "slack_ms", "window_end").agg(
        F.sum("copies").alias("events"),
        F.expr("sum(if(late_ms >= slack_ms, copies, 0)) AS late"),
    )
    return windows.groupBy("appid", "slack_ms").agg(
        F.sum("events").alias("events"),
        F.sum("late").alias("late_events"),
        F.count_if(F.col("late") > 0).alias("windows_hit"),
        (F.sum("late") / F.sum("events")).alias("late_share"),
    )


def stream_bounded_lateness(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Compute app traffic by replaying the topic in arrival order with a 3.5-second watermark delay."""
    input_path = new_scratch_path(spark, "inbox")
    output = new_scratch_path(spark, "bounded_lateness")
    for options in replay_in_order(
        load_messages(spark, data_dir), input_path, num_batches
    ):
        traffic = run_bounded_lateness(
            spark, TableFeed(input_path), output, options=options
        )
    report(
        "late_events",
        count_dropped_events(spark, output).selectExpr(
            "zeroifnull(sum(dropped)) AS dropped"
        ),
    )
    return traffic


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the app traffic job drops at zero watermark delay, with their lateness."""
    output = new_scratch_path(spark, "late_messages")
    late_events = run_late_message_audit(
        spark, get_table_path(data_dir, "tracker_messages"), output
    )
    return expand_copies(
        late_events.select(
            *MESSAGE_ID_COLUMNS, "appid", "window_end", "late_ms", "copies"
        )
    )


def lateness_slack_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's dropped events at watermark delays from zero to one hour, to help choose a delay."""
    return slack_losses(compute_event_lateness(load_messages(spark, data_dir)))
