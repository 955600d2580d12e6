"""Alerts for sensors that stop reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.functions.times import DAY, MINUTE, micros_between, gap_exceeds
from clickwake.operators.readings import parse_sensor_readings
from clickwake.operators.windows import aggregate_windows
from clickwake.scratch import materialize
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

_ALERTS_SCHEMA = "room string, silent_from timestamp, resumed_at timestamp"
_ROOM_STATE_SCHEMA = "room string, last_at timestamp, is_silent boolean"


def find_reading_gaps(
    spans: DataFrame, room_state: DataFrame, limit_seconds: float
) -> DataFrame:
    """Find the gaps after each new span of readings and after each room's last reading in ``room_state``.

    Returns each room's open gap, where ``resumed_at`` is null, and the closed gaps longer than
    ``limit_seconds``. An open gap is measured up to the latest reading from any room.
    """
    stored_spans = room_state.selectExpr(
        "room", "last_at AS first_at", "last_at", "is_silent AS was_silent"
    )
    timeline = spans.selectExpr(
        "room", "first_at", "last_at", "false AS was_silent"
    ).union(stored_spans)
    resumed_at = F.lead("first_at").over(Window.partitionBy("room").orderBy("first_at"))
    gap_end = F.coalesce("resumed_at", spans.agg(F.max("last_at")).scalar())
    gaps = timeline.withColumn("resumed_at", resumed_at)
    gaps = gaps.withColumn("is_silent", gap_exceeds("last_at", gap_end, limit_seconds))
    return gaps.filter("is_silent OR resumed_at IS NULL")


def run_sensor_silence(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    limit_seconds: float = MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Upsert an alert into ``output/alerts`` whenever a room sends no readings for over ``limit_seconds``.

    An alert is raised as soon as other rooms' readings show that the limit has passed, and its ``resumed_at``
    is set when the room reports again. Each room's last reading time is stored in ``output/rooms``.
    """
    job = StreamJob(spark, source, output, options)
    partition_expr = f"unix_seconds(silent_from) div {DAY}"
    alerts_table = FolderTable(
        spark,
        job.path("alerts"),
        _ALERTS_SCHEMA,
        ["room", "silent_from"],
        partition_by=partition_expr,
    )
    room_state = FolderTable(spark, job.path("rooms"), _ROOM_STATE_SCHEMA, ["room"])

    # A window shorter than the limit cannot contain a reportable gap, so its first and last timestamps are enough.
    readings = parse_sensor_readings(job.by_arrival(job.input(), limit_seconds / 2))
    span_aggs = {"first_at": F.min("arrived_at"), "last_at": F.max("arrived_at")}
    spans = aggregate_windows(
        readings, "arrived_at", limit_seconds / 2, ["room"], **span_aggs
    )

    def process_batch(batch: DataFrame, _: int) -> DataFrame:
        gaps = materialize(find_reading_gaps(batch, room_state.read(), limit_seconds))
        alert_updates = gaps.filter(
            "is_silent AND (resumed_at IS NOT NULL OR NOT was_silent)"
        )
        alerts_table.upsert(alert_updates.withColumnRenamed("last_at", "silent_from"))
        return gaps.filter("resumed_at IS NULL AND NOT was_silent")

    job.each_batch_with_state("silence", spans, room_state, process_batch)
    job.run()
    gap_end = F.coalesce("resumed_at", room_state.read().agg(F.max("last_at")).scalar())
    return alerts_table.read().withColumn(
        "silent_ms", F.floor(micros_between("silent_from", gap_end) / 1000)
    )


def stream_sensor_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor reporting gap longer than a minute, including gaps that are still open."""
    return drain_table(run_sensor_silence, spark, data_dir, "sensor_lines")
