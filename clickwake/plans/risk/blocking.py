"""Risk control enforcement: block IP addresses that reach the rate limit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.times import MINUTE, window_index
from clickwake.operators.copies import expand_copies
from clickwake.operators.messages import parse_tracker_events
from clickwake.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_ID_COLUMNS, MESSAGES
from clickwake.scratch import materialize
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

_BLOCK_DECISIONS_SCHEMA = f"{MESSAGES}, ip string, blocked_until timestamp"
_MINUTE_COUNTS_SCHEMA = "ip string, minute bigint, hits bigint"


def compute_blocked_minutes(
    counts: DataFrame, rate_limit: int, block_seconds: int
) -> DataFrame:
    """Given ``hits`` per ``ip`` and ``minute``, return each blocked minute and the latest end of its active blocks."""
    return (
        counts.filter(F.col("hits") >= rate_limit)
        .withColumn(
            "end", F.timestamp_seconds((F.col("minute") + 1) * MINUTE + block_seconds)
        )
        .withColumn(
            "minute",
            F.expr(
                f"explode(sequence(minute + 1, minute + {math.ceil(block_seconds / MINUTE)}))"
            ),
        )
        .groupBy("ip", "minute")
        .agg(F.max("end").alias("end"))
    )


def run_ip_blocking(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    passed_output: str | None = None,
    blocked_output: str | None = None,
    rate_limit: int = 20,
    block_seconds: int = 10 * MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Route events, with their payloads, to two tables, by default ``output/passed`` and ``output/blocked``.

    An IP that sends at least ``rate_limit`` events in a clock minute, including blocked events, is blocked for
    ``block_seconds`` after that minute ends. Events are evaluated once the watermark passes them. Per-minute
    counts are stored in ``output/minutes`` until their blocks expire. Returns the decision for every event.
    """
    job = StreamJob(spark, source, output, options)
    passed_table = job.table("passed", _BLOCK_DECISIONS_SCHEMA, passed_output)
    blocked_table = job.table("blocked", _BLOCK_DECISIONS_SCHEMA, blocked_output)
    period_minutes = math.ceil(block_seconds / MINUTE)
    period_ms = period_minutes * MINUTE * 1000
    state = FolderTable(
        spark,
        job.path("minutes"),
        _MINUTE_COUNTS_SCHEMA,
        ["ip", "minute"],
        partition_by=f"minute DIV {period_minutes}",
    )
    events = parse_tracker_events(job.by_arrival(job.input(), 0), fields=["ip"])
    finalized_events = events.groupBy(*ARRIVAL_ORDER_COLUMNS, "ip", "payload").agg(
        F.count("*").alias("copies")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        batch = batch.withColumn("minute", window_index("arrived_at", MINUTE))
        new_counts = batch.filter("ip != ''").selectExpr(
            "ip", "minute", "copies AS hits", "true AS changed"
        )
        stored_counts = state.read(keys=new_counts.select("ip")).withColumn(
            "changed", F.lit(False)
        )
        by_ip_minute = new_counts.union(stored_counts).groupBy("ip", "minute")
        counts = by_ip_minute.agg(
            F.sum("hits").alias("hits"), F.bool_or("changed").alias("changed")
        )
        # State is retained from the period before the watermark's onward. Older counts matter only if they trigger a block.
        first_retained_period = job.watermark_ms(batch_id) // period_ms - 1
        should_save = F.col("changed") & (
            F.col("minute") >= first_retained_period * period_minutes
        )
        counts = materialize(counts.filter(should_save | (F.col("hits") >= rate_limit)))

        decisions = batch.join(
            materialize(compute_blocked_minutes(counts, rate_limit, block_seconds)),
            ["ip", "minute"],
            "left",
        )
        decisions = decisions.withColumn(
            "blocked_until", F.when(F.col("end") > F.col("arrived_at"), F.col("end"))
        )
        passed_table.append(
            expand_copies(decisions.filter("blocked_until IS NULL")), batch_id
        )
        blocked_table.append(
            expand_copies(decisions.filter("blocked_until IS NOT NULL")), batch_id
        )
        return counts.filter(should_save)

    job.each_batch_with_state("events", finalized_events, state, process_batch)
    job.expire(state, lambda partition: (int(partition) + 2) * period_ms)
    job.run()
    is_blocked = F.isnotnull("blocked_until").alias("blocked")
    return (
        passed_table.read()
        .union(blocked_table.read())
        .select(*MESSAGE_ID_COLUMNS, "arrived_at", "ip", is_blocked, "blocked_until")
    )


def job_ip_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event, flagged as blocked if its IP sent 20 or more events in any of the previous ten minutes."""
    return drain_table(run_ip_blocking, spark, data_dir, "tracker_messages")
