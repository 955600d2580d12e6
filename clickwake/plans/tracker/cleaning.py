"""Jobs that validate and deduplicate the raw topic for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.functions.times import gap_exceeds
from clickwake.operators.messages import get_quarantined_messages, validate_messages
from clickwake.operators.windows import format_interval
from clickwake.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_COLUMNS, MESSAGES
from clickwake.scratch import materialize
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

_SPAN_SECONDS = 20
_DEDUP_STATE_SCHEMA = "digest binary, period bigint, last_at timestamp"


def run_quarantine(
    spark: SparkSession, source: Feed, output: str, *, options: RunOptions = CATCH_UP
) -> DataFrame:
    """Route valid messages to ``output/clean`` and invalid ones, with the reason, to ``output/quarantine``.

    A message is valid if every traffic job can use it. Returns the quarantine table.
    """
    job = StreamJob(spark, source, output, options)
    validated = validate_messages(job.input(), "client_ms", "app", "server_time")
    clean_table = job.table("clean", MESSAGES)
    quarantine_table = job.table(
        "quarantine", get_quarantined_messages(validated).schema.toDDL()
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        clean_table.append(batch.filter("reason IS NULL"), batch_id)
        quarantine_table.append(get_quarantined_messages(batch), batch_id)

    job.each_batch(
        "screened", validated.select(*MESSAGE_COLUMNS, "reason"), route_batch
    )
    job.run()
    return quarantine_table.read()


def aggregate_payload_spans(messages: DataFrame, span_seconds: float) -> DataFrame:
    """Return the first message per payload and window, with its ``digest`` and latest arrival (``last_at``)."""
    # Payloads are long and share a prefix, which makes them slow keys. Group by a SHA-256 digest instead.
    hashed = messages.filter("payload IS NOT NULL").withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    spans = hashed.groupBy(
        "digest", F.window("arrived_at", format_interval(span_seconds))
    )
    first_message = F.min(F.struct(*ARRIVAL_ORDER_COLUMNS, "payload"))
    return spans.agg(
        first_message.alias("first"), F.max("arrived_at").alias("last_at")
    ).select("digest", "first.*", "last_at")


def deduplicate_spans(
    spans: DataFrame, seen_digests: DataFrame, horizon_seconds: float
) -> DataFrame:
    """Drop rows of :func:`aggregate_payload_spans` whose payload already arrived within the horizon.

    Earlier arrivals come from other spans or from ``last_at`` in ``seen_digests``. Only digests and
    timestamps are sorted; the few resends are then removed with an anti join.
    """
    arrivals = spans.select("digest", "last_at", "arrived_at").unionByName(
        seen_digests, allowMissingColumns=True
    )
    previous_arrival = F.lag("last_at").over(
        Window.partitionBy("digest").orderBy("last_at")
    )
    resends = arrivals.withColumn("before", previous_arrival).filter(
        ~gap_exceeds("before", "arrived_at", horizon_seconds)
    )
    return spans.join(
        materialize(resends.select("digest", "arrived_at")),
        ["digest", "arrived_at"],
        "left_anti",
    )


def run_drop_resends(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    horizon_seconds: float = 600,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append messages to ``output/messages``, dropping null payloads, redeliveries and resends.

    A message is emitted within 20 seconds of the watermark passing it. After that, only its payload
    digest and last arrival time are retained as state, in ``output/seen``, for one to two horizons.
    """
    job = StreamJob(spark, source, output, options)
    table = job.table("messages", MESSAGES)
    state = FolderTable(
        spark,
        job.path("seen"),
        _DEDUP_STATE_SCHEMA,
        ["digest", "period"],
        partition_by="period",
    )
    span_seconds = min(_SPAN_SECONDS, horizon_seconds)
    horizon_ms = round(horizon_seconds * 1000)
    state_ttl_ms = 2 * horizon_ms + round(span_seconds * 1000)

    def process_batch(spans: DataFrame, batch_id: int) -> DataFrame:
        table.append(
            deduplicate_spans(
                spans, state.read(keys=spans.select("digest")), horizon_seconds
            ),
            batch_id,
        )
        last_expired_period = (job.watermark_ms(batch_id) - state_ttl_ms) // horizon_ms
        unexpired_spans = spans.filter(F.col("period") > last_expired_period)
        return unexpired_spans.groupBy("digest", "period").agg(
            F.max("last_at").alias("last_at")
        )

    spans = aggregate_payload_spans(
        job.by_arrival(job.input(), span_seconds), span_seconds
    )
    # Store the period with the batch so that scans can skip expired row groups.
    spans = spans.withColumn("period", F.floor(F.unix_millis("last_at") / horizon_ms))
    job.each_batch_with_state("spans", spans, state, process_batch)
    job.expire(state, lambda period: int(period) * horizon_ms + state_ttl_ms)
    job.run()
    return table.read()


def tracker_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that are invalid for at least one traffic job, with the reason and raw payload."""
    return drain_table(run_quarantine, spark, data_dir, "tracker_messages")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic, dropping redelivered rows and payloads resent within ten minutes."""
    return drain_table(run_drop_resends, spark, data_dir, "tracker_messages")
