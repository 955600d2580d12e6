"""Data completeness checks across the clients, the topic and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.times import MINUTE, parse_server_time
from clickwake.operators.hits import parse_hits
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.running import (
    max_aggregate,
    with_ordered_chunks,
    with_preceding_aggregates,
)
from clickwake.operators.windows import aggregate_windows
from clickwake.scratch import materialize_with_metric
from clickwake.sources.tables import load_archive, load_messages, load_table

_HIT_KEY_COLUMNS = ("servertime", "fronttime", "guid")


def offset_audit(messages: DataFrame) -> DataFrame:
    """Return the offset range, redelivery count and offset gaps for each topic partition."""
    blocks = with_ordered_chunks(
        _build_offset_bitmaps(messages), ["partition_id"], ["first"]
    )
    blocks = with_preceding_aggregates(
        blocks, ["partition_id"], previous=max_aggregate("last")
    )
    gap_before = F.zeroifnull(F.col("first") - F.col("previous") - 1)
    gaps = F.array_remove(F.array_append("inner_gaps", gap_before), 0)
    return blocks.groupBy("partition_id").agg(
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum("deliveries").alias("deliveries"),
        F.sum(F.col("deliveries") - F.col("offsets")).alias("redelivered"),
        F.sum(F.size(gaps)).alias("gaps"),
        (F.max("last") - F.min("first") + 1 - F.sum("offsets")).alias("missing"),
        F.zeroifnull(F.max(F.array_max(gaps))).alias("longest_gap"),
    )


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Summarise each block of 64 offsets, shuffling one bitmap instead of 64 rows."""
    blocks = messages.groupBy("partition_id", F.expr("msg_offset & ~63L AS base")).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS present"),
        F.count("*").alias("deliveries"),
    )
    # The binary string runs from the block's highest delivered offset down to its base offset.
    return blocks.withColumn("bits", F.bin("present")).selectExpr(
        "partition_id",
        "deliveries",
        "bit_count(present) AS offsets",
        "base + (instr(reverse(bits), '1') - 1) AS first",
        "base + (length(bits) - 1) AS last",
        "transform(split(btrim(bits, '0'), '1+'), zeros -> bigint(length(zeros))) AS inner_gaps",
    )


def reconcile(
    messages: DataFrame, archive: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count hits per window in the topic, the archive or both, over their common server time range.

    Hits are matched and deduplicated on their raw server time, client time and device ID.
    """
    # Valid server times sort lexicographically, so the range filter can be pushed down to the archive scan.
    time_range = F.struct(
        F.min("servertime").alias("first"), F.max("servertime").alias("last")
    )
    topic_hits = parse_tracker_events(
        messages, "server_time", fields=_HIT_KEY_COLUMNS
    ).select(*_HIT_KEY_COLUMNS)
    topic_hits, topic_range = materialize_with_metric(topic_hits, time_range)
    archive_hits = parse_hits(archive, "server_time").select(*_HIT_KEY_COLUMNS)
    archive_range = archive_hits.agg(time_range).first()[0]

    topic_hits = topic_hits.filter(
        F.col("servertime").between(*archive_range)
    ).withColumn("topic", F.lit(True))
    archive_hits = archive_hits.filter(
        F.col("servertime").between(*topic_range)
    ).withColumn("topic", F.lit(False))
    hits = topic_hits.union(archive_hits).groupBy(*_HIT_KEY_COLUMNS)
    hits = hits.agg(
        F.bool_or("topic").alias("on_topic"),
        F.bool_or(~F.col("topic")).alias("archived"),
    )
    return aggregate_windows(
        hits.withColumn("server_time", parse_server_time(F.col("servertime"))),
        "server_time",
        window_seconds,
        [],
        in_both=F.count_if(F.col("on_topic") & F.col("archived")),
        topic_only=F.count_if(~F.col("archived")),
        archive_only=F.count_if(~F.col("on_topic")),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and redelivered offsets for each topic partition."""
    return offset_audit(load_table(spark, data_dir, "tracker_messages"))


def topic_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits found in the topic, the archive or both, per ten-minute window."""
    return reconcile(load_messages(spark, data_dir), load_archive(spark, data_dir))
