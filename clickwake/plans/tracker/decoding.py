"""Typed views of the raw tracker topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.identities import PLATFORMS
from clickwake.functions.scalars import parse_integer
from clickwake.functions.times import parse_server_time
from clickwake.operators.messages import decode_messages, parse_tracker_events
from clickwake.schemas import DECODED_MESSAGES, MESSAGE_ID_COLUMNS, TRACKER_FIELDS
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import load_messages
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

VIEW_FIELDS = "appid platformid search coordinate devicetype platform userid ip servertime fronttime guid".split()

_CLIENT_FIELDS = ("ip", "nettype", "devicetype", "coordinate", "platform")


def decoded_events(messages: DataFrame) -> DataFrame:
    """Decode all fields of every event as strings, except ``fronttime``, an integer (0 if unparseable)."""
    events = parse_tracker_events(messages, fields=TRACKER_FIELDS).select(
        *MESSAGE_ID_COLUMNS, *TRACKER_FIELDS
    )
    return events.withColumn("fronttime", parse_integer(F.col("fronttime"), default=0))


def valid_events(messages: DataFrame, fields: Sequence[str] = VIEW_FIELDS) -> DataFrame:
    """Return ``fields``, ``arrived_at`` and typed ``appid`` and ``fronttime`` for events with an app and client time."""
    events = parse_tracker_events(messages, "app", "client_ms", fields=fields)
    typed_events = events.withColumns(
        {"appid": F.col("app"), "fronttime": F.timestamp_millis("client_ms")}
    )
    return typed_events.select(
        *dict.fromkeys([*fields, "appid", "fronttime"]), "arrived_at"
    )


def platform_events(messages: DataFrame, platform: int) -> DataFrame:
    """Return the network and device fields of one platform's events, ignoring zero-padding in its code."""
    events = parse_tracker_events(messages, fields=[*_CLIENT_FIELDS, "servertime"])
    matching_events = events.filter(parse_integer(F.col("platform")) == platform)
    return matching_events.select(
        *_CLIENT_FIELDS, parse_server_time(F.col("servertime")).alias("servertime")
    )


def run_decode_topic(
    spark: SparkSession, source: Feed, output: str, *, options: RunOptions = CATCH_UP
) -> DataFrame:
    """Append every message with its decoded fields to ``output/decoded``, as a source for other jobs.

    JSON parsing dominates the cost of a tracker job. Jobs that read this table with
    ``schemas.DECODED_MESSAGES`` skip parsing and benefit from column pruning.
    """
    job = StreamJob(spark, source, output, options)
    job.copy("decoded", decode_messages(job.input(), TRACKER_FIELDS))
    job.run()
    return spark.read.schema(DECODED_MESSAGES).parquet(job.path("decoded"))


def run_platform_events(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    platform: int = PLATFORMS["ios"],
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append the events of one platform to ``output/platform_events``."""
    job = StreamJob(spark, source, output, options)
    events = platform_events(job.input(), platform)
    job.copy("platform_events", events)
    job.run()
    return spark.read.schema(events.schema).parquet(job.path("platform_events"))


def decode_tracker_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's events into all 31 tracker fields."""
    return decoded_events(load_messages(spark, data_dir))


def valid_tracker_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed view of the events with a valid app and client time."""
    return valid_events(load_messages(spark, data_dir)).drop("arrived_at")


def stream_platform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream iOS events with their network, device and server time fields."""
    return drain_table(run_platform_events, spark, data_dir, "tracker_messages")
