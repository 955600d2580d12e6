"""Ingesting the tracker topic into the text archive, and reading that archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.files import SharedPath
from clickwake.functions.times import archive_partition_values
from clickwake.operators.messages import get_quarantined_messages, validate_messages
from clickwake.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    ARCHIVE_PARTITION_COLUMNS,
    TRACKER_FIELDS,
)
from clickwake.scratch import new_scratch_path
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import load_table
from clickwake.sources.text_archive import (
    format_line,
    parse_lines,
    write_lines_idempotently,
    read_lines,
    write_lines,
)
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table


def to_archive_lines(messages_df: DataFrame) -> DataFrame:
    """Format each event as an archive ``line``, partitioned by server time or, if that is missing, arrival time.

    Invalid messages have a ``reason`` and their raw ``payload`` instead.
    """
    validated_df = validate_messages(
        messages_df, optional=["server_time"], fields=TRACKER_FIELDS
    )
    is_event = F.col("is_event")
    content_columns = {
        "line": F.when(is_event, format_line()),
        "payload": F.when(~is_event, F.col("payload")),
    }
    lines_df = validated_df.withColumns(
        content_columns
        | archive_partition_values(F.coalesce("server_time", "arrived_at"))
    )
    return lines_df.select(
        *ARRIVAL_ORDER_COLUMNS, "reason", *content_columns, *ARCHIVE_PARTITION_COLUMNS
    )


def run_archive_landing(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    archive_root: str | None = None,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append the stream's events to the text archive, by default in ``output/archive``.

    Invalid messages go to ``output/quarantine``. Each micro-batch is committed exactly once, so a restart neither
    loses nor duplicates lines, and the archive root may also contain historical data and other jobs' output.
    """
    job = StreamJob(spark, source, output, options)
    root = archive_root or job.path("archive")
    SharedPath(spark, root).make_folder()
    lines_df = to_archive_lines(job.input())
    quarantine_table = job.table(
        "quarantine", get_quarantined_messages(lines_df).schema.toDDL()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(get_quarantined_messages(batch_df), batch_id)
        write_lines_idempotently(
            batch_df.filter("reason IS NULL"), root, f"{job.identity}-{batch_id}"
        )

    job.each_batch("archive", lines_df, write_batch)
    job.run()
    return read_lines(spark, root)


def run_archive_scan(
    spark: SparkSession, root: str, *, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Read the hits in a range of text archive partitions, such as 20240503/07 to 20240504."""
    return parse_lines(read_lines(spark, root, first, last))


def compute_partition_sizes(lines_df: DataFrame) -> DataFrame:
    """Return each partition's line count and uncompressed size in bytes, including newlines."""
    grouped = lines_df.groupBy(*ARCHIVE_PARTITION_COLUMNS)
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("byte_count"),
    )


def job_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the text archive, then read it back and report the size of each partition."""
    return compute_partition_sizes(
        drain_table(run_archive_landing, spark, data_dir, "tracker_messages")
    )


def job_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered archive lines as partitioned text files and read them back with the declared schema."""
    root = new_scratch_path(spark, "text_archive")
    write_lines(load_table(spark, data_dir, "archive_lines"), root)
    return run_archive_scan(spark, root)
