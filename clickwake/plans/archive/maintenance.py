"""Loading and repairing the archive table.

Both jobs are idempotent: they insert only rows missing from the target, so an interrupted run can be retried.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.times import archive_partition_values
from clickwake.operators.hits import parse_hits
from clickwake.schemas import ARCHIVE_PARTITION_COLUMNS, TRACKER_FIELDS
from clickwake.scratch import materialize, new_scratch_path
from clickwake.sinks.archive_table import ArchiveTable
from clickwake.sources.tables import (
    load_archive,
    load_table,
    read_current_snapshot,
    get_table_path,
)
from clickwake.sources.text_archive import has_all_fields, parse_lines, read_lines

_REJECTED_LINES_SCHEMA = f"copies bigint, {schemas.ARCHIVE_LINES}"


def merge_lines(lines_df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Parse text lines and insert the hits into the archive at ``target``, skipping those already in their partition.

    Lines with the wrong number of fields go to the table at ``quarantine``, with their partition
    and occurrence count. Returns load statistics per partition.
    """
    spark = lines_df.sparkSession
    archive_table = ArchiveTable(spark, target)
    quarantine_table = ArchiveTable(spark, quarantine, _REJECTED_LINES_SCHEMA)
    valid_df = lines_df.filter(has_all_fields(F.col("line")))
    malformed_df = lines_df.filter(~has_all_fields(F.col("line")))
    counts_before_df = materialize(_count_by_partition(archive_table.read()))

    quarantine_table.add_missing(
        malformed_df.groupBy("line", *ARCHIVE_PARTITION_COLUMNS).agg(
            F.count("*").alias("copies")
        )
    )
    archive_table.add_missing(parse_lines(valid_df))

    counts_df = _combine_partition_counts(
        rows_before=counts_before_df,
        offered=_count_by_partition(valid_df),
        rejected=_count_by_partition(malformed_df),
        rows_after=_count_by_partition(archive_table.read()),
    )
    return counts_df.selectExpr(
        *ARCHIVE_PARTITION_COLUMNS,
        "rows_before",
        "rows_after - rows_before AS inserted",
        "offered - (rows_after - rows_before) AS skipped",
        "rejected",
        "rows_after",
    )


def run_archive_merge(
    spark: SparkSession, delivery: str, target: str, *, quarantine: str
) -> DataFrame:
    """Load the partitioned text files under ``delivery`` into the archive table at ``target``."""
    return merge_lines(read_lines(spark, delivery), target, quarantine)


def run_archive_refile(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Write a deduplicated copy of the archive, with each hit in the partition for its server time.

    Hits without a server time keep their current partition. Returns repair statistics per partition.
    """
    if archive.rstrip("/") == target.rstrip("/"):
        raise ValueError("the repaired archive needs a folder of its own")
    hits_df = parse_hits(
        read_current_snapshot(spark, archive, schemas.ARCHIVE), optional=["server_time"]
    )
    hits_df = hits_df.withColumn("home", _expected_partition())
    target_table = ArchiveTable(spark, target)
    target_table.add_missing(hits_df.select(*TRACKER_FIELDS, "home.*"))

    partition_mapping_df = materialize(
        hits_df.groupBy(*ARCHIVE_PARTITION_COLUMNS, "home").count()
    )
    moved_df = partition_mapping_df.filter(
        F.col("home") != F.struct(*ARCHIVE_PARTITION_COLUMNS)
    )
    counts_df = _combine_partition_counts(
        rows_before=partition_mapping_df,
        moved_out=moved_df,
        moved_in=moved_df.select("home.*", "count"),
        rows_after=_count_by_partition(target_table.read()),
    )
    dropped_expr = "rows_before - moved_out + moved_in - rows_after AS dropped"
    return counts_df.selectExpr(
        *ARCHIVE_PARTITION_COLUMNS,
        "rows_before",
        "moved_out",
        "moved_in",
        dropped_expr,
        "rows_after",
    )


def _expected_partition() -> Column:
    partition_values = archive_partition_values("server_time")
    return F.struct(
        *(
            F.coalesce(partition_values[name], name).alias(name)
            for name in ARCHIVE_PARTITION_COLUMNS
        )
    )


def _count_by_partition(df: DataFrame) -> DataFrame:
    return df.groupBy(*ARCHIVE_PARTITION_COLUMNS).count()


def _combine_partition_counts(**count_dfs: DataFrame) -> DataFrame:
    """Return one row per partition in any input, summing each input's ``count`` into a column named after it."""
    tagged_dfs = (
        df.select(*ARCHIVE_PARTITION_COLUMNS, "count", F.lit(name).alias("name"))
        for name, df in count_dfs.items()
    )
    grouped = reduce(DataFrame.union, tagged_dfs).groupBy(*ARCHIVE_PARTITION_COLUMNS)
    return grouped.agg(
        *(F.expr(f"sum(if(name = '{name}', count, 0)) AS {name}") for name in count_dfs)
    )


def archive_merge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines into a copy of the archive and report the inserted, skipped and rejected counts per partition."""
    target = new_scratch_path(spark, "archive")
    quarantine = new_scratch_path(spark, "rejected_lines")
    ArchiveTable(spark, target).copy_from(load_archive(spark, data_dir))
    return merge_lines(load_table(spark, data_dir, "archive_lines"), target, quarantine)


def archive_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the archive and report the hits moved and duplicates dropped per partition."""
    return run_archive_refile(
        spark,
        get_table_path(data_dir, "tracker_archive"),
        new_scratch_path(spark, "archive"),
    )
