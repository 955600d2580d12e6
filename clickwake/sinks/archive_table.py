"""The archive table: Parquet partitioned by day, with each file sorted by hour and ten-minute slot."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.files import SharedPath
from clickwake.operators.joined_texts import pack_string_columns, unpack_string_columns
from clickwake.schemas import ARCHIVE_PARTITION_COLUMNS
from clickwake.scratch import materialize_with_metric

_ROWS_PER_BUCKET = 100_000


class ArchiveTable:
    """An append-only table. Existing files are never rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: str = schemas.ARCHIVE):
        self._spark = spark
        self._path = path
        self._schema = schema
        SharedPath(spark, path).make_folder()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in the result."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def copy_from(self, rows: DataFrame) -> None:
        """Append all rows without deduplicating, for example when copying another archive."""
        # Duplicates need not be co-located here, so salt the hash with the input partition ID.
        salted_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
        bucketed_df = _repartition_into_buckets(
            rows, _count_rows_by_partition(rows), salted_hash
        ).select(*rows.columns)
        self._append(bucketed_df.sortWithinPartitions(*ARCHIVE_PARTITION_COLUMNS))

    def add_missing(self, rows: DataFrame) -> None:
        """Append distinct rows not already in the table, using null-safe equality, so loads are idempotent."""
        self._append(self.missing(rows))

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return distinct rows not already in the table, sorted by archive partition within each task.

        Only archive partitions present in ``rows`` are compared. One shuffle handles both deduplication
        and file layout: large partitions are split into buckets by row hash, so duplicates stay
        co-located. String columns stay packed until after the sort.
        """
        incoming_counts, days = materialize_with_metric(
            _count_rows_by_partition(rows), F.collect_set("days")
        )
        existing_df = self.read().filter(F.col("days").isin(days))
        combined_df = rows.withColumn("stored", F.lit(False)).unionByName(
            existing_df.withColumn("stored", F.lit(True))
        )
        sizes = incoming_counts.union(_count_rows_by_partition(existing_df)).join(
            incoming_counts, list(ARCHIVE_PARTITION_COLUMNS), "left_semi"
        )

        string_cols = [
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name not in ARCHIVE_PARTITION_COLUMNS
        ]
        packed_df = pack_string_columns(combined_df, string_cols)
        dedup_cols = packed_df.drop("stored").columns
        grouped = _repartition_into_buckets(
            packed_df, sizes, F.xxhash64(*dedup_cols)
        ).groupBy(*dedup_cols, "bucket")
        new_df = grouped.agg(F.bool_or("stored").alias("stored")).filter("NOT stored")
        return unpack_string_columns(
            new_df.sortWithinPartitions(*ARCHIVE_PARTITION_COLUMNS), string_cols
        ).select(*rows.columns)

    def _append(self, sorted_df: DataFrame) -> None:
        sorted_df.write.mode("append").partitionBy("days").parquet(self._path)


def _count_rows_by_partition(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ARCHIVE_PARTITION_COLUMNS).count()


def _repartition_into_buckets(
    rows: DataFrame, sizes: DataFrame, spread: Column
) -> DataFrame:
    """Repartition rows into roughly one task per bucket, keeping only archive partitions listed in ``sizes``.

    Hits are about 20 times larger in memory than in Parquet, so tasks are sized by row count rather
    than file size. Each day's archive partitions get consecutive offset ranges, the ``spread`` hash
    assigns each row an offset within its partition's range, and each fixed-size block of offsets forms
    a ``bucket``. Small partitions share a bucket, while large ones span several.
    """
    partition_key = F.struct(*ARCHIVE_PARTITION_COLUMNS)
    start_offset = F.sum("size").over(
        Window.partitionBy("days").orderBy("hours", "ten_min")
    ) - F.col("size")
    ranges_df = sizes.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        F.sum("count").alias("size")
    )
    ranges_df = ranges_df.select(
        partition_key.alias("folder"), start_offset.alias("start"), "size"
    )
    ranges_df, total_rows = materialize_with_metric(ranges_df, F.sum("size"))
    num_tasks = max(
        (total_rows or 0) // _ROWS_PER_BUCKET + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    bucket = F.floor((F.col("start") + F.pmod("spread", "size")) / _ROWS_PER_BUCKET)
    joined_df = rows.withColumns({"folder": partition_key, "spread": spread}).join(
        ranges_df, "folder"
    )
    return joined_df.select(*rows.columns, bucket.alias("bucket")).repartition(
        num_tasks, "days", "bucket"
    )
