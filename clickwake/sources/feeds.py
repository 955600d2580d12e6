"""Streaming sources. A job accepts any feed that provides the columns it reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clickwake import schemas
from clickwake.files import SharedPath
from clickwake.sources.tables import repartition_for_decoding, get_table_path

_KAFKA_RECORD_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp"


class Feed(Protocol):
    """A streaming source.

    Attributes:
        disorder_seconds: Allowed lateness: how far a row's ``arrived_at`` may lag behind rows from
            earlier batches. Arrival-time windows stay open this long.
        batch_limit: Maximum number of files or messages per micro-batch, or None for no limit.
    """

    disorder_seconds: float
    batch_limit: int | None

    def stream(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class TableFeed:
    """Streams a single Parquet file or a directory that receives new Parquet files.

    Collectors write some rows minutes after they arrive, so the default allowed lateness is high.
    """

    path: str
    schema: str = schemas.MESSAGES
    disorder_seconds: float = 600
    batch_limit: int | None = None

    @classmethod
    def of(cls, data_dir: str, table_name: str) -> "TableFeed":
        """Create a feed that replays a table from the data directory."""
        return cls(get_table_path(data_dir, table_name), schemas.TABLES[table_name])

    def stream(self, spark: SparkSession) -> DataFrame:
        # The file source only accepts directories and globs, so a single file is passed as a glob.
        parent_dir, sep, name = self.path.rpartition("/")
        path = (
            f"{parent_dir}{sep}{{{name}}}"
            if SharedPath(spark, self.path).is_file()
            else self.path
        )
        return repartition_for_decoding(
            _build_file_stream_reader(spark, self.batch_limit)
            .schema(self.schema)
            .parquet(path)
        )


@dataclass(frozen=True)
class TextFeed:
    """Streams a directory of text files, using each file's modification time as ``arrived_at``."""

    path: str
    disorder_seconds: float = 60
    batch_limit: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        lines = _build_file_stream_reader(spark, self.batch_limit).text(self.path)
        return lines.select(
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line"),
        )


@dataclass(frozen=True)
class TopicFeed:
    """Streams tracker messages from a Kafka topic. Requires Spark's Kafka connector on the classpath.

    A new job starts at the latest offsets. Offsets are then tracked in the job's checkpoint and
    never committed to the broker, so a restart neither skips nor duplicates messages.
    ``min_tasks`` splits high-volume topic partitions into offset ranges that are read in parallel.
    """

    brokers: str
    topic: str
    disorder_seconds: float = 10
    batch_limit: int | None = None
    min_tasks: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, spark: SparkSession) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
            "minPartitions": str(
                self.min_tasks or spark.sparkContext.defaultParallelism
            ),
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return {**options, **self.extra_options}

    def stream(self, spark: SparkSession) -> DataFrame:
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**self.options(spark)).load()
        )


@dataclass(frozen=True)
class TopicDumpFeed:
    """Streams a Parquet dump of Kafka connector records, for replays beyond the broker's retention period."""

    path: str
    disorder_seconds: float = 10
    batch_limit: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return parse_kafka_records(
            TableFeed(
                self.path, _KAFKA_RECORD_SCHEMA, batch_limit=self.batch_limit
            ).stream(spark)
        )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the tracker message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def _build_file_stream_reader(
    spark: SparkSession, batch_limit: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", batch_limit) if batch_limit else reader
