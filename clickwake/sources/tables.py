"""Batch table readers. The data directory stores each table in ``schemas.TABLES`` as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickwake import schemas
from clickwake.sinks.folder_table import FolderTable

DECODE_TASKS_CONFIG_KEY = "spark.clickwake.decodeTasks"


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory using its declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived tracker history."""
    return load_table(spark, data_dir, "tracker_archive")


def load_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the member profile and store location lookup tables."""
    return load_table(spark, data_dir, "member_profiles"), load_table(
        spark, data_dir, "store_locations"
    )


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages recorded from the tracker topic."""
    return repartition_for_decoding(load_table(spark, data_dir, "tracker_messages"))


def read_current_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current snapshot of a plain Parquet table or a :class:`FolderTable`."""
    table = FolderTable.find(spark, path)
    return table.read() if table else spark.read.schema(schema).parquet(path)


def repartition_for_decoding(df: DataFrame) -> DataFrame:
    """Repartition into ``spark.clickwake.decodeTasks`` partitions, or return ``df`` unchanged if it is unset.

    Each Parquet row group is read by a single task, so set this for inputs with fewer row groups than cores.
    """
    num_tasks = df.sparkSession.conf.get(DECODE_TASKS_CONFIG_KEY, None)
    return df.repartition(int(num_tasks)) if num_tasks else df
