"""An append-only Parquet table with exactly-once writes for streaming micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickwake.files import SharedPath
from clickwake.sinks.deliveries import write_idempotently, get_commit_marker_path


class BatchTable:
    """A plain directory of Parquet files. A failed batch leaves no partial output."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._own_receipt: SharedPath | None = None
        self._root.make_folder()

    def has(self, batch_id: int) -> bool:
        return get_commit_marker_path(self._root, str(batch_id)).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, projected to the table's columns, unless an earlier attempt already committed it."""
        if commit_marker := write_idempotently(
            self._root, str(batch_id), df.select(*self._schema.names).write.parquet
        ):
            # Only the latest batch can be replayed, so a long-running job keeps just one commit marker.
            if self._own_receipt:
                self._own_receipt.remove()
            self._own_receipt = commit_marker

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(str(self._root))
