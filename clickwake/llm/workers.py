"""Helpers for running vectorized Arrow code on executors in small batches to limit memory use."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.files import SharedPath
from clickwake.llm.expressions import sanitize_text
from clickwake.llm.texts import slice_by_size
from clickwake.scratch import new_scratch_path

# Intermediate arrays are tens of times larger than the input text. Even an empty text adds overhead.
_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
# Several off-heap copies of a batch exist during its transfer to Python. Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about 1 MB without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, _SLICE_BYTES
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. No other column leaves the JVM."""
    _prepare_session(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_text_batch(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(sanitize_text(text))


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow record batches."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship the package once per SparkContext."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, so they do not need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        directories = [("clickwake", files("clickwake"))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = f"{new_scratch_path(spark, 'package')}.zip"
    SharedPath(spark, path).publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
