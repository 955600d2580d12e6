"""Intermediate tables in the cluster's shared directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor
loss and give the planner accurate size statistics, so later joins only broadcast them if they are small.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickwake.files import SharedPath
from clickwake.session import is_local

_SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "CLICKWAKE_LOCAL_SCRATCH"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_current_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured on a cluster. In local mode it defaults to ``$CLICKWAKE_LOCAL_SCRATCH``,
    falling back to a subdirectory of the warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(_SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return (
        os.environ.get(LOCAL_SCRATCH_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table. Inside :func:`temporary_tables`, it is deleted on exit."""
    return _make_table_path(spark, _current_temp_dir.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once, write the result to Parquet and return a DataFrame that reads it back."""
    return _store(rows, _current_temp_dir.get())


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized inside the block on exit.

    Yields a function for materializing results that must outlive the block.
    """
    outer_dir = _current_temp_dir.get()
    temp_dir = new_scratch_path(spark, "temporary")
    token = _current_temp_dir.set(temp_dir)
    try:
        yield lambda rows: _store(rows, outer_dir)
    finally:
        _current_temp_dir.reset(token)
        SharedPath(spark, temp_dir).remove()


def transfer_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a DataFrame from another session and read it back in ``spark``."""
    return _store(rows, _current_temp_dir.get(), spark)


def _store(
    rows: DataFrame, folder: str | None, reader: SparkSession | None = None
) -> DataFrame:
    spark = reader or rows.sparkSession
    path = _make_table_path(spark, folder)
    rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _make_table_path(spark: SparkSession, folder: str | None) -> str:
    return f"{folder or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
