"""Replay recorded tables through streaming jobs."""

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.files import SharedPath
from clickwake.scratch import new_scratch_path
from clickwake.sources.feeds import TableFeed
from clickwake.streaming.options import CATCH_UP, DRAIN, RunOptions


def drain_table(
    run_job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    table: str,
    **job_kwargs: Any,
) -> DataFrame:
    """Stream an entire table through a new job in drain mode, so that no row is late."""
    output_path = new_scratch_path(spark, run_job.__name__.removeprefix("run_"))
    return run_job(
        spark, TableFeed.of(data_dir, table), output_path, options=DRAIN, **job_kwargs
    )


def replay_in_order(
    df: DataFrame, input_dir: str, deliveries: int, time_col: str = "arrived_at"
) -> Iterator[RunOptions]:
    """Publish recorded rows to a new directory, oldest first, split into ``deliveries`` roughly equal partitions.

    After publishing each partition, yields the run options a job reading the directory should use to ingest it.
    """
    spark = df.sparkSession
    time_micros = F.unix_micros(time_col)
    quantiles = [(i + 1) / deliveries for i in range(deliveries)]
    upper_bounds = df.agg(F.percentile_approx(time_micros, quantiles)).first()[0] or []
    delivery_index = sum(
        ((time_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )

    input_path = SharedPath(spark, input_dir)
    staging_path = input_path / "_waiting"
    df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        str(staging_path)
    )
    partitions = [
        partition
        for i in range(deliveries)
        if (staging_path / (partition := f"delivery={i}")).exists()
    ]
    for partition in partitions:
        (staging_path / partition).rename(input_path / partition)
        if partition != partitions[-1]:
            yield CATCH_UP
    yield DRAIN
