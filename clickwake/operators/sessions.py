"""Sessionization of each key's activity by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwake.scratch import materialize


def sessionize(
    df: DataFrame, key: str, time_col: str, max_gap: int, details: Sequence[str]
) -> DataFrame:
    """Split each key's rows into sessions wherever the gap in the integer ``time_col`` exceeds ``max_gap``.

    Returns the key, ``session`` (the session start time) and the ``details`` columns, with the ``first``
    and ``last`` time and number of ``hits`` for groups of rows that share those values.

    Time is bucketed by ``max_gap``, so a bucket never contains two sessions. The window then sorts
    only one time range per key and bucket, however many rows the key has.
    """
    bucketed_df = df.withColumn("_bucket", F.floor(F.col(time_col) / max_gap))
    aggregated_df = materialize(
        bucketed_df.groupBy(key, "_bucket", *details).agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("hits"),
        )
    )
    bucket_ranges_df = aggregated_df.groupBy(key, "_bucket").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    bucket_window = Window.partitionBy(key).orderBy("_bucket")
    is_same_session = F.col("first") - F.lag("last").over(bucket_window) <= max_gap
    session_starts_df = bucket_ranges_df.withColumn(
        "_start", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    sessions_df = session_starts_df.select(
        key, "_bucket", F.max("_start").over(bucket_window).alias("session")
    )
    return aggregated_df.join(sessions_df, [key, "_bucket"]).drop("_bucket")
