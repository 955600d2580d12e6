"""Time window operators. Windows are epoch-aligned, with an inclusive start and an exclusive end."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.functions.times import gap_exceeds

_STEPS_PER_BLOCK = 4_096


def format_interval(seconds: float) -> str:
    """Format seconds as an interval string for windows, watermarks and triggers."""
    return f"{seconds * 1000:.0f} milliseconds"


def aggregate_windows(
    rows: DataFrame,
    time: str,
    seconds: float,
    keys: Sequence[str],
    *,
    slide_seconds: float | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by key and window, returning the keys, ``window_end`` and aggregates.

    With map-side partial aggregation, a hot key reaches the shuffle as one row per task and window.
    """
    window = F.window(
        time, format_interval(seconds), format_interval(slide_seconds or seconds)
    )
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    aggregated_df = rows.groupBy(*keys, window).agg(*agg_exprs)
    return aggregated_df.select(
        *keys, F.col("window.end").alias("window_end"), *aggregates
    )


def with_window_pairs(rows: DataFrame, time: str, seconds: float) -> DataFrame:
    """Prepare a batch or streaming DataFrame for aggregating each window together with the previous one.

    Every row is emitted twice. Each ``window`` group contains the rows of the window that ends at
    ``window.end``, flagged ``is_current``, and those of the previous window. This avoids a self-join.
    """
    windowed_df = rows.withColumn(
        "window", F.window(time, format_interval(2 * seconds), format_interval(seconds))
    )
    return windowed_df.withColumn(
        "is_current", ~gap_exceeds(time, "window.end", seconds)
    )


def with_trailing_sums(
    series_df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    window_size: int,
    **values: Column,
) -> DataFrame:
    """Add rolling sums of ``values`` over the last ``window_size`` steps, including the current one.

    ``series_df`` must have at most one row per key and integer ``step_col``; missing steps add nothing.
    Each key's history is split into blocks that are summed independently, each with a copy of the rows
    just before it, so a window partition never exceeds one block plus that overlap.
    """
    block_size = max(_STEPS_PER_BLOCK, window_size)
    current_block = F.floor(F.col(step_col) / block_size)
    last_block = F.floor((F.col(step_col) + window_size - 1) / block_size)
    replicated_df = series_df.withColumn(
        "_block", F.explode(F.sequence(current_block, last_block))
    )
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(step_col)
        .rangeBetween(1 - window_size, 0)
    )
    summed_df = replicated_df.withColumns(
        {name: F.sum(value).over(trailing_window) for name, value in values.items()}
    )
    return summed_df.filter(F.col("_block") == current_block).drop("_block")
