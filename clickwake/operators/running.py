"""Skew-tolerant window functions for groups that are too large for one task.

``OVER (PARTITION BY key)`` sends all rows of a key to one task. These operators split a key's rows
into chunks instead. Each chunk is reduced to one partial aggregate row, the window runs over those
few rows, and the result is joined back to the chunks. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickwake.scratch import materialize

CHUNK_COLUMN = "_chunk"

_POSITION_COLUMN = "_position"
_CHUNK_BITS = 16


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed by merging partial results.

    Attributes:
        value: The column or expression to aggregate.
        function: Aggregates values, or per-chunk partial aggregates, over a window.
        summary: The partial aggregate of one chunk.
        combine: Merges the result for later rows with the result for earlier rows.
    """

    value: Column | str
    function: Callable[[Column | str], Column]
    summary: Column
    combine: Callable[[Column, Column], Column]


def least(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.min(value), F.least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.max(value), F.greatest)


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda later, earlier: F.zeroifnull(later) + F.zeroifnull(earlier),
    )


def row_count() -> MergeableAggregate:
    return total(F.lit(1))


def last(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the last non-null value. Requires ordered chunks."""
    partial_agg = F.max_by(value, F.when(F.isnotnull(value), F.col(_POSITION_COLUMN)))
    return MergeableAggregate(
        value, lambda column: F.last(column, ignorenulls=True), partial_agg, F.coalesce
    )


def with_ordered_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, and add :data:`CHUNK_COLUMN` for chunks of at most 65,536 consecutive rows.

    Chunk boundaries adapt to the data, so a hot key or a traffic spike simply spans more chunks. Range
    partitioning relies on sampling, so the result is materialized to give every consumer the same
    boundaries. Rows with equal sort keys go to one task, so pre-aggregate duplicates into counts.
    """
    numbered_df = df.sort(*keys, *order_by).withColumn(
        _POSITION_COLUMN, F.monotonically_increasing_id()
    )
    return materialize(
        numbered_df.withColumn(
            CHUNK_COLUMN, F.shiftright(_POSITION_COLUMN, _CHUNK_BITS)
        )
    )


def with_salted_chunks(df: DataFrame, *salt_cols: str) -> DataFrame:
    """Add :data:`CHUNK_COLUMN` as a salt that distributes each key's rows by the hash of ``salt_cols``."""
    num_chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(CHUNK_COLUMN, F.pmod(F.xxhash64(*salt_cols), num_chunks))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Inner join on ``keys``, salting by ``salt_col`` to spread hot keys. ``lookup_df`` must have few rows per key.

    A lookup row is replicated only to the chunks that contain its key. Pass ``key_rows`` to derive those
    chunks from a cheaper source than ``df`` with the same keys and ``salt_col`` values.
    """
    salted_keys_df = (
        with_salted_chunks(df if key_rows is None else key_rows, salt_col)
        .select(*keys, CHUNK_COLUMN)
        .distinct()
    )
    # Force sort-merge joins: both sides grow with the input, and repetitive data compresses so well that Spark would broadcast it.
    replicated_df = salted_keys_df.join(lookup_df.hint("merge"), list(keys)).hint(
        "merge"
    )
    return (
        with_salted_chunks(df, salt_col)
        .join(replicated_df, [*keys, CHUNK_COLUMN])
        .drop(CHUNK_COLUMN)
    )


def with_preceding_aggregates(
    chunked_df: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over all preceding rows of the same key to the output of :func:`with_ordered_chunks`.

    On a key's first row, sums and counts are 0 and all other aggregates are null.
    """
    preceding_chunks_window = _before(Window.partitionBy(*keys).orderBy(CHUNK_COLUMN))
    chunk_prefix_df = _aggregate_across_chunks(
        chunked_df, keys, aggregates, preceding_chunks_window
    )
    chunk_prefix_df = chunk_prefix_df.select(
        *keys, CHUNK_COLUMN, F.struct(*aggregates).alias("_carried")
    )

    preceding_rows_window = _before(
        Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(_POSITION_COLUMN)
    )
    local_aggs = {
        name: agg.function(agg.value).over(preceding_rows_window)
        for name, agg in aggregates.items()
    }
    merged_aggs = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        chunked_df.withColumns(local_aggs)
        .join(chunk_prefix_df, [*keys, CHUNK_COLUMN])
        .withColumns(merged_aggs)
        .drop("_carried")
    )


def with_group_aggregates(
    chunked_df: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over all rows of the same key. Accepts ordered or salted chunks."""
    group_aggs_df = _aggregate_across_chunks(
        chunked_df, keys, aggregates, Window.partitionBy(*keys)
    )
    # With small groups there are as many aggregate rows as input rows, so neither side is safe to broadcast.
    return chunked_df.join(group_aggs_df.hint("merge"), [*keys, CHUNK_COLUMN])


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id_col: str
) -> DataFrame:
    """Add each group's ``group_size`` and the exact ``median`` of ``value_col``, which must not be null."""
    chunked_df = with_ordered_chunks(df, keys, [value_col, row_id_col])
    medians_df = compute_group_medians(chunked_df, keys, value_col)
    medians_by_chunk_df = (
        chunked_df.select(*keys, CHUNK_COLUMN).distinct().join(medians_df, list(keys))
    )
    return chunked_df.join(medians_by_chunk_df, [*keys, CHUNK_COLUMN]).drop(
        CHUNK_COLUMN, _POSITION_COLUMN
    )


def compute_group_medians(
    chunked_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each key's ``group_size`` and exact ``median``, from chunks ordered by ``value_col``.

    ``weight`` names an optional frequency column. By default each row counts once.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    group_sizes_df = _aggregate_across_chunks(
        chunked_df, keys, {"group_size": total(row_weight)}, Window.partitionBy(*keys)
    )
    cumulative_df = with_preceding_aggregates(
        chunked_df, keys, _below=total(row_weight)
    ).join(group_sizes_df, [*keys, CHUNK_COLUMN])
    is_median_row = F.col("group_size").between(
        2 * F.col("_below"), 2 * (F.col("_below") + row_weight)
    )
    return (
        cumulative_df.filter(is_median_row)
        .groupBy(*keys, "group_size")
        .agg(F.avg(value_col).alias("median"))
    )


def _aggregate_across_chunks(
    chunked_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    window: WindowSpec,
) -> DataFrame:
    """Return one row per key and chunk, with each aggregate computed over the chunks in its window."""
    partial_aggs_df = chunked_df.groupBy(*keys, CHUNK_COLUMN).agg(
        *(agg.summary.alias(name) for name, agg in aggregates.items())
    )
    return partial_aggs_df.withColumns(
        {name: agg.function(name).over(window) for name, agg in aggregates.items()}
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
