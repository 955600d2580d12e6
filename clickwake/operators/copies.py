"""Expand duplicate rows that were collapsed into one row with a count for joins and windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_BLOCK = 10_000


def expand_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Repeat each row ``count_col`` times. Only rows with large counts are shuffled, to spread them across tasks."""
    is_large = F.col(count_col) > _COPIES_PER_BLOCK
    block_size = F.least(F.col(count_col) - F.col("_done"), F.lit(_COPIES_PER_BLOCK))
    block_offset = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_BLOCK))
    )
    # Blocks are tiny until exploded, so set the partition count explicitly or AQE would coalesce them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        df.filter(is_large)
        .withColumn("_done", block_offset)
        .repartition(num_partitions)
    )
    blocks = df.filter(~is_large).withColumn("_done", F.lit(0)).union(blocks)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size))).drop(
        count_col, "_done", "_copy"
    )
