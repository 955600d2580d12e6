"""As-of join: match each row to the nearest preceding or following row of another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.operators.running import (
    with_ordered_chunks,
    last,
    with_preceding_aggregates,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time.

    With ``forward``, match the earliest row at or after it instead. The right side's value columns are
    null if there is no match within ``tolerance``. ``time_col`` must be an integer column on both
    sides, and ``right`` must be unique on the keys and time.

    The two sides are unioned and sorted, and the last right row is forward-filled. This avoids
    generating candidate pairs and spreads a hot key across tasks.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_structs = right.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_offer")
    )
    combined = left.unionByName(right_structs, allowMissingColumns=True)

    is_left = F.col("_offer").isNull()
    chunked = with_ordered_chunks(
        combined, keys, [F.desc(time_col) if forward else F.asc(time_col), is_left]
    )
    filled = with_preceding_aggregates(chunked, keys, _match=last("_offer")).filter(
        is_left
    )

    match = F.col("_match")
    if tolerance is not None:
        match = F.when(F.abs(F.col(time_col) - match[time_col]) <= tolerance, match)
    return filled.select(
        *left.columns, *(match[name].alias(name) for name in value_cols)
    )
