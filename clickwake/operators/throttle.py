"""Per-member event throttling.

Events are grouped by member and day into time slots (tumbling windows). An event is eligible if none
has been accepted yet, or if its client time is more than the throttle gap after that of the last
*accepted* event. Each slot accepts its last eligible event. Every decision depends on the previous
one, so the rule needs a sequential fold, but nearly all events can be pruned in parallel first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.functions.times import DAY, format_utc_date
from clickwake.operators.running import CHUNK_COLUMN, with_ordered_chunks
from clickwake.operators.windows import format_interval
from clickwake.scratch import materialize, materialize_with_metric

SLOT_SECONDS = 20
THROTTLE_SECONDS = 300

MEMBER_DAY_KEYS = ("dt", "userid")

_THROTTLE_KEYS = (*MEMBER_DAY_KEYS, "gap_seconds")
_STEPS_PER_UNION = 32


def select_slot_candidates(
    events_df: DataFrame,
    time_col: str,
    order_by: Sequence[str],
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """Keep the last event per member, ``time_col`` slot and client time, in a batch or streaming DataFrame.

    Returns ``dt``, ``userid``, ``slot_end``, ``client_ms`` and ``sighting``, a struct of the
    ``order_by`` columns.
    """
    if DAY % slot_seconds:
        raise ValueError(
            "slots must not straddle midnight, so their width has to divide a day"
        )
    grouped = events_df.groupBy(
        "userid", F.window(time_col, format_interval(slot_seconds)), "client_ms"
    )
    return grouped.agg(F.max(F.struct(*order_by)).alias("sighting")).select(
        format_utc_date("window.start").alias("dt"),
        "userid",
        F.col("window.end").alias("slot_end"),
        "client_ms",
        "sighting",
    )


def throttle(
    candidates_df: DataFrame,
    gap_seconds: float = THROTTLE_SECONDS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of :func:`select_slot_candidates` that the throttle accepts.

    ``earlier`` is the initial state: ``last_ms``, the last client time accepted in previous slots, per ``dt`` and ``userid``.
    """
    return throttle_for_gaps(candidates_df, [gap_seconds], earlier).drop("gap_seconds")


def throttle_for_gaps(
    candidates_df: DataFrame,
    gaps_seconds: Sequence[float],
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`throttle` for several values of ``gap_seconds`` in one pass. The result is materialized.

    Candidates are pruned first, which leaves about one per slot. Each member-day is then split into ordered
    chunks of bounded size. Each step folds the next chunk of every member-day and carries the last accepted
    slot and client time forward. Nearly every member-day is one chunk; a hot key simply takes more steps.
    """
    chunked_df = with_ordered_chunks(
        _drop_dominated_candidates(candidates_df),
        MEMBER_DAY_KEYS,
        ["slot_end", F.desc("sighting")],
    )
    chunk_window = Window.partitionBy(*MEMBER_DAY_KEYS).orderBy(CHUNK_COLUMN)
    steps_df = (
        chunked_df.select(*MEMBER_DAY_KEYS, CHUNK_COLUMN)
        .distinct()
        .withColumn("step", F.row_number().over(chunk_window))
    )
    # The slot end is negated so that a descending sort puts slots oldest first and each slot's events newest first.
    entry = F.struct(
        (-F.unix_micros("slot_end")).alias("countdown"),
        "sighting",
        "slot_end",
        "client_ms",
    )
    entries_df = chunked_df.groupBy(*MEMBER_DAY_KEYS, CHUNK_COLUMN).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    entries_df = entries_df.join(steps_df, [*MEMBER_DAY_KEYS, CHUNK_COLUMN]).withColumn(
        "gap_seconds", F.explode(F.lit(list(gaps_seconds)))
    )
    if earlier is None:
        entries_df = entries_df.withColumn("last_ms", F.lit(None).cast("bigint"))
    else:
        entries_df = entries_df.join(earlier, list(MEMBER_DAY_KEYS), "left")

    entries_df = entries_df.withColumn("last_slot", F.lit(None).cast("timestamp"))
    entries_df, last_step = materialize_with_metric(
        _apply_throttle_step(entries_df, step=1), F.max("step")
    )
    accepted_df = step_result_df = entries_df.filter("step = 1")
    for step in range(2, (last_step or 1) + 1):
        pending_df = entries_df.filter(F.col("step") == step).drop(
            "last_slot", "last_ms"
        )
        step_result_df = materialize(
            _apply_throttle_step(
                pending_df.join(
                    step_result_df.select(*_THROTTLE_KEYS, "last_slot", "last_ms"),
                    list(_THROTTLE_KEYS),
                ),
                step,
            )
        )
        accepted_df = accepted_df.unionByName(step_result_df)
        if step % _STEPS_PER_UNION == 0:
            accepted_df = materialize(accepted_df)
    return accepted_df.select(*_THROTTLE_KEYS, F.inline("entries")).select(
        *_THROTTLE_KEYS, "slot_end", "client_ms", "sighting"
    )


def _drop_dominated_candidates(candidates_df: DataFrame) -> DataFrame:
    """Drop events that are followed in the same slot by one with a slightly greater client time.

    Whenever such an event is eligible, so is the later one, which takes precedence. Client times are
    compared within buckets of 65,536 ms, so no window partition has more than that many candidates.
    """
    time_bucket = F.shiftright("client_ms", 16)
    client_time_window = Window.partitionBy(
        *MEMBER_DAY_KEYS, "slot_end", time_bucket
    ).orderBy(F.desc("client_ms"))
    latest_event = F.max("sighting").over(
        client_time_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates_df.withColumn("_latest", latest_event)
        .filter("sighting <=> _latest")
        .drop("_latest")
    )


def _apply_throttle_step(entries_df: DataFrame, step: int) -> DataFrame:
    """Filter the given step's ``entries`` arrays to the accepted events, and update ``last_slot`` and ``last_ms``."""

    def get_last_accepted(acc: Column, field: str, fallback_col: str) -> Column:
        return F.coalesce(F.try_element_at(acc, F.lit(-1))[field], fallback_col)

    def append_if_accepted(acc: Column, entry: Column) -> Column:
        last_ms = get_last_accepted(acc, "client_ms", "last_ms")
        is_eligible = last_ms.isNull() | (
            entry["client_ms"] - last_ms > F.col("gap_seconds") * 1000
        )
        is_new_slot = ~get_last_accepted(acc, "slot_end", "last_slot").eqNullSafe(
            entry["slot_end"]
        )
        return F.when(
            is_eligible & is_new_slot, F.concat(acc, F.array(entry))
        ).otherwise(acc)

    entries = F.col("entries")
    accepted_entries = F.when(
        F.col("step") == step,
        F.aggregate(entries, F.slice(entries, 1, 0), append_if_accepted),
    ).otherwise(entries)
    state_columns = {
        "last_slot": get_last_accepted(entries, "slot_end", "last_slot"),
        "last_ms": get_last_accepted(entries, "client_ms", "last_ms"),
    }
    return entries_df.withColumn("entries", accepted_entries).withColumns(state_columns)
