"""Per-member throttling for streaming jobs."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.times import DAY
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.throttle import (
    MEMBER_DAY_KEYS,
    SLOT_SECONDS,
    select_slot_candidates,
    throttle,
)
from clickwake.schemas import ARRIVAL_ORDER_COLUMNS
from clickwake.sinks.folder_table import FolderTable
from clickwake.streaming.job import StreamJob
from clickwake.streaming.screening import validate_job_input

_STATE_SCHEMA = "dt string, userid string, last_ms bigint"


def build_sighting_stream(job: StreamJob, quarantine: bool = False) -> DataFrame:
    """Return a job's member sightings, with an arrival-time watermark that any message can advance.

    With ``quarantine``, unparseable messages and member events without a client timestamp are quarantined.
    """
    if not quarantine:
        return parse_tracker_events(
            job.by_arrival(job.input(), SLOT_SECONDS),
            "member",
            "client_ms",
            fields=["coordinate"],
        )
    quarantine_filter = "NOT is_event OR member IS NOT NULL"
    validated_df = validate_job_input(
        job,
        "client_ms",
        optional=["member"],
        fields=["coordinate"],
        concerns=quarantine_filter,
    )
    sightings_df = job.by_arrival(validated_df, SLOT_SECONDS).filter(
        "reason IS NULL AND member IS NOT NULL"
    )
    return sightings_df.withColumnRenamed("member", "userid")


def add_accepted_sightings_output(
    job: StreamJob,
    sightings_df: DataFrame,
    gap_seconds: float,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Add an output that calls ``handler(accepted_df, batch_id)`` for every batch of :func:`build_sighting_stream`.

    ``accepted_df`` has ``dt``, ``userid``, ``slot_end``, ``client_ms``, the arrival order
    columns and ``coordinate``. Each slot is buffered in Spark's state store until it closes, so results
    do not depend on batch boundaries.

    The last accepted timestamps are stored in the job's ``throttle_state`` table, where a batch upserts
    only the rows of its own members. A day's state expires when the watermark reaches the end of that day: at most
    24 hours on the job's clock after any write to it, whether or not a member has been seen since.
    """
    candidates_df = select_slot_candidates(
        sightings_df, "arrived_at", [*ARRIVAL_ORDER_COLUMNS, "coordinate"]
    )
    state_table = FolderTable(
        job.spark,
        job.path("throttle_state"),
        _STATE_SCHEMA,
        MEMBER_DAY_KEYS,
        partition_by="dt",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        accepted_df = throttle(
            batch_df,
            gap_seconds,
            earlier=state_table.read(keys=batch_df.select(*MEMBER_DAY_KEYS)),
        )
        accepted_df = accepted_df.select(
            *MEMBER_DAY_KEYS, "slot_end", "client_ms", "sighting.*"
        )
        handler(accepted_df, batch_id)
        return accepted_df.groupBy(*MEMBER_DAY_KEYS).agg(
            F.max("client_ms").alias("last_ms")
        )

    job.each_batch_with_state("throttle", candidates_df, state_table, process_batch)
    job.expire(
        state_table,
        lambda day: int(
            datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp() + DAY
        )
        * 1000,
    )
