"""Parse and validate a message stream once for both its events and its quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.operators.messages import get_quarantined_messages, validate_messages
from clickwake.schemas import ARRIVAL_ORDER_COLUMNS
from clickwake.streaming.job import StreamJob, share_via_shuffle


def validate_job_input(
    job: StreamJob,
    *required: str,
    optional: Sequence[str] = (),
    fields: Sequence[str] = (),
    concerns: str = "true"
) -> DataFrame:
    """Return all of a job's messages with the requested columns and a ``reason`` that is set for invalid ones.

    Invalid messages that match the SQL predicate ``concerns`` are written to the job's ``quarantine`` table.
    """
    validated_df = validate_messages(
        job.input(), *required, optional=optional, fields=fields
    )
    should_quarantine = F.isnotnull("reason") & F.expr(concerns)
    quarantine_cols = [
        should_quarantine.alias("is_reported"),
        F.when(should_quarantine, F.col("payload")).alias("payload"),
    ]
    shared_df = share_via_shuffle(
        validated_df.select(
            *ARRIVAL_ORDER_COLUMNS,
            *required,
            *optional,
            *fields,
            "reason",
            *quarantine_cols
        )
    )
    job.append("quarantine", get_quarantined_messages(shared_df.filter("is_reported")))
    return shared_df.drop("is_reported", "payload")
