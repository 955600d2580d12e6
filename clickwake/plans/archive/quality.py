"""Daily data quality report for the archive's fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.identities import UNKNOWN_PLATFORM
from clickwake.operators.hits import TYPED_FIELDS, parse_hits
from clickwake.schemas import TRACKER_FIELDS
from clickwake.sources.tables import load_archive

# Maps each typed column to the SQL predicate that indicates its source field failed to parse.
_FAILURE_CONDITIONS = {
    "server_time": "server_time IS NULL",
    "client_ms": "client_ms IS NULL",
    "app": "app IS NULL",
    "position": "position IS NULL",
    "platform_code": f"platform_code = {UNKNOWN_PLATFORM}",
}


def field_quality(archive_df: DataFrame) -> DataFrame:
    """Return the null, empty and invalid counts and the maximum value length per day and field.

    All fields are profiled in one aggregation, and only its small result is unpivoted to one row per field.
    """
    hits_df = parse_hits(archive_df, optional=list(_FAILURE_CONDITIONS))
    field_profiles = F.array(*(_profile_field(field) for field in TRACKER_FIELDS))
    return (
        hits_df.groupBy("days")
        .agg(field_profiles.alias("fields"))
        .select("days", F.inline("fields"))
    )


def _profile_field(field: str) -> Column:
    failure_condition = next(
        (
            condition
            for name, condition in _FAILURE_CONDITIONS.items()
            if TYPED_FIELDS[name].field == field
        ),
        None,
    )
    invalid_count_expr = (
        f"count_if({field} != '' AND {failure_condition})"
        if failure_condition
        else "0L"
    )
    return F.expr(f"""struct(
        '{field}' AS field,
        count(*) AS row_count,
        count(*) - count({field}) AS null_count,
        count_if({field} = '') AS empty_count,
        {invalid_count_expr} AS invalid_count,
        max(length({field})) AS max_length
    )""")


def tracker_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily null, empty and invalid counts and the maximum length for all 31 archive fields."""
    return field_quality(load_archive(spark, data_dir))
