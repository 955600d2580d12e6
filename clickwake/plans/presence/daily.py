"""The daily presence table: one row per member and active day, from the last sighting the throttle accepted."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.geo import (
    GEOFENCE_RADIUS_KM,
    is_within_geofence,
    parse_position,
)
from clickwake.functions.identities import age_band
from clickwake.functions.scalars import parse_integer
from clickwake.operators.hits import filter_by_server_date, parse_hits
from clickwake.operators.members import with_profile, with_store_distance
from clickwake.operators.ranking import latest_per_key
from clickwake.operators.throttle import (
    MEMBER_DAY_KEYS,
    THROTTLE_SECONDS,
    select_slot_candidates,
    throttle,
)
from clickwake.scratch import new_scratch_path
from clickwake.sinks.folder_table import DayRange, FolderTable
from clickwake.sinks.jdbc_table import JdbcTable
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import read_current_snapshot, get_table_path
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table
from clickwake.streaming.throttle import (
    add_accepted_sightings_output,
    build_sighting_stream,
)

_ONLINE_STATUS = 1
_COLUMNS = schemas.column_names(schemas.PRESENCE)


def get_presence_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the presence table at ``path``, partitioned by day."""
    return FolderTable(
        spark, path, schemas.PRESENCE, MEMBER_DAY_KEYS, partition_by="dt"
    )


def build_presence_rows(
    accepted: DataFrame,
    profiles: DataFrame,
    stores: DataFrame,
    radius_km: float = GEOFENCE_RADIUS_KM,
) -> DataFrame:
    """Build a presence row from each member's latest accepted sighting of the day."""
    latest = latest_per_key(
        accepted.select(*MEMBER_DAY_KEYS, "client_ms", "coordinate"),
        MEMBER_DAY_KEYS,
        ["client_ms"],
    )
    enriched = with_profile(latest, profiles).withColumn(
        "position", parse_position(F.col("coordinate"))
    )
    derived_columns = {
        "time": F.col("client_ms").cast("string"),
        "isornot": is_within_geofence(F.col("km"), radius_km).cast("int"),
        "state": F.lit(_ONLINE_STATUS),
        "usertyper": age_band(F.col("fsbabyage")),
    }
    return (
        with_store_distance(enriched, stores)
        .withColumns(derived_columns)
        .select(*_COLUMNS)
    )


def add_presence_outputs(
    job: StreamJob,
    profiles: str,
    stores: str,
    throttle_seconds: float,
    radius_km: float,
    write_batch: Callable[[DataFrame], object],
) -> None:
    """Add job outputs that pass each batch's presence rows to ``write_batch`` and quarantine invalid messages.

    The profile and store tables are reloaded for every batch.
    """

    def enrich_batch(accepted: DataFrame, _: int) -> None:
        current_profiles = read_current_snapshot(job.spark, profiles, schemas.PROFILES)
        current_stores = read_current_snapshot(job.spark, stores, schemas.STORES)
        write_batch(
            build_presence_rows(accepted, current_profiles, current_stores, radius_km)
        )

    add_accepted_sightings_output(
        job, build_sighting_stream(job, quarantine=True), throttle_seconds, enrich_batch
    )


def run_member_presence(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    stores: str,
    target: str | None = None,
    jdbc_table: str = "presence_details",
    jdbc_properties: Mapping[str, str] | None = None,
    throttle_seconds: float = THROTTLE_SECONDS,
    radius_km: float = GEOFENCE_RADIUS_KM,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Upsert rows from the tracker stream into the presence table, one transaction per batch.

    ``target`` is a directory (default ``output/presence``) or the JDBC URL of a database containing
    ``jdbc_table``; pass the user and password in ``jdbc_properties``. Existing rows are kept unless an
    incoming row has the same day and member. Malformed messages and member events without a client time go to
    ``output/quarantine``. A sighting is written once its slot has ended and the feed's allowed lateness has elapsed.
    """
    job = StreamJob(spark, source, output, options)
    if target and target.startswith("jdbc:"):
        table = JdbcTable(spark, target, jdbc_table, MEMBER_DAY_KEYS, jdbc_properties)
    else:
        table = get_presence_table(spark, target or job.path("presence"))
    add_presence_outputs(
        job, profiles, stores, throttle_seconds, radius_km, table.upsert
    )
    job.run()
    return table.read()


def get_archived_throttle_candidates(archive: DataFrame) -> DataFrame:
    """Select throttle candidates from the archive, using server time as a proxy for arrival order."""
    sightings = parse_hits(archive, "member", "client_ms", "server_time")
    return select_slot_candidates(
        sightings, "server_time", ["server_time", "client_ms", "coordinate"]
    )


def run_presence_backfill(
    spark: SparkSession,
    archive_path: str,
    target: str,
    *,
    profiles: str,
    stores: str,
    first_day: date = date.min,
    last_day: date = date.max,
    throttle_seconds: float = THROTTLE_SECONDS,
    radius_km: float = GEOFENCE_RADIUS_KM,
) -> DataFrame:
    """Rebuild the given date range of the presence table at ``target`` from the archive."""
    hits = filter_by_server_date(
        read_current_snapshot(spark, archive_path, schemas.ARCHIVE), first_day, last_day
    )
    accepted = throttle(
        get_archived_throttle_candidates(hits), throttle_seconds
    ).select("*", "sighting.coordinate")
    lookups = read_current_snapshot(
        spark, profiles, schemas.PROFILES
    ), read_current_snapshot(spark, stores, schemas.STORES)

    table = get_presence_table(spark, target)
    table.replace(
        build_presence_rows(accepted, *lookups, radius_km),
        DayRange(first_day, last_day),
    )
    return table.read()


def run_presence_import(
    spark: SparkSession, parquet_path: str, target: str
) -> DataFrame:
    """Create a presence table at ``target`` from a plain Parquet table."""
    table = get_presence_table(spark, target)
    if table.exists():
        raise FileExistsError(target)
    table.replace(read_current_snapshot(spark, parquet_path, schemas.PRESENCE))
    return table.read()


def run_presence_repair(spark: SparkSession, target: str) -> DataFrame:
    """Deduplicate the presence table at ``target`` by day and member.

    Keeps the row with the latest ``time``. Ties go to the greatest row, compared column by column.
    """
    table = get_presence_table(spark, target)
    latest_row = F.max(
        F.struct(parse_integer(F.col("time")).alias("seen_ms"), *_COLUMNS)
    )
    grouped = (
        table.read()
        .groupBy(*MEMBER_DAY_KEYS)
        .agg(latest_row.alias("best"), F.count("*").alias("rows"))
    )
    table.upsert(grouped.filter("rows > 1").select("best.*"))
    return table.read()


def get_lookup_paths(data_dir: str) -> dict[str, str]:
    """Return the ``profiles`` and ``stores`` table paths under ``data_dir`` as keyword arguments."""
    return {
        "profiles": get_table_path(data_dir, "member_profiles"),
        "stores": get_table_path(data_dir, "store_locations"),
    }


def _copy_presence_table(spark: SparkSession, data_dir: str) -> str:
    target = new_scratch_path(spark, "presence")
    run_presence_import(spark, get_table_path(data_dir, "presence_details"), target)
    return target


def job_member_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table of online members, with profile, age band and in-store flag, from the raw topic."""
    return drain_table(
        run_member_presence,
        spark,
        data_dir,
        "tracker_messages",
        **get_lookup_paths(data_dir),
    )


def job_presence_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the presence job against a copy of the stored presence table and return the result."""
    table_paths = {
        "target": _copy_presence_table(spark, data_dir),
        **get_lookup_paths(data_dir),
    }
    return drain_table(
        run_member_presence, spark, data_dir, "tracker_messages", **table_paths
    )


def presence_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the presence table from the full archive in a single batch run."""
    archive_path = get_table_path(data_dir, "tracker_archive")
    target = new_scratch_path(spark, "presence")
    return run_presence_backfill(
        spark, archive_path, target, **get_lookup_paths(data_dir)
    )


def presence_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored presence table without the duplicates caused by concurrent writers."""
    return run_presence_repair(spark, _copy_presence_table(spark, data_dir))
