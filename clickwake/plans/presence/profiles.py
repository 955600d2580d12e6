"""The member profile table and its change log of upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.operators.asof import asof_join
from clickwake.operators.members import with_profile, with_profile_defaults
from clickwake.operators.ranking import latest_per_key
from clickwake.operators.throttle import MEMBER_DAY_KEYS, THROTTLE_SECONDS
from clickwake.scratch import materialize
from clickwake.sinks.folder_table import FolderTable, hash_bucket
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import read_current_snapshot, get_table_path
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table
from clickwake.streaming.throttle import (
    add_accepted_sightings_output,
    build_sighting_stream,
)

# The change log is out of order, so these columns determine each member's latest update.
_UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")
_EFFECTIVE_UPDATES_SCHEMA = "userid string, updated_at timestamp, update_id bigint"

_LOOKUP_COLUMNS = ("storeid", "fsbabyage", "fmanager")
_ENRICHED_SCHEMA = (
    "dt string, userid string, slot_end timestamp, update_id bigint, has_profile boolean, "
    f"{schemas.string_columns_ddl(_LOOKUP_COLUMNS)}"
)


def run_profile_merge(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Merge a stream of profile updates into ``output/profiles``, which is initialized from ``profiles``.

    The presence job can use that table for lookups while this job runs. Each member's latest version is
    kept as state, including tombstones, so a late-arriving older write cannot restore a deleted member.
    """
    job = StreamJob(spark, source, output, options)
    table = FolderTable(
        spark, job.path("profiles"), schemas.PROFILES, ["userid"], hash_bucket("userid")
    )
    if not table.exists():
        table.replace(read_current_snapshot(spark, profiles, schemas.PROFILES))
    state_table = FolderTable(
        spark,
        job.path("deciding_updates"),
        _EFFECTIVE_UPDATES_SCHEMA,
        ["userid"],
        hash_bucket("userid"),
    )

    def merge_batch(updates: DataFrame, _: int) -> DataFrame:
        version = F.struct(*_UPDATE_ORDER_COLUMNS)
        current_versions = state_table.read(keys=updates.select("userid")).select(
            "userid", version.alias("standing")
        )
        candidates = latest_per_key(updates, ["userid"], _UPDATE_ORDER_COLUMNS).join(
            current_versions, "userid", "left"
        )
        newer_updates = materialize(
            candidates.filter(
                F.col("standing").isNull() | (version > F.col("standing"))
            )
        )
        table.upsert(newer_updates, removed=F.col("removed"))
        return newer_updates

    job.each_batch_with_state("merge", job.input(), state_table, merge_batch)
    job.run()
    return table.read()


def join_profile_as_of_arrival(
    sightings: DataFrame, profiles: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the member's store, child's age and advisor as of each row's ``arrived_at``.

    ``update_id`` identifies the effective update, and is null where the initial ``profiles`` snapshot still applies.
    """
    updates = updates.select(
        "userid",
        F.unix_micros("updated_at").alias("micros"),
        "update_id",
        F.struct((~F.col("removed")).alias("has_profile"), *_LOOKUP_COLUMNS).alias(
            "updated"
        ),
    )
    updates = latest_per_key(
        updates.join(sightings, "userid", "left_semi"),
        ["userid", "micros"],
        ["update_id"],
    )
    matched = asof_join(
        sightings.withColumn("micros", F.unix_micros("arrived_at")),
        updates,
        ["userid"],
        "micros",
    )

    effective_columns = {
        name: F.when(F.col("update_id").isNull(), F.col(name)).otherwise(
            F.col("updated")[name]
        )
        for name in ("has_profile", *_LOOKUP_COLUMNS)
    }
    with_initial_profile = with_profile(
        matched, profiles.select("userid", *_LOOKUP_COLUMNS)
    )
    return with_profile_defaults(
        with_initial_profile.withColumns(effective_columns)
    ).drop("micros", "updated")


def run_live_profiles(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    updates: str,
    throttle_seconds: float = THROTTLE_SECONDS,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append accepted sightings, enriched with the profile as of arrival time, to ``output/sightings``.

    The ``updates`` change log is reloaded for every batch, so changes take effect without a restart.
    """
    job = StreamJob(spark, source, output, options)
    table = job.table("sightings", _ENRICHED_SCHEMA)

    def enrich_batch(accepted: DataFrame, batch_id: int) -> None:
        enriched = join_profile_as_of_arrival(
            accepted.select(*MEMBER_DAY_KEYS, "slot_end", "arrived_at"),
            read_current_snapshot(spark, profiles, schemas.PROFILES),
            read_current_snapshot(spark, updates, schemas.PROFILE_UPDATES),
        )
        table.append(enriched, batch_id)

    add_accepted_sightings_output(
        job, build_sighting_stream(job), throttle_seconds, enrich_batch
    )
    job.run()
    return table.read()


def profile_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member profile table after applying the full change log of upserts and deletes."""
    profiles = get_table_path(data_dir, "member_profiles")
    return drain_table(
        run_profile_merge, spark, data_dir, "profile_updates", profiles=profiles
    )


def stream_presence_live_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted sightings enriched with the member's profile as of arrival time."""
    profiles = get_table_path(data_dir, "member_profiles")
    updates = get_table_path(data_dir, "profile_updates")
    return drain_table(
        run_live_profiles,
        spark,
        data_dir,
        "tracker_messages",
        profiles=profiles,
        updates=updates,
    )
