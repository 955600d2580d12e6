"""Member presence dashboards for stores and advisors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.geo import GEOFENCE_RADIUS_KM
from clickwake.functions.scalars import non_empty, parse_integer
from clickwake.functions.times import MINUTE
from clickwake.operators.members import with_profile
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.ranking import top_n_per_group
from clickwake.operators.throttle import MEMBER_DAY_KEYS, THROTTLE_SECONDS
from clickwake.operators.windows import aggregate_windows
from clickwake.plans.presence.daily import (
    get_lookup_paths,
    add_presence_outputs,
    get_presence_table,
)
from clickwake.scratch import materialize, materialize_with_metric
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import load_table, read_current_snapshot, get_table_path
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

_SUMMARY_GROUP_KEYS = ("dt", "storeid", "usertyper")
_SUMMARY_SCHEMA = f"{schemas.string_columns_ddl([*_SUMMARY_GROUP_KEYS, 'cell'])}, members bigint, in_store bigint, advisors bigint"
_ONLINE_MEMBERS_SCHEMA = "storeid string, window_end timestamp, members bigint"


def store_summary(presence: DataFrame) -> DataFrame:
    """Count online members, in-store members and distinct advisors per day, store and age band."""
    return presence.groupBy(*_SUMMARY_GROUP_KEYS).agg(
        F.count("*").alias("members"),
        F.count_if(F.col("isornot") == 1).alias("in_store"),
        F.count_distinct(non_empty(F.col("fmanager"))).alias("advisors"),
    )


def run_store_presence(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    stores: str,
    throttle_seconds: float = THROTTLE_SECONDS,
    radius_km: float = GEOFENCE_RADIUS_KM,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the presence table in ``output/presence`` and its summary in ``output/summary``.

    Each batch recomputes only the groups that its members enter or leave. The summary is written
    first, while the members' previous groups can still be looked up, so replaying a batch is idempotent.
    """
    job = StreamJob(spark, source, output, options)
    presence = get_presence_table(spark, job.path("presence"))
    summary = FolderTable(
        spark, job.path("summary"), _SUMMARY_SCHEMA, ["dt", "cell"], partition_by="dt"
    )
    # Encode the group as JSON because storeid is nullable and key columns are not.
    group_key = F.to_json(F.struct("storeid", "usertyper"))

    def upsert_batch(batch: DataFrame) -> None:
        batch, days = materialize_with_metric(batch, F.collect_set("dt"))
        batch_keys = batch.select(*MEMBER_DAY_KEYS)
        affected_groups = materialize(
            batch.union(presence.read(days, batch_keys))
            .select("dt", group_key.alias("cell"))
            .distinct()
        )
        unchanged = (
            presence.read(days)
            .join(batch_keys, list(MEMBER_DAY_KEYS), "left_anti")
            .withColumn("cell", group_key)
        )
        unchanged = unchanged.join(affected_groups, ["dt", "cell"], "left_semi").drop(
            "cell"
        )
        counts = store_summary(batch.unionByName(unchanged)).withColumn(
            "cell", group_key
        )
        summary.upsert(
            affected_groups.join(counts, ["dt", "cell"], "left"),
            removed=F.isnull("members"),
        )
        presence.upsert(batch)

    add_presence_outputs(
        job, profiles, stores, throttle_seconds, radius_km, upsert_batch
    )
    job.run()
    return summary.read().drop("cell")


def run_members_online(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append the exact count of online members per store and sliding window to ``output/online``.

    Hits are aggregated to one row per member and window before the profile lookup.
    """
    job = StreamJob(spark, source, output, options)
    table = job.table("online", _ONLINE_MEMBERS_SCHEMA)
    events = parse_tracker_events(job.by_arrival(job.input(), slide_seconds), "member")
    member_windows = aggregate_windows(
        events,
        "arrived_at",
        window_seconds,
        ["userid"],
        slide_seconds=slide_seconds,
        hits=F.count("*"),
    )

    def count_by_store(closed_windows: DataFrame, batch_id: int) -> None:
        members = with_profile(
            closed_windows, read_current_snapshot(spark, profiles, schemas.PROFILES)
        )
        table.append(
            members.groupBy("storeid", "window_end").agg(F.count("*").alias("members")),
            batch_id,
        )

    job.each_batch("online", member_windows, count_by_store)
    job.run()
    return table.read()


def call_list(presence: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top online members per day and advisor, ranked by loyalty points and then by recency."""
    members = presence.filter("fmanager != ''").groupBy("dt", "fmanager", "userid")
    members = members.agg(
        F.max(parse_integer(F.col("fcostscoreaccountpoints"))).alias("points"),
        F.max(parse_integer(F.col("time"))).alias("last_seen"),
    )
    order_by = [F.desc_nulls_last("points"), F.desc_nulls_last("last_seen"), "userid"]
    top = top_n_per_group(members, ["dt", "fmanager"], order_by, top_n)
    return top.select("dt", "fmanager", "place", "userid", "points", "last_seen")


def stream_store_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dashboard: online and in-store member counts per day, store and age band."""
    return drain_table(
        run_store_presence,
        spark,
        data_dir,
        "tracker_messages",
        **get_lookup_paths(data_dir),
    )


def stream_members_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's online members over a five-minute window that slides every minute."""
    profiles = get_table_path(data_dir, "member_profiles")
    return drain_table(
        run_members_online, spark, data_dir, "tracker_messages", profiles=profiles
    )


def advisor_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three online members with the most loyalty points for each advisor and day."""
    return call_list(load_table(spark, data_dir, "presence_details"))
