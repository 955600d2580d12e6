"""Store visits: sessions of a member's events inside the geofence of their assigned store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.geo import GEOFENCE_RADIUS_KM, is_within_geofence
from clickwake.functions.times import MINUTE, gap_exceeds
from clickwake.operators.members import with_store_distance
from clickwake.operators.messages import parse_tracker_events
from clickwake.operators.ranking import latest_per_key
from clickwake.operators.running import (
    with_ordered_chunks,
    last,
    total,
    with_preceding_aggregates,
)
from clickwake.plans.presence.daily import get_lookup_paths
from clickwake.schemas import ARRIVAL_ORDER_COLUMNS
from clickwake.scratch import materialize
from clickwake.sinks.folder_table import FolderTable, hash_bucket
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import read_current_snapshot
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, Mode, RunOptions
from clickwake.streaming.replay import drain_table

_VISITS_SCHEMA = "userid string, visit_no int, storeid string, entered_at timestamp, last_inside_at timestamp, hits bigint"
_LATEST_VISITS_SCHEMA = f"{_VISITS_SCHEMA}, is_open boolean"
_OPEN_PARTITION = "open"


def build_geofence_events(
    located_events: DataFrame, profiles: DataFrame, stores: DataFrame, radius_km: float
) -> DataFrame:
    """Flag whether each event is ``inside`` the member's store geofence, skipping stores without coordinates."""
    with_distance = with_store_distance(
        located_events.join(profiles.select("userid", "storeid"), "userid"), stores
    )
    is_inside = is_within_geofence(F.col("km"), radius_km).alias("inside")
    return with_distance.filter("km IS NOT NULL").select(
        "userid", "storeid", *ARRIVAL_ORDER_COLUMNS, is_inside
    )


def sessionize_visits(
    events: DataFrame, latest_visits: DataFrame, max_pause_seconds: float
) -> DataFrame:
    """Sessionize new events from :func:`build_geofence_events`, continuing from ``latest_visits``.

    Returns both the existing and the new visits. ``has_left`` is true if the member has since been seen
    outside the geofence, and ``was_closed`` is true if the visit had already ended before these events.
    """
    # Represent each stored visit as a single summary event that sorts before the member's new events.
    summary_events = latest_visits.selectExpr(
        "userid",
        "storeid",
        "last_inside_at AS arrived_at",
        "is_open AS inside",
        "entered_at",
        "hits",
        "visit_no",
    )
    new_events = events.selectExpr(
        "*", "arrived_at AS entered_at", "bigint(inside) AS hits"
    )
    numbered_events = _assign_visit_numbers(
        new_events.unionByName(summary_events, allowMissingColumns=True),
        max_pause_seconds,
    )
    visits = numbered_events.filter("number > 0").groupBy("userid", "number")
    visits = visits.agg(
        F.expr("max(storeid) FILTER (WHERE hits > 0) AS storeid"),
        F.expr("min(entered_at) AS entered_at"),
        F.expr("max(arrived_at) FILTER (WHERE hits > 0) AS last_inside_at"),
        F.expr("sum(hits) AS hits"),
        F.expr("bool_or(NOT inside) AS has_left"),
        F.expr("bool_or(NOT inside AND visit_no IS NOT NULL) AS was_closed"),
    )
    return visits.withColumnRenamed("number", "visit_no")


def _assign_visit_numbers(events: DataFrame, max_pause_seconds: float) -> DataFrame:
    """Add ``number``, the running count of visits the member has started as of each event."""
    chunked = with_ordered_chunks(events, ["userid"], ARRIVAL_ORDER_COLUMNS)
    with_previous = with_preceding_aggregates(
        chunked, ["userid"], previous=last(F.struct("arrived_at", "inside", "storeid"))
    )
    continues_visit = (
        F.col("previous.inside")
        & (F.col("previous.storeid") == F.col("storeid"))
        & ~gap_exceeds("previous.arrived_at", "arrived_at", max_pause_seconds)
    )
    visit_increment = F.coalesce(
        "visit_no", (F.col("inside") & ~continues_visit.eqNullSafe(True)).cast("int")
    )
    with_increments = materialize(
        with_previous.withColumn("opens", visit_increment).drop("previous")
    )
    with_running_total = with_preceding_aggregates(
        with_increments, ["userid"], opened=total("opens")
    )
    return with_running_total.withColumn(
        "number", (F.col("opened") + F.col("opens")).cast("int")
    )


def run_store_visits(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    stores: str,
    radius_km: float = GEOFENCE_RADIUS_KM,
    max_pause_seconds: float = 30 * MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append each visit to ``output/visits`` once the member leaves or is inactive for over ``max_pause_seconds``.

    Events are buffered and deduplicated in Spark's state store until the watermark passes them.
    ``output/latest_visits`` stores open visits in a separate partition from each member's last closed visit.
    A batch merges closed visits only for the members it contains. Drain mode also emits all open visits.
    """
    job = StreamJob(spark, source, output, options)
    visits_table = job.table("visits", _VISITS_SCHEMA)
    partition_expr = f"if(is_open, '{_OPEN_PARTITION}', {hash_bucket('userid')})"
    state = FolderTable(
        spark,
        job.path("latest_visits"),
        _LATEST_VISITS_SCHEMA,
        ["userid", "is_open"],
        partition_expr,
    )
    located_events = parse_tracker_events(
        job.by_arrival(job.input(), 0), "member", "position"
    )
    deduplicated_events = located_events.groupBy(
        "userid", "position", *ARRIVAL_ORDER_COLUMNS
    ).count()

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        lookups = read_current_snapshot(
            spark, profiles, schemas.PROFILES
        ), read_current_snapshot(spark, stores, schemas.STORES)
        events = materialize(build_geofence_events(batch, *lookups, radius_km))
        open_visits = state.read([_OPEN_PARTITION])
        closed_visits = state.read(
            set(state.partitions()) - {_OPEN_PARTITION}, keys=events.select("userid")
        )
        returning_member_visits = closed_visits.join(open_visits, "userid", "left_anti")
        visits = materialize(
            sessionize_visits(
                events,
                open_visits.unionByName(returning_member_visits),
                max_pause_seconds,
            )
        )

        max_arrived_at = batch.agg(F.max("arrived_at")).scalar()
        is_open = ~F.col("has_left") & ~gap_exceeds(
            "last_inside_at", max_arrived_at, max_pause_seconds
        )
        latest_visits = materialize(
            latest_per_key(visits, ["userid"], ["visit_no"]).withColumn(
                "is_open", is_open
            )
        )
        completed_visits = visits.filter("NOT was_closed").join(
            latest_visits.filter("is_open"), ["userid", "visit_no"], "left_anti"
        )
        visits_table.append(completed_visits, batch_id)
        newly_closed = latest_visits.filter("NOT is_open").join(
            open_visits, "userid", "left_semi"
        )
        tombstones = newly_closed.withColumns(
            {"is_open": F.lit(True), "released": F.lit(True)}
        )
        return latest_visits.withColumn("released", F.lit(False)).unionByName(
            tombstones
        )

    job.each_batch_with_state(
        "visits", deduplicated_events, state, process_batch, removed=F.col("released")
    )
    job.run()
    if options.mode == Mode.DRAIN:
        visits_table.append(state.read([_OPEN_PARTITION]), state.last_batch() + 1)
    return visits_table.read()


def stream_store_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each member entered their store's geofence and when they were last seen inside it."""
    return drain_table(
        run_store_visits,
        spark,
        data_dir,
        "tracker_messages",
        **get_lookup_paths(data_dir),
    )
