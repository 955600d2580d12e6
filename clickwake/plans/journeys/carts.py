"""Abandoned cart alerts for advisors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake import schemas
from clickwake.functions.times import MINUTE, gap_exceeds
from clickwake.operators.members import with_profile
from clickwake.operators.messages import validate_messages
from clickwake.operators.windows import aggregate_windows
from clickwake.scratch import materialize
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import Feed
from clickwake.sources.tables import read_current_snapshot, get_table_path
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

_CART, _ORDER = "4", "5"
_SPAN_SECONDS = 20
_PENDING_CART_SCHEMA = "userid string, cart_at timestamp"
_ALERT_SCHEMA = (
    f"{_PENDING_CART_SCHEMA}, due_at timestamp, fmanager string, storeid string"
)


def build_shopping_spans(messages: DataFrame, span_seconds: float) -> DataFrame:
    """Aggregate cart and order hits per member and window into first and last arrival times and ``ends_in_cart``.

    All other messages are grouped into one span per window with a null ``userid``, which tracks event-time progress.
    """
    validated = validate_messages(messages, "member", fields=["pagelevelid"])
    shopper_id = F.when(
        F.isnull("reason") & F.col("pagelevelid").isin(_CART, _ORDER), F.col("member")
    )
    last_hit = F.max(
        F.struct(
            *schemas.ARRIVAL_ORDER_COLUMNS,
            (F.col("pagelevelid") == _CART).alias("is_cart"),
        )
    )
    hits = validated.withColumn("userid", shopper_id)
    spans = aggregate_windows(
        hits,
        "arrived_at",
        span_seconds,
        ["userid"],
        first_at=F.min("arrived_at"),
        last=last_hit,
    )
    return spans.selectExpr(
        "userid",
        "first_at",
        "last.arrived_at AS last_at",
        "last.is_cart AS ends_in_cart",
    )


def classify_carts(
    spans: DataFrame, pending_carts: DataFrame, wait_seconds: int
) -> DataFrame:
    """Return both pending and new carts with their current ``is_abandoned`` and ``is_pending`` flags."""
    stored = pending_carts.selectExpr(
        "userid", "cart_at AS first_at", "cart_at AS last_at", "true AS ends_in_cart"
    )
    timeline = spans.filter("userid IS NOT NULL").withColumn(
        "was_pending", F.lit(False)
    )
    timeline = timeline.unionByName(stored.withColumn("was_pending", F.lit(True)))
    with_next = timeline.withColumn(
        "next_at",
        F.lead("first_at").over(Window.partitionBy("userid").orderBy("first_at")),
    )
    inactive_until = F.coalesce("next_at", spans.agg(F.max("last_at")).scalar())
    is_abandoned = gap_exceeds("last_at", inactive_until, wait_seconds)
    carts = with_next.filter("ends_in_cart").withColumn("is_abandoned", is_abandoned)
    is_pending = "next_at IS NULL AND NOT is_abandoned AS is_pending"
    return carts.selectExpr(
        "userid", "last_at AS cart_at", "was_pending", "is_abandoned", is_pending
    )


def run_abandoned_carts(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    profiles: str,
    wait_seconds: int = 30 * MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append an alert to ``output/alerts`` for each cart hit with no further cart hit or order within ``wait_seconds``.

    Any message advances event time and can trigger the timeout. Only pending carts are kept as
    state, in ``output/pending``.
    """
    job = StreamJob(spark, source, output, options)
    alerts_table = job.table("alerts", _ALERT_SCHEMA)
    pending_table = FolderTable(
        spark, job.path("pending"), _PENDING_CART_SCHEMA, ["userid", "cart_at"]
    )
    span_seconds = min(_SPAN_SECONDS, wait_seconds)

    def process_batch(spans: DataFrame, batch_id: int) -> DataFrame:
        carts = materialize(classify_carts(spans, pending_table.read(), wait_seconds))
        due_at = F.timestamp_micros(F.unix_micros("cart_at") + wait_seconds * 1_000_000)
        abandoned = carts.filter("is_abandoned").withColumn("due_at", due_at)
        alerts_table.append(
            with_profile(
                abandoned, read_current_snapshot(spark, profiles, schemas.PROFILES)
            ),
            batch_id,
        )
        return carts.filter("is_pending != was_pending")

    spans = build_shopping_spans(
        job.by_arrival(job.input(), span_seconds), span_seconds
    )
    job.each_batch_with_state(
        "spans", spans, pending_table, process_batch, removed=~F.col("is_pending")
    )
    job.run()
    return alerts_table.read()


def job_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts left inactive for over 30 minutes without an order, with each member's advisor and store."""
    profiles = get_table_path(data_dir, "member_profiles")
    return drain_table(
        run_abandoned_carts, spark, data_dir, "tracker_messages", profiles=profiles
    )
