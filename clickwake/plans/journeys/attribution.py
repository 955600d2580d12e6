"""Attribution of hits and orders to recent or subsequent events on the same device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.pages import ORDER_PAGE
from clickwake.functions.times import DAY, MINUTE
from clickwake.operators.asof import asof_join
from clickwake.operators.hits import parse_hits
from clickwake.scratch import materialize
from clickwake.sources.tables import load_archive

_DEVICE_TIME_KEYS = ("guid", "client_ms")


def orders_by_shared_link(
    archive_df: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Count the distinct devices and last-touch attributed orders per shared link and channel."""
    is_touch = F.col("hserecomkey") != ""
    is_order = (F.col("pagelevelid") == ORDER_PAGE) & (F.col("logtype") == "view")
    link = F.when(
        is_touch,
        F.struct(
            "hserecomkey", F.coalesce("chansource", F.lit("")).alias("chansource")
        ),
    )
    hits_df = parse_hits(archive_df.filter(is_touch | is_order), "device", "client_ms")
    hits_df = materialize(
        hits_df.select(
            *_DEVICE_TIME_KEYS, link.alias("link"), is_order.alias("is_order")
        )
    )

    touches_df = hits_df.filter("link IS NOT NULL")
    orders_df = hits_df.filter("is_order").select(*_DEVICE_TIME_KEYS).distinct()
    deduplicated_touches_df = touches_df.groupBy(*_DEVICE_TIME_KEYS).agg(
        F.min("link").alias("link")
    )
    attributed_df = asof_join(
        orders_df,
        deduplicated_touches_df,
        ["guid"],
        "client_ms",
        tolerance=lookback_seconds * 1000,
    )

    device_counts_df = touches_df.groupBy("link").agg(
        F.count_distinct("guid").alias("devices")
    )
    link_metrics_df = device_counts_df.join(
        attributed_df.groupBy("link").count(), "link", "left"
    )
    return link_metrics_df.selectExpr(
        "link.*", "devices", "zeroifnull(count) AS orders"
    )


def hits_by_member(
    archive_df: DataFrame, lookahead_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Count each member's own hits, and the guest hits on devices where that member was the next to sign in."""
    hits_df = parse_hits(archive_df, "device", "client_ms", optional=["member"])
    hit_counts_df = materialize(
        hits_df.groupBy(*_DEVICE_TIME_KEYS, "member").agg(F.count("*").alias("hits"))
    )

    member_hits_df = hit_counts_df.filter("member IS NOT NULL")
    guest_hits_df = hit_counts_df.filter("member IS NULL").drop("member")
    sign_ins_df = member_hits_df.groupBy(*_DEVICE_TIME_KEYS).agg(
        F.min("member").alias("member")
    )
    attributed_df = asof_join(
        guest_hits_df,
        sign_ins_df,
        ["guid"],
        "client_ms",
        forward=True,
        tolerance=lookahead_seconds * 1000,
    )

    combined_counts_df = member_hits_df.selectExpr(
        "member AS userid", "hits AS own", "0L AS guest"
    ).union(
        attributed_df.filter("member IS NOT NULL").selectExpr("member", "0L", "hits")
    )
    return combined_counts_df.groupBy("userid").agg(
        F.sum("own").alias("own_hits"), F.sum("guest").alias("guest_hits")
    )


def share_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to the last shared link opened on the same device within the previous day."""
    return orders_by_shared_link(load_archive(spark, data_dir))


def guest_hit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute guest hits to the next member who signs in on the same device within 30 minutes."""
    return hits_by_member(load_archive(spark, data_dir))
