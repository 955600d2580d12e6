"""Browsing analytics: device sessions, the purchase funnel, top searches and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.pages import CART_PAGE, ORDER_PAGE, PRODUCT_PAGE, page_of
from clickwake.functions.scalars import non_empty
from clickwake.functions.text import search_phrase
from clickwake.functions.times import MINUTE, utc_date
from clickwake.operators.graph import page_rank
from clickwake.operators.hits import parse_hits
from clickwake.operators.ranking import top_n_per_group
from clickwake.operators.running import (
    max_aggregate,
    with_salted_chunks,
    least,
    with_group_aggregates,
)
from clickwake.operators.sessions import sessionize
from clickwake.scratch import materialize
from clickwake.sources.tables import load_archive


def build_browsing_sessions(
    archive: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each device's hits by client time, splitting at gaps longer than ``max_gap_seconds``."""
    hits = parse_hits(archive, "device", "client_ms", optional=["member"])
    hits = hits.withColumn("url", non_empty(F.col("curpageurl")))
    partial_sessions = sessionize(
        hits, "guid", "client_ms", max_gap_seconds * 1000, details=["url", "member"]
    )
    return partial_sessions.groupBy(
        "guid", F.timestamp_millis("session").alias("started_at")
    ).agg(
        F.timestamp_millis(F.max("last")).alias("ended_at"),
        F.sum("hits").alias("hits"),
        F.count_distinct("url").alias("pages"),
        F.count_distinct("member").alias("members"),
    )


def purchase_funnel(archive: DataFrame) -> DataFrame:
    """Count the devices that reached each funnel step (product, cart, order) per day and app.

    A device completes the funnel if it has a cart hit after its first product view and before its last
    order, which avoids sorting each device's hits.
    """
    page_level = F.col("pagelevelid")
    client_ms = F.col("client_ms")
    hits = archive.filter(page_level.isin(PRODUCT_PAGE, CART_PAGE, ORDER_PAGE))
    hits = parse_hits(hits, "server_time", "client_ms", "app", "device")
    funnel_keys = ["day", "appid", "guid"]
    steps = hits.withColumns({"day": utc_date("server_time"), "appid": F.col("app")})
    steps = steps.groupBy(
        *funnel_keys, F.when(page_level == CART_PAGE, client_ms).alias("cart")
    ).agg(
        F.min(F.when(page_level == PRODUCT_PAGE, client_ms)).alias("product"),
        F.max(F.when(page_level == ORDER_PAGE, client_ms)).alias("order"),
    )
    steps = with_salted_chunks(materialize(steps), "cart")
    steps = with_group_aggregates(
        steps,
        funnel_keys,
        first_product=least("product"),
        last_order=max_aggregate("order"),
    )
    devices = steps.filter("first_product IS NOT NULL").groupBy(*funnel_keys)
    devices = devices.agg(
        F.expr("bool_or(first_product < cart) AS carted"),
        F.expr("bool_or(first_product < cart AND cart < last_order) AS ordered"),
    )
    return devices.groupBy("day", "appid").agg(
        F.count("*").alias("viewed"),
        F.count_if("carted").alias("carted"),
        F.count_if("ordered").alias("ordered"),
    )


def top_search_phrases(archive: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top search phrases by distinct devices, breaking ties by hit count and then phrase."""
    searches = parse_hits(
        archive.filter("keyword != ''"), "server_time", optional=["device"]
    )
    phrases = searches.groupBy(
        utc_date("server_time").alias("day"),
        search_phrase(F.col("keyword")).alias("phrase"),
    )
    phrases = phrases.agg(
        F.count_distinct("device").alias("devices"), F.count("*").alias("hits")
    )
    top = top_n_per_group(
        phrases.filter("phrase != ''"),
        ["day"],
        [F.desc("devices"), F.desc("hits"), "phrase"],
        top_n,
    )
    return top.select("day", "place", "phrase", "devices", "hits")


def rank_pages(archive: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank and inbound transition count from page transitions, excluding self-loops."""
    views = archive.filter("logtype = 'view'")
    transitions = views.select(
        page_of(F.col("referurl")).alias("src"),
        page_of(F.col("curpageurl")).alias("dst"),
    )
    transitions = transitions.filter("src != '' AND dst != '' AND src != dst").groupBy(
        "src", "dst"
    )
    edges = materialize(transitions.agg(F.count("*").alias("weight")))
    inbound_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    ranked = page_rank(edges, damping).join(inbound_counts, "node", "left")
    return ranked.selectExpr(
        "node AS page", "score", "zeroifnull(moves_in) AS moves_in"
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's browsing sessions with a 30-minute inactivity timeout."""
    return build_browsing_sessions(load_archive(spark, data_dir))


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that convert from product page to cart to order, per day and app."""
    return purchase_funnel(load_archive(spark, data_dir))


def search_keyword_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 search phrases by distinct device count."""
    return top_search_phrases(load_archive(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the shop's pages by PageRank over visitors' page transitions."""
    return rank_pages(load_archive(spark, data_dir))
