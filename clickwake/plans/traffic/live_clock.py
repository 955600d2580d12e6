"""Concurrent IP address, token and word counts over wall-clock windows."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clickwake.plans.risk.address_streams import run_ip_traffic
from clickwake.plans.words.counts import run_token_rate, run_word_count
from clickwake.scratch import new_scratch_path
from clickwake.sources.feeds import Feed, TableFeed
from clickwake.streaming.options import Clock, Mode, RunOptions


def count_until_idle(
    spark: SparkSession, message_feed: Feed, line_feed: Feed, output: str
) -> DataFrame:
    """Run the three counting jobs live until their feeds are idle and the wall clock has closed every window.

    Returns one row per ``counter`` ('ip', 'token' or 'word'), ``item`` and window, with its
    ``total``. The jobs are not drained, so they can resume from the same ``output`` when new data arrives.
    """
    options = RunOptions(Mode.LIVE, Clock.LIVE, interval_seconds=1, stop_when_idle=True)
    with ThreadPoolExecutor() as executor:
        ip_future = executor.submit(
            run_ip_traffic, spark, message_feed, f"{output}/ips", options=options
        )
        token_future = executor.submit(
            run_token_rate, spark, message_feed, f"{output}/tokens", options=options
        )
        word_future = executor.submit(
            run_word_count, spark, line_feed, f"{output}/words", options=options
        )
    return (
        ip_future.result()
        .selectExpr("'ip' AS counter", "ip AS item", "window_end", "cip AS total")
        .union(
            token_future.result().selectExpr("'token'", "label", "window_end", "tokens")
        )
        .union(word_future.result().selectExpr("'word'", "word", "window_end", "count"))
    )


def live_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IP addresses per minute, tokens per second and words per five seconds of wall-clock time.

    The windows close while the feeds are idle, so this blocks until the one-minute window ends.
    """
    message_feed = TableFeed.of(data_dir, "tracker_messages")
    line_feed = TableFeed.of(data_dir, "text_lines")
    return count_until_idle(
        spark, message_feed, line_feed, new_scratch_path(spark, "live_clock")
    )
