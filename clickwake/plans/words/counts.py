"""Word and token counts over arrival-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.text import whitespace_tokens, word_token_count, word_tokens
from clickwake.functions.times import MINUTE
from clickwake.operators.projection import with_columns_evaluated_once
from clickwake.operators.ranking import top_n_per_group
from clickwake.operators.windows import aggregate_windows, with_window_pairs
from clickwake.sources.feeds import Feed
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, RunOptions
from clickwake.streaming.replay import drain_table

_TRENDS_SCHEMA = (
    "window_end timestamp, place int, word string, uses bigint, previous_uses bigint"
)


def word_counts(lines: DataFrame, window_seconds: float = 5) -> DataFrame:
    """Count each whitespace-separated word per window, without normalization."""
    words = lines.select(
        "arrived_at", F.explode(whitespace_tokens(F.col("line"))).alias("word")
    )
    return aggregate_windows(
        words, "arrived_at", window_seconds, ["word"], count=F.count("*")
    )


def token_rates(messages: DataFrame, window_seconds: float = 1) -> DataFrame:
    """Count tokens per window, treating payloads as plain text. Windows with no tokens are omitted."""
    counts = with_columns_evaluated_once(
        messages, {"tokens": word_token_count(F.col("payload"))}
    ).filter("tokens > 0")
    rates = aggregate_windows(
        counts, "arrived_at", window_seconds, [], tokens=F.sum("tokens")
    )
    return rates.select(
        F.lit(f"{window_seconds:g}s count").alias("label"), "window_end", "tokens"
    )


def find_trending_words(lines: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return the words whose count (``uses``) is higher than in the previous window."""
    words = lines.select(
        "arrived_at", F.explode(word_tokens(F.col("line"))).alias("word")
    )
    words = with_window_pairs(words, "arrived_at", window_seconds)
    counts = words.groupBy("window", "word").agg(
        F.count_if("is_current").alias("uses"),
        F.count_if(~F.col("is_current")).alias("previous_uses"),
    )
    return counts.filter("uses > previous_uses").selectExpr(
        "window.end AS window_end", "* EXCEPT (window)"
    )


def run_word_count(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    window_seconds: float = 5,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append per-window word counts from a feed of text lines to ``output/word_counts``."""
    job = StreamJob(spark, source, output, options)
    return job.run_to_table(
        "word_counts",
        word_counts(job.by_arrival(job.input(), window_seconds), window_seconds),
    )


def run_token_rate(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    raw_output: str | None = None,
    window_seconds: float = 1,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append the topic's per-window token counts to ``output/token_rate`` and save every raw message.

    Raw messages are written unchanged to ``raw_output``, which defaults to ``output/raw``.
    """
    job = StreamJob(spark, source, output, options)
    job.copy("raw", source.stream(spark), raw_output)
    return job.run_to_table(
        "token_rate",
        token_rates(job.by_arrival(job.input(), window_seconds), window_seconds),
    )


def run_trending_words(
    spark: SparkSession,
    source: Feed,
    output: str,
    *,
    places: int = 10,
    window_seconds: int = MINUTE,
    options: RunOptions = CATCH_UP,
) -> DataFrame:
    """Append the words with the largest count increase to ``output/trends`` as each window closes."""
    job = StreamJob(spark, source, output, options)
    table = job.table("trends", _TRENDS_SCHEMA)

    def append_top_words(batch_df: DataFrame, batch_id: int) -> None:
        order_by = [F.col("previous_uses") - F.col("uses"), "word"]
        table.append(
            top_n_per_group(batch_df, ["window_end"], order_by, places), batch_id
        )

    job.each_batch(
        "trends",
        find_trending_words(
            job.by_arrival(job.input(), window_seconds), window_seconds
        ),
        append_top_words,
    )
    job.run()
    return table.read()


def job_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text feed and return word counts per five-second window."""
    return drain_table(run_word_count, spark, data_dir, "text_lines")


def job_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens per second across the raw topic, as a measure of its load."""
    return drain_table(run_token_rate, spark, data_dir, "tracker_messages")


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text feed's top ten words per minute, ranked by count increase over the previous minute."""
    return drain_table(run_trending_words, spark, data_dir, "text_lines")
