"""Monitoring reports for traffic anomalies and client clock skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.times import MINUTE, utc_date, window_index
from clickwake.operators.hits import parse_hits
from clickwake.operators.running import compute_group_medians, with_ordered_chunks
from clickwake.operators.windows import with_trailing_sums
from clickwake.scratch import materialize_with_metric
from clickwake.sources.tables import load_archive

_LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def detect_traffic_surges(
    archive: DataFrame,
    baseline_windows: int = 36,
    min_hits: int = 20,
    z_threshold: float = 4,
    window_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Find server time windows where an app's hits exceed its trailing mean by over ``z_threshold`` standard deviations.

    Empty windows count as 0 in the baseline. A window is skipped if its baseline would begin
    before the start of the archive.
    """
    hits = parse_hits(archive, "server_time", "app")
    windows = hits.groupBy(
        F.col("app").alias("appid"),
        window_index("server_time", window_seconds).alias("step"),
    )
    series, first_step = materialize_with_metric(
        windows.agg(F.count("*").alias("hits")), F.min("step")
    )

    # Decimal sums are exact, so a flat baseline has zero variance and a tie is not flagged as a surge.
    count = F.col("hits").cast("decimal(14, 0)")
    trailing_sums = with_trailing_sums(
        series,
        ["appid"],
        "step",
        baseline_windows + 1,
        total=count,
        squares=count * count,
    )
    baseline_sum = F.col("total") - count
    baseline_sum_squares = F.col("squares") - count * count
    scaled_stddev = F.sqrt(
        baseline_sum_squares * baseline_windows - baseline_sum * baseline_sum
    )

    has_full_baseline = F.col("step") - baseline_windows >= F.lit(first_step)
    is_surge = (count >= min_hits) & (
        count * baseline_windows - baseline_sum > scaled_stddev * z_threshold
    )
    return trailing_sums.filter(has_full_baseline & is_surge).select(
        "appid",
        F.timestamp_seconds((F.col("step") + 1) * window_seconds).alias("window_end"),
        "hits",
        (baseline_sum.cast("double") / baseline_windows).alias("baseline_mean"),
        (scaled_stddev / baseline_windows).alias("baseline_sd"),
    )


def compute_clock_lag_quantiles(archive: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate quantiles of server time minus client time per day and platform, with ``1 / accuracy`` rank error."""
    hits = parse_hits(archive, "server_time", "client_ms", optional=["platform_code"])
    quantiles = F.percentile_approx(_lag_ms(), list(_LAG_QUANTILES.values()), accuracy)
    groups = hits.groupBy(
        utc_date("server_time").alias("day"), F.col("platform_code").alias("platform")
    )
    summary = groups.agg(F.count("*").alias("hits"), quantiles.alias("lags"))
    return summary.withColumns(
        {name: F.col("lags")[i] for i, name in enumerate(_LAG_QUANTILES)}
    ).drop("lags")


def clock_offsets(archive: DataFrame) -> DataFrame:
    """Compute each device's exact median of server time minus client time, which is robust to late uploads."""
    hits = parse_hits(archive, "device", "server_time", "client_ms")
    lags = with_ordered_chunks(
        hits.groupBy("guid", _lag_ms().alias("lag")).count(), ["guid"], ["lag"]
    )
    medians = compute_group_medians(lags, ["guid"], "lag", weight="count")
    return medians.selectExpr("guid", "group_size AS hits", "median AS offset_ms")


def _lag_ms() -> Column:
    return F.unix_millis("server_time") - F.col("client_ms")


def app_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute windows in which an app's traffic surges above its trailing six-hour baseline."""
    return detect_traffic_surges(load_archive(spark, data_dir))


def approx_clock_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between client and server clocks, per day and platform."""
    return compute_clock_lag_quantiles(load_archive(spark, data_dir))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset to add to each device's client times to correct for clock skew."""
    return clock_offsets(load_archive(spark, data_dir))
