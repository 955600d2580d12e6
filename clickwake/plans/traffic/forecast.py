"""Next-day hourly traffic forecasts for monitoring and capacity planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.functions.times import HOUR, window_index
from clickwake.operators.hits import filter_by_server_date, parse_hits
from clickwake.scratch import materialize, materialize_with_metric
from clickwake.sinks.reports import report
from clickwake.sources.tables import load_archive

FORECAST_DAY = date(2024, 5, 16)

_EPOCH = date(1970, 1, 1)
# Number of historical hits at which an app's daily seasonality gets the same weight as the site-wide prior.
_SEASONALITY_PRIOR_HITS = 100_000
_MEAN_WEIGHT = 0.1


def forecast_hourly_hits(archive: DataFrame, day: date) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``previous_day`` hits per app and hour of ``day``.

    Every earlier day is weighted by its site-wide traffic, so days that appear only through bad timestamps
    have negligible weight. The forecast is mostly the hourly median, which is robust to spikes, and partly
    the mean, which captures sparse traffic. Estimates for low-volume apps are noisy, so they are shrunk
    towards the site-wide profile, scaled to the app's volume.
    """
    counts = materialize(_count_hourly_hits(archive, day))
    day_weights = (
        counts.filter("age > 0").groupBy("age").agg(F.sum("hits").alias("weight"))
    )
    day_weights, site_volume = materialize_with_metric(
        day_weights, F.coalesce(F.sum("weight"), F.lit(1))
    )
    weighted_counts = counts.join(day_weights, "age", "left").fillna(0, ["weight"])

    # For each app and hour, represent all days without hits as one zero-count row with their combined weight.
    grid = (
        counts.filter("age > 0")
        .select("appid")
        .distinct()
        .selectExpr("appid", "explode(sequence(0L, 23L)) AS hour")
    )
    weighted_counts = grid.join(weighted_counts, ["appid", "hour"], "left").fillna(
        0, ["hits", "weight"]
    )
    zero_counts = weighted_counts.groupBy("appid", "hour").agg(
        (site_volume - F.sum("weight")).alias("weight"), F.lit(0).alias("hits")
    )
    hourly_stats = weighted_counts.unionByName(
        zero_counts, allowMissingColumns=True
    ).groupBy("appid", "hour")
    median = F.percentile("hits", 0.5, F.col("weight"))
    mean = F.sum(F.col("weight") / site_volume * F.col("hits"))
    hourly_stats = hourly_stats.agg(
        ((1 - _MEAN_WEIGHT) * median + _MEAN_WEIGHT * mean).alias("usual"),
        F.expr("sum(if(age > 0, hits, 0)) AS history"),
        F.expr("sum(if(age = 1, hits, 0)) AS previous_day"),
        F.expr("sum(if(age = 0, hits, 0)) AS actual"),
    )
    hourly_stats = materialize(hourly_stats)

    site_profile = hourly_stats.groupBy("hour").agg(F.sum("usual").alias("site_usual"))
    app_volume = F.sum("history").over(Window.partitionBy("appid"))
    site_prior = F.col("site_usual") * app_volume / site_volume
    app_weight = app_volume / (app_volume + _SEASONALITY_PRIOR_HITS)
    return hourly_stats.join(site_profile, "hour").select(
        "appid",
        F.timestamp_seconds((_to_epoch_hour(day) + F.col("hour") + 1) * HOUR).alias(
            "window_end"
        ),
        (app_weight * F.col("usual") + (1 - app_weight) * site_prior).alias("forecast"),
        "actual",
        "previous_day",
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of a naive previous-day baseline."""
    return forecast.selectExpr(
        "sum(actual) AS actual_hits",
        "sum(abs(forecast - actual)) AS forecast_error",
        "sum(abs(previous_day - actual)) AS previous_day_error",
    )


def _count_hourly_hits(archive: DataFrame, day: date) -> DataFrame:
    """Count hits per app, ``hour`` of day and ``age`` (the number of days before ``day``)."""
    hits = parse_hits(
        filter_by_server_date(archive, date.min, day), "server_time", "app"
    )
    hour_offset = window_index("server_time", HOUR) - _to_epoch_hour(day)
    group_keys = {
        "appid": F.col("app"),
        "hour": F.pmod(hour_offset, 24),
        "age": -F.floor(hour_offset / 24),
    }
    return (
        hits.withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("hits"))
    )


def _to_epoch_hour(day: date) -> int:
    return (day - _EPOCH).days * 24


def learn_traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each app's hourly hits for ``day`` from earlier days and return them with the actuals."""
    forecast = forecast_hourly_hits(load_archive(spark, data_dir), day)
    report("traffic_forecast", compute_forecast_errors(forecast))
    return forecast.drop("previous_day")
