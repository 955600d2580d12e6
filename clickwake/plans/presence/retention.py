"""Member cohort retention and next-day return prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwake.functions.scalars import parse_integer_between
from clickwake.functions.times import utc_date
from clickwake.operators.hits import filter_by_server_date, parse_hits
from clickwake.operators.learning import fit_logistic_regression, compute_roc_auc
from clickwake.operators.members import with_profile
from clickwake.scratch import materialize
from clickwake.sinks.reports import report
from clickwake.sources.tables import load_archive, load_table

TARGET_DAY = date(2024, 5, 16)

_FEATURES = ("regularity", "momentum", "absence", "daily_volume", "profiled", "loyalty")
# Daily exponential decay factor for an active day's weight in the momentum feature.
_MOMENTUM_DECAY = 0.8


def member_days(archive: DataFrame) -> DataFrame:
    """Count ``hits`` per member and server date."""
    hits = parse_hits(archive, "member", "server_time")
    return hits.groupBy("userid", utc_date("server_time").alias("day")).agg(
        F.count("*").alias("hits")
    )


def cohort_retention(archive: DataFrame) -> DataFrame:
    """Compute N-day retention for member cohorts defined by first active day."""
    activity = member_days(archive).withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("userid"))
    )
    retention = activity.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("days_later")
    )
    retention = retention.agg(F.count("*").alias("members"))
    # The whole cohort is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("members").over(Window.partitionBy("cohort_day"))
    return retention.withColumns(
        {"cohort_size": cohort_size, "rate": F.col("members") / cohort_size}
    )


def predict_member_return(
    archive: DataFrame, profiles: DataFrame, day: date, training_days: int = 7
) -> DataFrame:
    """Predict the probability that each previously seen member is online on ``day``, alongside the ``returned`` label.

    The model is trained on examples built the same way for each of the preceding ``training_days`` days.
    """
    history = materialize(member_days(filter_by_server_date(archive, date.min, day)))
    examples = materialize(_build_examples(history, profiles, day, training_days))
    score = fit_logistic_regression(
        examples.filter(F.col("target") < day), _FEATURES, "returned"
    )
    return examples.filter(F.col("target") == day).select(
        "userid", "active_days", score.alias("score"), "returned"
    )


def _build_examples(
    history: DataFrame, profiles: DataFrame, day: date, training_days: int
) -> DataFrame:
    """Build one labelled example per member and ``target`` day, with activity features from strictly earlier days."""
    target_days = F.sequence(F.date_sub(F.lit(day), training_days), F.lit(day))
    exploded = history.withColumn("target", F.explode(target_days)).withColumn(
        "age", F.datediff("target", "day")
    )
    member_stats = exploded.groupBy("userid", "target").agg(
        F.expr("bool_or(age = 0) AS returned"),
        F.expr("int(count_if(age > 0)) AS active_days"),
        F.expr("sum(hits) FILTER (WHERE age > 0) AS hits"),
        F.expr(f"sum(pow({_MOMENTUM_DECAY}D, age)) FILTER (WHERE age > 0) AS momentum"),
        F.expr("ln(min(age) FILTER (WHERE age > 0)) AS absence"),
    )
    history_days = F.datediff("target", history.agg(F.min("day")).scalar())
    features = {
        "regularity": F.col("active_days") / history_days,
        "daily_volume": F.log1p(F.col("hits") / history_days),
        "profiled": F.col("has_profile").cast("double"),
        "loyalty": F.log1p(
            F.zeroifnull(parse_integer_between(F.col("fcostscoreaccountpoints"), 0))
        ),
    }
    examples = with_profile(
        member_stats.filter("active_days > 0"), profiles
    ).withColumns(features)
    return examples.select("userid", "target", "active_days", "returned", *_FEATURES)


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for member cohorts defined by first active day."""
    return cohort_retention(load_archive(spark, data_dir))


def learn_member_return(
    spark: SparkSession, data_dir: str, day: date = TARGET_DAY
) -> DataFrame:
    """Predict each member's probability of being online on ``day``, so that advisors can plan outreach."""
    scores = predict_member_return(
        load_archive(spark, data_dir),
        load_table(spark, data_dir, "member_profiles"),
        day,
    )
    report("return_scores_on_the_target_day", compute_roc_auc(scores, "returned"))
    return scores
