"""Risk scoring models based on IP address and device behaviour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.pages import ACCOUNT_PAGE, ORDER_PAGE, page_of
from clickwake.functions.scalars import non_empty
from clickwake.functions.times import MINUTE, window_index
from clickwake.operators.hits import parse_hits
from clickwake.operators.learning import fit_logistic_regression, compute_roc_auc
from clickwake.scratch import materialize, temporary_tables
from clickwake.sinks.reports import report
from clickwake.sources.tables import load_archive, load_table

KeyPair = tuple[str, str]

# Count features are log-transformed so that a single traffic flood does not dominate the scale.
_COUNT_FEATURES = (
    "volume",
    "active_minutes",
    "pace",
    "burst",
    "accounts",
    "partners",
    "pages",
)
_RATIO_FEATURES = (
    "unreferred",
    "clicking",
    "ordering",
    "signing_in",
    "anonymous",
    "unlocated",
)
FEATURES = _COUNT_FEATURES + _RATIO_FEATURES

# Smoothing pseudo-count added to each ratio's denominator, so that a single hit cannot produce an extreme ratio.
_PRIOR_HITS = 5

# Lower bound on a feature's spread, so that a near-constant feature cannot dominate the anomaly score.
_MIN_SPREAD = 0.25


def count_hits_by_key_pairs(
    archive: DataFrame, key_pairs: Sequence[KeyPair]
) -> DataFrame:
    """Count total ``hits`` and the hits matching each ratio feature, grouped by several key pairs in one scan.

    The available keys are ``guid``, ``ip``, ``minute``, ``member`` and ``page``. Empty values become null,
    as do the keys outside a row's grouping set, which is named in ``pair``.
    """
    derived_columns = {
        "guid": non_empty(F.col("guid")),
        "ip": non_empty(F.col("ip")),
        "minute": window_index("server_time", MINUTE),
        "member": F.col("member"),
        "page": page_of(F.col("curpageurl")),
        "unreferred": non_empty(F.col("referurl")).isNull(),
        "clicking": F.col("logtype") == "click",
        "ordering": F.col("pagelevelid") == ORDER_PAGE,
        "signing_in": F.col("pagelevelid") == ACCOUNT_PAGE,
        "anonymous": F.col("member").isNull(),
        "unlocated": non_empty(F.col("coordinate")).isNull(),
    }
    hits = (
        parse_hits(archive, optional=["server_time", "member"])
        .select(*derived_columns.values())
        .toDF(*derived_columns)
    )
    keys = sorted({key for pair in key_pairs for key in pair})
    return hits.groupingSets(key_pairs, *keys).agg(
        F.concat_ws(" ", *(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
            "pair"
        ),
        F.count("*").alias("hits"),
        *(F.count_if(name).alias(name) for name in _RATIO_FEATURES),
    )


def build_behaviour_features(
    pair_counts: DataFrame, entity_key: str, partner_key: str
) -> DataFrame:
    """Return one row per ``entity_key`` value, with its ``hits`` and :data:`FEATURES`.

    ``pair_counts`` is the output of :func:`count_hits_by_key_pairs` for the pairs from
    :func:`get_required_key_pairs`. ``partners`` counts the distinct ``partner_key`` values seen with the entity.
    """

    def per_minute_count(count_col: str) -> Column:
        return F.when(_matches_key_pair(entity_key, "minute"), F.col(count_col))

    minute_hits = per_minute_count("hits")
    by_entity = pair_counts.filter(F.isnotnull(entity_key)).groupBy(entity_key)
    features = by_entity.agg(
        F.sum(minute_hits).alias("hits"),
        F.sum(minute_hits).alias("volume"),
        F.count(minute_hits).alias("active_minutes"),
        F.avg(minute_hits).alias("pace"),
        F.max(minute_hits).alias("burst"),
        F.count("member").alias("accounts"),
        F.count(partner_key).alias("partners"),
        F.count("page").alias("pages"),
        *(
            (F.sum(per_minute_count(name)) / (F.sum(minute_hits) + _PRIOR_HITS)).alias(
                name
            )
            for name in _RATIO_FEATURES
        ),
    )
    return features.withColumns({name: F.log1p(name) for name in _COUNT_FEATURES})


def get_required_key_pairs(entity_key: str, partner_key: str) -> list[KeyPair]:
    """Return the key pairs whose counts :func:`build_behaviour_features` needs."""
    return [(entity_key, key) for key in ("minute", "member", "page", partner_key)]


def _matches_key_pair(*keys: str) -> Column:
    return F.col("pair") == " ".join(sorted(keys))


def compute_abuse_scores(archive: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Score every IP from 0 to 1 with a logistic regression trained on the non-holdout verdicts."""
    ip_features = materialize(
        build_behaviour_features(
            count_hits_by_key_pairs(archive, get_required_key_pairs("ip", "guid")),
            "ip",
            "guid",
        )
    )
    score = fit_logistic_regression(
        ip_features.join(verdicts.filter("NOT holdout"), "ip"), FEATURES, "abusive"
    )
    return ip_features.select("ip", "hits", score.alias("score"))


def evaluate_on_holdout(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the scores on the holdout verdicts."""
    return compute_roc_auc(scores.join(verdicts.filter("holdout"), "ip"), "abusive")


def score_device_anomalies(archive: DataFrame) -> DataFrame:
    """Compute an anomaly score for every device and identify its most anomalous feature.

    A feature's excess is its distance above the median, scaled by the distance from the median to
    the 90th percentile; attackers are too rare to shift either quantile. The score is the L2 norm
    of the excesses, so values below the median contribute nothing.
    """
    features = (*FEATURES, "address_pace")
    with temporary_tables(archive.sparkSession) as save_temp_table:
        pair_counts = materialize(
            count_hits_by_key_pairs(
                archive, [*get_required_key_pairs("guid", "ip"), ("ip", "minute")]
            )
        )
        device_features = build_behaviour_features(pair_counts, "guid", "ip").join(
            _compute_mean_ip_pace(pair_counts), "guid", "left"
        )
        device_features = save_temp_table(device_features.fillna(0, ["address_pace"]))
    quantiles = device_features.agg(
        *(F.percentile_approx(name, [0.5, 0.9]).alias(name) for name in features)
    ).first()
    excess_columns = {
        name: _scaled_excess(F.col(name), *quantiles[name] or (0, 0))
        for name in features
    }
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("excess"), F.lit(name).alias("name"))
            for name in features
        )
    )
    return device_features.withColumns(excess_columns).select(
        "guid",
        "hits",
        F.sqrt(sum(F.pow(name, 2) for name in features)).alias("score"),
        F.when(top_feature["excess"] > 0, top_feature["name"]).alias("most_unusual"),
    )


def _compute_mean_ip_pace(pair_counts: DataFrame) -> DataFrame:
    """Compute the hit-weighted mean log pace (hits per active minute) of the IPs each device uses.

    This is the only feature that detects an attacker who rotates the device id on every request.
    """
    ip_minute_counts = pair_counts.filter(_matches_key_pair("ip", "minute"))
    # Spark splits a skewed join only if both sides come straight from a shuffle, not from an aggregate.
    ip_paces = materialize(
        ip_minute_counts.groupBy("ip").agg(F.avg("hits").alias("pace"))
    )
    device_ip_counts = pair_counts.filter(_matches_key_pair("guid", "ip")).join(
        ip_paces, "ip"
    )
    return device_ip_counts.groupBy("guid").agg(
        F.expr("sum(hits * log1p(pace)) / sum(hits) AS address_pace")
    )


def _scaled_excess(value: Column, median: float, p90: float) -> Column:
    return F.greatest((value - median) / max(p90 - median, _MIN_SPREAD), F.lit(0.0))


def learn_abusive_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every IP for abuse with a model trained on analyst-labelled IPs."""
    verdicts = load_table(spark, data_dir, "ip_verdicts")
    scores = compute_abuse_scores(load_archive(spark, data_dir), verdicts)
    report("abuse_scores_on_held_out_verdicts", evaluate_on_holdout(scores, verdicts))
    return scores


def learn_unusual_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score per device, which can detect previously unseen attacks."""
    return score_device_anomalies(load_archive(spark, data_dir))
