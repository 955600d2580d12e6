"""Training and evaluation of binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.operators.running import (
    with_ordered_chunks,
    total,
    with_preceding_aggregates,
)
from clickwake.scratch import materialize_with_metric, temporary_tables


def fit_logistic_regression(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float = 0.01,
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the features.

    The problem is convex, so the model does not depend on how the examples are ordered or
    partitioned. Returns a constant 0.5 unless both classes are present.
    """
    with temporary_tables(examples.sparkSession):
        labelled = examples.select(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        )
        labelled, positive_rate = materialize_with_metric(labelled, F.avg("label"))
        if positive_rate in (None, 0, 1):
            return F.lit(0.5)
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(labelled)
        model = LogisticRegression(regParam=regularization, tol=1e-5).fit(vectors)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def compute_roc_auc(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the exact ROC AUC of ``score``.

    Ties count as one half. ``auc`` is null unless both classes are present.
    """
    is_positive = F.col(label_col).cast("boolean")
    by_score = predictions.groupBy("score").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    ranked = with_preceding_aggregates(
        with_ordered_chunks(by_score, [], ["score"]), [], beaten=total("negatives")
    )
    return ranked.selectExpr(
        "zeroifnull(sum(positives)) AS positives",
        "zeroifnull(sum(negatives)) AS negatives",
        "try_divide(sum(positives * (beaten + negatives / 2)), sum(double(positives)) * sum(negatives)) AS auc",
    )
