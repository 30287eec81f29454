"""Estimate the probability that an open opportunity persists into the next bucket.

A logistic regression uses the premium's distance beyond the threshold, its rolling means and its
volatility. The baseline always predicts the base rate of the training set.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    log,
    signum,
    when,
)

from spreadscan.analytics.premium import BUCKET_SECONDS
from spreadscan.functions.prices import opportunity_sign
from spreadscan.market import THRESHOLD_PCT
from spreadscan.models.holdout import (
    DEFAULT_CUTOFF,
    RECENT_MEANS,
    Evaluation,
    evaluate,
    with_rolling_features_and_target,
)
from spreadscan.workspace import Folder, materialize

_DECISION_THRESHOLD = 0.5


def train_persistence(
    premiums: DataFrame, output: str, cutoff: datetime = DEFAULT_CUTOFF
) -> Evaluation:
    """Train on the opportunities before ``cutoff``, save a new model, and evaluate it on the rest."""
    examples = _with_features(
        materialize(
            _label_opportunity_buckets(premiums).filter(col("persisted").isNotNull()),
            "examples",
        )
    )
    label = col("persisted").cast("double")
    train_df = examples.filter(col("bucket_start") < cutoff).withColumn("label", label)
    base_rate = train_df.agg(avg("label")).first()[0]

    model, path = None, None
    if base_rate is not None:
        model = LogisticRegression(regParam=0.005, tol=1e-5).fit(train_df)
        path = (
            (Folder(premiums.sparkSession, output) / "models" / "persistence")
            .next_numbered()
            .path
        )
        model.save(path)

    scored = _score(examples.filter(col("bucket_start") >= cutoff), model)
    return evaluate(
        scored,
        path,
        label,
        col("probability"),
        baseline=lit(_DECISION_THRESHOLD if base_rate is None else base_rate),
    )


def apply_persistence(premiums: DataFrame, model_path: str) -> DataFrame:
    """Score every opportunity bucket with a saved model. ``persisted`` is null where the outcome is not known."""
    return _score(
        _with_features(_label_opportunity_buckets(premiums)),
        LogisticRegressionModel.load(model_path),
    )


def _label_opportunity_buckets(premiums: DataFrame) -> DataFrame:
    current_sign, next_sign = (
        opportunity_sign(col(name), THRESHOLD_PCT)
        for name in ("premium_pct", "later_pct")
    )
    opportunities = with_rolling_features_and_target(premiums, BUCKET_SECONDS).filter(
        current_sign != 0
    )
    return opportunities.withColumn(
        "persisted", when(col("later_pct").isNotNull(), next_sign == current_sign)
    )


def _with_features(rows: DataFrame) -> DataFrame:
    """Add ``features``, scaled by the threshold and signed so that the opportunity's direction is positive."""
    magnitude = F.abs("premium_pct") / THRESHOLD_PCT
    direction = signum("premium_pct")
    # Clip the rolling means: beyond twice the threshold, or past the opposite threshold, they add no signal.
    clipped_means = [
        greatest(lit(-1), least(lit(2), col(mean_col) * direction / THRESHOLD_PCT))
        for mean_col in RECENT_MEANS
    ]
    features = array(
        log(magnitude),
        log(magnitude - 0.95),
        *clipped_means,
        log(col("deviation_10m") / THRESHOLD_PCT + 0.05),
        1 / col("buckets_10m"),
    )
    return rows.withColumn("features", array_to_vector(features))


def _score(rows: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    if model is None:
        scored = rows.withColumn("probability", lit(_DECISION_THRESHOLD))
    else:
        scored = model.transform(rows).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(
        "symbol", "bucket_start", "premium_pct", "persisted", "probability"
    )
