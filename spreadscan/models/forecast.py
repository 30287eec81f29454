"""Forecast each symbol's premium one minute ahead.

Premiums are mean-reverting, so a ridge regression predicts the change from the current premium and its
deviations from its rolling means. The baseline predicts no change.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from spreadscan.functions.time import add_seconds
from spreadscan.models.holdout import (
    DEFAULT_CUTOFF,
    RECENT_MEANS,
    Evaluation,
    evaluate,
    with_rolling_features_and_target,
)
from spreadscan.workspace import Folder, materialize

HORIZON_SECONDS = 60


def train_forecast(
    premiums: DataFrame, output: str, cutoff: datetime = DEFAULT_CUTOFF
) -> Evaluation:
    """Train on outcomes known before ``cutoff``, save a new model, and evaluate it on buckets from ``cutoff`` on."""
    with_target = with_rolling_features_and_target(premiums, HORIZON_SECONDS).filter(
        col("later_pct").isNotNull()
    )
    examples = _with_features(materialize(with_target, "examples"))
    train_df = examples.filter(add_seconds("bucket_start", HORIZON_SECONDS) < cutoff)

    model, path = None, None
    if not train_df.isEmpty():
        labeled_df = train_df.withColumn("label", col("later_pct") - col("premium_pct"))
        model = LinearRegression(solver="normal", regParam=0.01).fit(labeled_df)
        path = (
            (Folder(premiums.sparkSession, output) / "models" / "premium_forecast")
            .next_numbered()
            .path
        )
        model.save(path)

    scored = _predict_premiums(examples.filter(col("bucket_start") >= cutoff), model)
    return evaluate(
        scored,
        path,
        col("actual_pct"),
        col("forecast_pct"),
        baseline=col("premium_pct"),
    )


def apply_forecast(premiums: DataFrame, model_path: str) -> DataFrame:
    """Forecast every bucket with a saved model. ``actual_pct`` is null where the outcome is not known."""
    features = _with_features(
        with_rolling_features_and_target(premiums, HORIZON_SECONDS)
    )
    return _predict_premiums(features, LinearRegressionModel.load(model_path))


def _with_features(rows: DataFrame) -> DataFrame:
    premium = col("premium_pct")
    deviations = [col(mean_col) - premium for mean_col in RECENT_MEANS]
    return rows.withColumn("features", array_to_vector(array(premium, *deviations)))


def _predict_premiums(
    rows: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    predictions = (
        rows.withColumn("prediction", lit(0.0))
        if model is None
        else model.transform(rows)
    )
    return predictions.select(
        "symbol",
        "bucket_start",
        "premium_pct",
        col("later_pct").alias("actual_pct"),
        (col("premium_pct") + col("prediction")).alias("forecast_pct"),
    )
