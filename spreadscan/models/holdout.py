"""Shared helpers for the predictive models: leakage-free rolling features and time-based holdout evaluation."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, first, stddev_pop, unix_seconds

from spreadscan.functions.time import DAY
from spreadscan.operators.blocks import (
    BLOCK_COL,
    is_primary_block,
    with_overlapping_blocks,
)

log = logging.getLogger(__name__)

# Train/test split: models train on data before this timestamp and are evaluated on the rest.
DEFAULT_CUTOFF = datetime(2026, 3, 2, tzinfo=UTC)

RECENT_MEANS = {"mean_30s": 30, "mean_2m": 120, "mean_10m": 600}


@dataclass(frozen=True)
class Evaluation:
    """The scored holdout set and its mean squared errors, which are None if the set is empty.

    If there was no training data, ``model_path`` is None and the predictions fall back to the baseline.
    """

    scored: DataFrame
    model_path: str | None
    model_error: float | None
    baseline_error: float | None


def with_rolling_features_and_target(
    premiums: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Add rolling statistics and the target ``later_pct``, the premium at the horizon, to a ``premium_series``.

    The rolling windows end at the current bucket, inclusive. ``later_pct`` is null if the target bucket is empty.
    """
    max_lookback = max(RECENT_MEANS.values())
    window = Window.partitionBy(BLOCK_COL, "symbol").orderBy("second")
    columns = {
        name: avg("premium_pct").over(window.rangeBetween(-lookback, 0))
        for name, lookback in RECENT_MEANS.items()
    }
    columns["deviation_10m"] = stddev_pop("premium_pct").over(
        window.rangeBetween(-max_lookback, 0)
    )
    columns["buckets_10m"] = count("*").over(window.rangeBetween(-max_lookback, 0))
    columns["later_pct"] = first("premium_pct").over(
        window.rangeBetween(horizon_seconds, horizon_seconds)
    )
    return (
        with_overlapping_blocks(
            premiums,
            "bucket_start",
            DAY,
            look_back=max_lookback,
            look_ahead=horizon_seconds,
        )
        .withColumn("second", unix_seconds("bucket_start"))
        .withColumns(columns)
        .filter(is_primary_block("bucket_start", DAY))
        .drop(BLOCK_COL, "second")
    )


def evaluate(
    scored: DataFrame,
    model_path: str | None,
    label: Column,
    prediction: Column,
    baseline: Column,
) -> Evaluation:
    errors = scored.agg(
        *[avg((estimate - label) ** 2) for estimate in (prediction, baseline)]
    ).first()
    log.info(
        "%s: held-out mean squared error %s, baseline %s",
        model_path or "no training data",
        *errors
    )
    return Evaluation(scored, model_path, *errors)
