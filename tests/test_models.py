"""Tests for the models on held-out data and on synthetic series with known ground truth."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from spreadscan.analytics.premium import premium_series
from spreadscan.market import EXCHANGES
from spreadscan.models.discovery import price_discovery_shares
from spreadscan.models.forecast import apply_forecast, train_forecast
from spreadscan.models.holdout import DEFAULT_CUTOFF
from spreadscan.models.persistence import apply_persistence, train_persistence
from spreadscan.models.regimes import premium_regimes
from spreadscan.models.segments import symbol_segments
from spreadscan.plans import named_queries
from spreadscan.sources.tables import read_table
from spreadscan.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    frame,
    collect_sorted_rows,
    run_sql,
    tick,
    write_table,
)

PREMIUMS_SCHEMA = "symbol string, bucket_start timestamp, premium_pct double"
MODELS = [
    "premium_forecast",
    "opportunity_persistence_model",
    "symbol_segments",
    "premium_regimes",
    "price_discovery_shares",
]


@pytest.fixture(scope="module")
def premiums(spark, data_root):
    return materialize(
        premium_series(read_table(spark, str(data_root / "sf0.1"), "ticks")), "premiums"
    )


@pytest.fixture(scope="module")
def known(data_root):
    return {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql("premium_series", data_root / "sf0.1"))
    }


def held_out(reference_premiums, horizon_seconds):
    for (symbol, bucket_start), premium in reference_premiums.items():
        future_premium = reference_premiums.get(
            (symbol, bucket_start + timedelta(seconds=horizon_seconds))
        )
        if bucket_start >= DEFAULT_CUTOFF and future_premium is not None:
            yield symbol, bucket_start, premium, future_premium


def assert_no_lookahead_leakage(apply_model, premiums, evaluation, prediction_col):
    """Assert that the saved model reproduces a bucket's evaluation predictions using only data up to that bucket."""
    columns = ["symbol", "bucket_start", prediction_col]
    bucket_starts = collect_sorted_rows(evaluation.scored, "bucket_start")
    (as_of,) = bucket_starts[len(bucket_starts) // 2]
    expected = evaluation.scored.where(col("bucket_start") == as_of).select(columns)
    rescored = apply_model(
        premiums.where(col("bucket_start") <= as_of), evaluation.model_path
    )
    assert_same_rows(
        rescored.join(expected, columns[:2], "left_semi").select(columns), expected
    )


def test_forecast_beats_naive_baseline(premiums, known, output):
    evaluation = train_forecast(premiums, output)
    assert_same_rows(evaluation.scored.drop("forecast_pct"), held_out(known, 60))
    current, actual, forecast = np.transpose(
        collect_sorted_rows(
            evaluation.scored, "premium_pct", "actual_pct", "forecast_pct"
        )
    )
    assert evaluation.model_error == pytest.approx(np.mean((forecast - actual) ** 2))
    assert evaluation.baseline_error == pytest.approx(np.mean((current - actual) ** 2))
    assert math.sqrt(evaluation.model_error / evaluation.baseline_error) <= 0.97
    assert_no_lookahead_leakage(apply_forecast, premiums, evaluation, "forecast_pct")


def test_persistence_model_beats_training_base_rate(premiums, known, output):
    evaluation = train_persistence(premiums, output)
    expected = [
        (*row, math.copysign(1, row[2]) * future_premium >= 1)
        for *row, future_premium in held_out(known, 10)
        if abs(row[2]) >= 1
    ]
    assert_same_rows(evaluation.scored.drop("probability"), expected)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(evaluation.scored, "probability")
    )
    assert evaluation.model_error <= 0.95 * evaluation.baseline_error
    assert_no_lookahead_leakage(apply_persistence, premiums, evaluation, "probability")


@pytest.mark.parametrize(
    "train, prediction",
    [(train_forecast, "forecast_pct"), (train_persistence, "probability")],
)
@pytest.mark.parametrize(
    "cutoff",
    [at(0), at(200)],
    ids=["nothing to learn from", "a constant to learn from"],
)
def test_empty_or_constant_training_data_yields_finite_predictions(
    spark, output, train, prediction, cutoff
):
    constant_premiums = frame(
        spark, PREMIUMS_SCHEMA, [("A", at(second), 2.0) for second in range(0, 400, 10)]
    )
    predictions = collect_sorted_rows(
        train(constant_premiums, output, cutoff).scored, prediction
    )
    assert predictions and all(math.isfinite(value) for (value,) in predictions)


def test_segment_clusters_are_compact_and_converged(premiums, known):
    segments = symbol_segments(premiums).toPandas()
    bucket_counts = Counter(symbol for symbol, _ in known)
    assert dict(zip(segments.symbol, segments.buckets)) == {
        symbol: count for symbol, count in bucket_counts.items() if count >= 5
    }
    features = np.column_stack(
        [
            np.log(segments.buckets),
            segments.avg_pct,
            segments.stddev_pct,
            segments.open_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments.segment) >= 0.95
    assert (
        squared_distances[np.arange(len(segments)), segments.segment].sum()
        <= 0.7 * (features**2).sum()
    )


def test_simulated_regimes_are_recovered(spark):
    rng = random.Random(1)
    regime_specs = [
        ("calm", 0.1, 0.05, 150),
        ("lasting_premium", 1.8, 0.05, 100),
        ("dislocated", 0, 2, 30),
    ]
    true_regimes, rows = {}, []
    for symbol, sign in (("A", 1), ("B", -1)):
        buckets = [
            (name, mean, stddev)
            for name, mean, stddev, length in regime_specs * 3
            for _ in range(length)
        ]
        for bucket_index, (name, mean, stddev) in enumerate(buckets):
            if rng.random() < 0.85:
                rows.append(
                    (symbol, at(10 * bucket_index), sign * rng.gauss(mean, stddev))
                )
                true_regimes[rows[-1][:2]] = name
    actual_rows = collect_sorted_rows(
        premium_regimes(frame(spark, PREMIUMS_SCHEMA, rows))
        .where("converged")
        .drop("converged")
    )
    assert [row[:3] for row in actual_rows] == rows
    correct_counts = Counter(
        regime
        for symbol, start, _, regime, _ in actual_rows
        if true_regimes[symbol, start] == regime
    )
    assert all(
        correct_counts[name] >= 0.9 * count
        for name, count in Counter(true_regimes.values()).items()
    )
    assert all(1 / 3 <= row[-1] <= 1 for row in actual_rows)


def test_regimes_are_independent_of_hour_boundaries(spark):
    rng = random.Random(3)
    values = [
        (second, rng.gauss(0.7, 0.1))
        for second in range(0, 4 * 3_600, 10)
        if rng.random() < 0.3
    ]
    rows = [
        (str(shift), at(second + shift), value)
        for shift in (0, 1_800)
        for second, value in values
    ]
    actual_rows = collect_sorted_rows(
        premium_regimes(frame(spark, PREMIUMS_SCHEMA, rows), max_passes=1)
    )
    for original, shifted in zip(
        actual_rows[: len(values)], actual_rows[len(values) :], strict=True
    ):
        assert shifted[3:] == (original[3], pytest.approx(original[4]), False)


def simulate_lead_lag_prices(rng, leader, seconds):
    """Simulate per-second log prices by exchange: ``leader`` follows a random walk and the others lag by a second."""
    random_walk = np.cumsum([rng.gauss(0, 1e-3) for _ in range(seconds + 1)])
    return np.array(
        [
            [
                random_walk[second + (name == leader)] + rng.gauss(0, 1e-4)
                for name in EXCHANGES
            ]
            for second in range(seconds)
        ]
    )


def compute_discovery_shares(spark, log_prices_by_symbol):
    rows = [
        (
            exchange,
            math.exp(log_price) * (1 if exchange == "binance" else 1_400),
            second,
            symbol,
        )
        for symbol, series in log_prices_by_symbol.items()
        for second, log_prices in enumerate(series)
        for exchange, log_price in zip(EXCHANGES, log_prices)
        if not math.isnan(log_price)
    ]
    ticks = frame(spark, "ticks", [tick(seq, *row) for seq, row in enumerate(rows)])
    return price_discovery_shares(ticks).toPandas().set_index(["symbol", "exchange"])


def test_component_shares_match_direct_least_squares_fit(spark):
    log_prices = simulate_lead_lag_prices(random.Random(2), "upbit", 1_500)
    returns = np.diff(log_prices, axis=0)
    spreads = (log_prices[:, 1:] - log_prices[:, :1])[2:-1]
    coefficients = np.linalg.lstsq(
        np.column_stack([spreads, returns[1:-1], returns[:-2], np.ones(len(spreads))]),
        returns[2:],
    )[0]
    weights = np.cross(coefficients[0], coefficients[1])
    component_shares = compute_discovery_shares(
        spark, {"A": log_prices}
    ).component_share["A"]
    assert np.allclose(component_shares[list(EXCHANGES)], weights / weights.sum())


def test_simulated_price_leader_has_largest_share(spark):
    rng = random.Random(2)
    leaders = {"A": "binance", "B": "bithumb"}
    # At this sample size, a component share has a standard error of about 0.08.
    log_prices = {
        symbol: simulate_lead_lag_prices(rng, leader, 30_000)
        for symbol, leader in leaders.items()
    }
    shares = compute_discovery_shares(
        spark, {**log_prices, "FROZEN": np.zeros((500, 3))}
    )
    assert set(shares.reason["FROZEN"]) == {"no_variation"}
    shares = shares[shares.reason.isna()]
    assert set(shares.index.get_level_values("symbol")) == set(leaders)
    for column in ("information_share", "component_share"):
        assert np.allclose(shares[column].groupby("symbol").sum(), 1)
        assert all(
            shares[column][symbol, leader] > 0.75 for symbol, leader in leaders.items()
        )
    assert shares.information_share.between(
        shares.lowest_share, shares.highest_share
    ).all()


def test_every_market_has_shares_or_exclusion_reason(spark):
    first, second, third = EXCHANGES
    two_exchange_prices, sparse_prices, single_exchange_prices = (
        simulate_lead_lag_prices(random.Random(4), first, 3_000) for _ in range(3)
    )
    two_exchange_prices[:, 2], sparse_prices[1:, 2], single_exchange_prices[:, 1:] = (
        math.nan,
        math.nan,
        math.nan,
    )
    shares = compute_discovery_shares(
        spark,
        {
            "TWO": two_exchange_prices,
            "THIN": sparse_prices,
            "ONE": single_exchange_prices,
            "SHORT": two_exchange_prices[:20],
        },
    )
    assert shares.reason.dropna().to_dict() == {
        ("THIN", third): "not_in_model",
        ("ONE", first): "single_exchange",
        **{("SHORT", name): "too_few_observations" for name in (first, second)},
    }
    assert (
        len(shares) == 8
        and (shares.reason.isna() == shares.information_share.notna()).all()
    )
    assert all(
        shares.information_share[symbol, first] > 0.75 for symbol in ("TWO", "THIN")
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_edge_case_and_empty_ticks(spark, awkward_data, tmp_path, name):
    result = named_queries()[name](spark, str(awkward_data))
    valid_df = (
        result.where("reason IS NULL").drop("reason")
        if "reason" in result.columns
        else result
    )
    assert all(column.null_count == 0 for column in valid_df.toArrow().columns)
    write_table(tmp_path, "ticks", [])
    assert named_queries()[name](spark, str(tmp_path)).isEmpty()
