"""Tests for analytics edge cases with hand-computed results, and for the error bounds of approximate queries."""

import bisect
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from spreadscan.analytics import (
    feeds,
    lifetimes,
    opportunities,
    premium,
    reports,
    routes,
    series,
    spreads,
    studies,
)
from spreadscan.analytics.universe import build_lookup_runs, compute_universe_coverage
from spreadscan.plans import named_queries
from spreadscan.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    frame,
    collect_sorted_rows,
    run_sql,
    tick,
)

PREMIUMS_SCHEMA = "symbol string, bucket_start timestamp, premium_pct double"
DOMESTIC_PAIRS = [("upbit", "bithumb")]


def make_domestic_ticks(spark, price_pairs, seconds_apart=10):
    """Create an upbit tick (``seq`` starting at 0) and a simultaneous bithumb tick for each price pair."""
    rows = []
    for seq, (left_price, right_price) in enumerate(price_pairs):
        second = seq * seconds_apart
        rows += [
            tick(seq, "upbit", left_price, second),
            tick(10**6 + seq, "bithumb", right_price, second),
        ]
    return frame(spark, "ticks", rows)


def test_exchange_pairs_use_first_seen_currency_and_arrival_order(spark):
    exchange_currencies = [
        ("b", "KRW"),
        ("u1", "USDT"),
        ("a", "KRW"),
        ("u2", "USDT"),
        ("e", "EUR"),
        ("n", None),
        ("n", "KRW"),
        ("b", "USDT"),
    ]
    ticks = frame(
        spark,
        "ticks",
        [
            (seq, name, "A", 1.0, currency, at(-seq * 60))
            for seq, (name, currency) in enumerate(exchange_currencies)
        ],
    )
    pairs = spreads.get_exchange_pairs(ticks)
    cross_currency_pairs = [
        (left, right, "cross_currency") for left in "ab" for right in ("u1", "u2")
    ]
    stats = reports.pair_stats(spreads.detect_spreads(ticks), pairs)
    assert_same_rows(
        stats,
        [(*pair, 0, None) for pair in [*cross_currency_pairs, ("b", "a", "domestic")]],
    )


def test_nearest_match_with_missing_price_does_not_fall_back_to_second_nearest(spark):
    ticks = [
        tick(1, "upbit", 1.0, 0),
        tick(2, "bithumb", math.nan, 1),
        tick(3, "bithumb", 1.0, 2),
        tick(4, "upbit", None, 5),
    ]
    matches = spreads.nearest_matches(frame(spark, "ticks", ticks), DOMESTIC_PAIRS)
    assert collect_sorted_rows(matches, "seq_left", "seq_right") == [(4, 3)]


def test_spread_direction_and_threshold(spark):
    ticks = make_domestic_ticks(
        spark,
        [
            (101.0, 100.0),
            (99.0, 100.0),
            (100.99, 100.0),
            (100.0, 100.0),
            (5.0, 0.0),
            (None, 1.0),
        ],
    )
    result = spreads.detect_spreads(ticks).select(
        "seq_left", "spread_pct", "buy_exchange", spreads.is_opportunity()
    )
    assert_same_rows(
        result.fillna(-7.0).fillna(False),
        [
            (0, 1.0, "bithumb", True),
            (1, -1.0, "upbit", True),
            (2, 0.99, "bithumb", False),
            (3, 0.0, "bithumb", False),
            (4, -7.0, "bithumb", False),
            (5, -7.0, "bithumb", False),
        ],
    )


def test_tolerance_rate_and_pairs_are_configurable(spark):
    ticks = frame(
        spark, "ticks", [tick(1, "upbit", 3_000.0, 0), tick(2, "binance", 1.0, 7)]
    )
    result = spreads.detect_spreads(
        ticks, tolerance_seconds=7, usd_krw=1_500, pairs=[("binance", "upbit")]
    )
    assert collect_sorted_rows(
        result, "exchange_left", "price_left_krw", "spread_pct"
    ) == [("binance", 1_500.0, -50.0)]
    assert spreads.detect_spreads(ticks).isEmpty()


def test_candidates_round_decimal_representation_and_report_overflow_reason(spark):
    ticks = make_domestic_ticks(spark, [(1.005, 2.675), (101.0, 1.0), (2e18, 1.9e18)])
    candidates = opportunities.build_opportunity_candidates(
        spreads.detect_spreads(ticks)
    )
    assert collect_sorted_rows(
        opportunities.filter_valid_candidates(candidates),
        "buy_price_krw",
        "sell_price_krw",
    ) == [(Decimal("1.01"), Decimal("2.68"))]
    assert collect_sorted_rows(
        opportunities.filter_invalid_candidates(candidates), "seq_left", "reason"
    ) == [
        (1, "spread_pct_overflow"),
        (2, "buy_price_krw_overflow"),
    ]


def test_price_changes_drops_only_consecutive_duplicates(spark):
    prices = [1.0, 1.0, None, math.nan, 1.0, 2.0, 1.0, 0.0, -0.0]
    changes = feeds.price_changes(
        frame(
            spark,
            "ticks",
            [tick(seq, "upbit", price, -seq) for seq, price in enumerate(prices)],
        )
    )
    assert collect_sorted_rows(changes, "seq") == [(0,), (5,), (6,), (7,)]
    assert_same_rows(feeds.price_changes(changes), changes)


def test_episode_spans_ranges_and_ends_on_low_spread_reversal_or_time_gap(spark):
    left_prices = [102.0] * 500 + [100.5] + [103.0, 104.0] + [97.0]
    episodes = lifetimes.build_opportunity_episodes(
        make_domestic_ticks(
            spark, [(price, 100.0) for price in left_prices], seconds_apart=60
        )
    )
    assert_same_rows(
        episodes.select("first_seq", "matches", "peak_pct"),
        [(0, 500, 2.0), (501, 2, 4.0), (503, 1, -3.0)],
    )
    assert (
        lifetimes.build_opportunity_episodes(
            make_domestic_ticks(spark, [(102.0, 100.0)] * 3, seconds_apart=61)
        ).count()
        == 3
    )


def test_decay_rejects_delays_within_tolerance(spark):
    with pytest.raises(ValueError):
        lifetimes.opportunity_decay(frame(spark, "ticks", []), delays_seconds=[1])


def test_extreme_outlier_does_not_degrade_precision_of_later_z_scores(spark):
    stable_prices = [100 + 0.01 * (i % 2) for i in range(70)]
    ticks = make_domestic_ticks(
        spark, [(price, 100.0) for price in [1e12, *stable_prices, 100.1]]
    )
    anomalies = studies.detect_spread_anomalies(spreads.standard_spreads(ticks))
    assert_same_rows(
        anomalies.select("seq_left", "history_count", "z_score"),
        [(71, 60, 0.095 / (0.005 * math.sqrt(60 / 59)))],
    )


def test_best_route_breaks_ties_by_exchange_name(spark):
    ticks = frame(
        spark, "ticks", [tick(seq, name, 5.0, 0) for seq, name in enumerate("cab")]
    )
    assert collect_sorted_rows(
        routes.best_route(ticks), "quotes", "buy_exchange", "sell_exchange", "gain_pct"
    ) == [(3, "a", "b", 0.0)]


def test_price_grid_forward_fill_expires_at_max_age(spark):
    ticks = frame(
        spark, "ticks", [tick(1, "upbit", 7.0, 0), tick(2, "binance", 1.0, 0.5)]
    )
    assert collect_sorted_rows(
        series.build_price_grid(ticks).fillna(0),
        "grid_time",
        "upbit_krw",
        "binance_krw",
    ) == [
        (at(0), 7, 0),
        (at(10), 7, 1370),
        (at(20), 7, 1370),
        (at(30), 0, 1370),
    ]


def test_time_weighted_premium_splits_intervals_at_midnight(spark):
    ticks = frame(
        spark,
        "ticks",
        [
            tick(1, "binance", 1.0, -20),
            tick(2, "upbit", 1370 * 1.5, -5),
            tick(3, "upbit", 1370.0, 4),
        ],
    )
    daily_premiums = premium.compute_time_weighted_premium(ticks).drop("symbol")
    assert_same_rows(
        daily_premiums,
        [(at(-1).date(), 5.0, 5.0, 50.0), (at(0).date(), 10.0, 4.0, 20.0)],
    )


def test_paper_trades_include_spreads_that_closed_before_fill(spark):
    lasting_spread_ticks = [tick(1, "upbit", 103.0, 0), tick(2, "bithumb", 100.0, 0)]
    closing_spread_ticks = [
        tick(3, "upbit", 102.0, 600),
        tick(4, "bithumb", 100.0, 600),
        tick(5, "bithumb", 104.0, 604),
    ]
    profit_pct, loss_pct = (
        100 * (sell * 0.999 / (buy * 1.001) - 1)
        for buy, sell in ((100, 103), (104, 102))
    )
    trades = lifetimes.simulate_paper_trades(
        frame(spark, "ticks", lasting_spread_ticks + closing_spread_ticks)
    )
    assert_same_rows(
        trades,
        [("AAA", "bithumb", "upbit", 2, 1, (profit_pct + loss_pct) / 2, loss_pct)],
    )


def test_coverage_uses_lookup_run_as_of_event_time(spark):
    lookups = [
        (1, "upbit", at(10), ["A", "B", "C"]),
        (1, "binance", at(10), ["A", "B"]),
    ]
    listings = frame(
        spark,
        "run_id bigint, exchange string, fetched_at timestamp, symbols array<string>",
        lookups,
    )
    rows = [
        ("A", at(9), 1.0),
        ("A", at(10), 2.0),
        ("A", at(11), -4.0),
        ("B", at(11), 5.0),
        ("C", at(11), 6.0),
    ]
    opportunities_df = frame(
        spark,
        "symbol string, timestamp timestamp, spread_pct double",
        [*rows, ("D", at(11), 8.0)],
    )
    assert collect_sorted_rows(
        compute_universe_coverage(
            opportunities_df, build_lookup_runs(listings, limit=1)
        ).drop("date")
    ) == [
        ("cut", 1, 1, 5),
        ("in_universe", 1, 2, 3),
        ("no_run", 1, 1, 1),
        ("not_common", 2, 2, 7),
    ]


def test_exchanges_without_legs_do_not_add_cycle_search_iterations(spark):
    prices = [
        ("a", "X", 1),
        ("b", "X", 2),
        ("b", "Y", 1),
        ("c", "Y", 2),
        ("c", "Z", 1),
        ("a", "Z", 2),
    ]
    ticks = [
        tick(seq, exchange, float(price), 0, symbol)
        for seq, (exchange, symbol, price) in enumerate(prices)
    ]
    null_price_ticks = [tick(10 + n, f"junk{n}", None, 0) for n in range(100)]
    baseline_cycles, noisy_cycles = (
        routes.round_trip_cycles(frame(spark, "ticks", rows))
        for rows in (ticks, ticks + null_price_ticks)
    )
    assert (
        collect_sorted_rows(baseline_cycles)
        == collect_sorted_rows(noisy_cycles)
        == [(at(0), "a>b>c>a", "X>Y>Z", 3, 8)]
    )
    assert len({file.rpartition("/")[0] for file in noisy_cycles.inputFiles()}) == 2


@pytest.mark.parametrize("weight", [0.2, 0.001])
def test_smoothing_matches_sequential_ewma_on_long_sparse_series(spark, weight):
    rng = random.Random(1)
    seconds = [*range(0, 7_200, 10), *range(7_200, 500 * 3_600, 3_600)]
    rows = []
    expected = []
    ewma = None
    is_active = False
    for second in seconds:
        value = rng.gauss(0.7, 1)
        ewma = value if ewma is None else weight * value + (1 - weight) * ewma
        is_active = abs(ewma) >= 1 or (is_active and abs(ewma) >= 0.5)
        rows.append(("A", at(second), value))
        expected.append((*rows[-1], ewma, is_active))
    assert_same_rows(
        premium.with_smoothed_premium(frame(spark, PREMIUMS_SCHEMA, rows), weight),
        expected,
    )


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_data, data_root):
    return str(awkward_data if request.param == "awkward" else data_root / "sf0.01")


def sorted_groups(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_quantile(sorted_values, estimate, quantile):
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    tolerance = 0.01 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_spread_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = sorted_groups(
        collect_sorted_rows(
            run_sql("standard_spreads", data_dir),
            *spreads.SYMBOL_AND_PAIR,
            "spread_pct",
        )
    )
    actual_rows = collect_sorted_rows(
        named_queries()["spread_quantiles"](spark, data_dir)
    )
    assert {row[:3]: row[3] for row in actual_rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual_rows:
        for estimate, quantile in zip(row[4:], (0.05, 0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(groups[row[:3]], estimate, quantile)


def test_weekly_distinct_price_estimate_does_not_double_count(spark):
    ticks = [tick(seq, "upbit", 1.0 + seq % 30_000, seq * 4) for seq in range(60_000)]
    weekly_row = (
        series.estimate_distinct_prices(frame(spark, "ticks", ticks))
        .filter("resolution = 'week'")
        .first()
    )
    assert weekly_row.tick_count == 60_000 and weekly_row.price_levels == pytest.approx(
        30_000, rel=0.05
    )


def test_sampling_selects_ten_percent_of_whole_minutes_deterministically(
    spark, data_dir
):
    def count_ticks_per_minute(rows):
        return Counter(
            (symbol, time.timestamp() // 60)
            for symbol, time in collect_sorted_rows(rows, "symbol", "timestamp")
        )

    ticks = read_table(spark, data_dir, "ticks")
    sample = named_queries()["sample_tick_minutes"](spark, data_dir)
    all_minutes = count_ticks_per_minute(ticks.dropna(subset=["symbol", "timestamp"]))
    sampled_minutes = count_ticks_per_minute(sample)
    assert all(all_minutes[key] == count for key, count in sampled_minutes.items())
    total_by_symbol, sampled_by_symbol = (
        Counter(symbol for symbol, _ in minutes)
        for minutes in (all_minutes, sampled_minutes)
    )
    for total, sampled in [
        (len(all_minutes), len(sampled_minutes)),
        *(
            (total_by_symbol[symbol], sampled_by_symbol[symbol])
            for symbol in total_by_symbol
        ),
    ]:
        assert abs(sampled - 0.1 * total) <= 1.5 * math.sqrt(total) + 3
    assert collect_sorted_rows(
        feeds.sample_tick_minutes(ticks.repartition(5)), "seq"
    ) == collect_sorted_rows(sample, "seq")
