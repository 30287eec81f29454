"""Analyses of historical spreads: parameter sweeps, quantiles and anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from spreadscan.analytics.spreads import (
    PAIR,
    SYMBOL_AND_PAIR,
    is_opportunity,
    nearest_matches,
    filter_valid_ticks,
    with_spreads,
)
from spreadscan.functions.prices import BREAK_EVEN_PCT, net_gain_pct
from spreadscan.functions.time import MICROS_PER_SECOND, period_index, seconds_between
from spreadscan.market import FALLBACK_USD_KRW, STANDARD_PAIRS, THRESHOLD_PCT
from spreadscan.operators.median import exact_median
from spreadscan.workspace import materialize


def tolerance_sweep(
    ticks: DataFrame,
    tolerances_seconds: Sequence[int] = (0, 1, 3, 5, 10),
    threshold_pct: float = THRESHOLD_PCT,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Compute match coverage and spread statistics per symbol and pair for each join tolerance.

    The nearest tick is the same for every tolerance that includes it, so one join at the largest tolerance is enough.
    """
    matches = nearest_matches(
        filter_valid_ticks(ticks),
        STANDARD_PAIRS,
        max(tolerances_seconds),
        keep_unmatched=True,
    )
    gap_seconds = F.abs(seconds_between("timestamp_left", "timestamp_right"))
    tolerance_metrics = [
        struct(
            lit(tolerance).alias("tolerance_seconds"),
            count_if(gap_seconds <= tolerance).alias("matches"),
            count_if((gap_seconds <= tolerance) & is_opportunity(threshold_pct)).alias(
                "opportunities"
            ),
            avg(when(gap_seconds <= tolerance, F.abs("spread_pct"))).alias(
                "avg_abs_pct"
            ),
        )
        for tolerance in tolerances_seconds
    ]
    return (
        with_spreads(matches, usd_krw)
        .groupBy(*SYMBOL_AND_PAIR)
        .agg(
            F.count("*").alias("left_ticks"),
            array(*tolerance_metrics).alias("outcomes"),
        )
        .select("*", inline("outcomes"))
        .select(
            "tolerance_seconds",
            *PAIR,
            "symbol",
            "left_ticks",
            "matches",
            "opportunities",
            "avg_abs_pct",
        )
    )


def run_fee_sweep(
    spreads: DataFrame, fees_bps: Sequence[int] = (5, 10, 25, 50)
) -> DataFrame:
    """Count the spreads per symbol and route that stay profitable with each fee (in basis points) on both trades."""
    buy_price = least("price_left_krw", "price_right_krw")
    sell_price = greatest("price_left_krw", "price_right_krw")
    fee_metrics = []
    for fee_bps in fees_bps:
        net_pct = net_gain_pct(buy_price, sell_price, fee_bps)
        profit_pct = when(net_pct > BREAK_EVEN_PCT, net_pct)
        fee_metrics.append(
            struct(
                lit(fee_bps).alias("fee_bps"),
                F.count("*").alias("matches"),
                F.count(profit_pct).alias("profitable"),
                avg(profit_pct).alias("avg_net_pct"),
            )
        )
    route_keys = ("symbol", "buy_exchange", "sell_exchange")
    per_route = (
        spreads.filter(buy_price < sell_price)
        .groupBy(*route_keys)
        .agg(array(*fee_metrics).alias("outcomes"))
    )
    return per_route.select(*route_keys, inline("outcomes"))


def spread_quantiles(spreads: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate the signed spread's quantiles per symbol and pair. Relative rank error is at most 1 / ``accuracy``."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = percentile_approx("spread_pct", list(probabilities.values()), accuracy)
    return spreads.groupBy(*SYMBOL_AND_PAIR).agg(
        F.count("*").alias("matches"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def detect_symbol_collisions(
    spreads: DataFrame, min_matches: int = 5, max_ratio: float = 2
) -> DataFrame:
    """Flag symbols whose median price ratio between two exchanges is too extreme for them to be the same asset."""
    ratio = (col("price_left_krw") / col("price_right_krw")).alias("ratio")
    medians = exact_median(
        materialize(spreads.select(*SYMBOL_AND_PAIR, ratio), "ratios"),
        SYMBOL_AND_PAIR,
        "ratio",
    )
    is_suspect = (col("count") >= min_matches) & ~col("median").between(
        1 / max_ratio, max_ratio
    )
    return medians.withColumn("suspect", is_suspect).withColumnsRenamed(
        {"count": "matches", "median": "median_ratio"}
    )


def detect_spread_anomalies(
    spreads: DataFrame,
    history_seconds: int = 600,
    min_history: int = 10,
    min_deviation_pct: float = 0.001,
    min_z_score: float = 3,
) -> DataFrame:
    """Return spreads whose absolute rolling z-score, per symbol and pair, is at least ``min_z_score``.

    The rolling window covers the ``history_seconds`` before a match and excludes the match's own timestamp.
    """
    matches = materialize(
        spreads.select("seq_left", *SYMBOL_AND_PAIR, "timestamp", "spread_pct"),
        "spreads",
    )
    timestamp_stats = matches.groupBy(*SYMBOL_AND_PAIR, "timestamp").agg(
        F.count("*").alias("n"),
        avg("spread_pct").alias("mean"),
        var_pop("spread_pct").alias("variance"),
        F.min("spread_pct").alias("lowest"),
        F.max("spread_pct").alias("highest"),
    )

    def z_score(pct_col: str) -> Column:
        return try_divide(col(pct_col) - col("history_mean"), col("history_deviation"))

    anomalous_timestamps = _with_rolling_stats(timestamp_stats, history_seconds).filter(
        (col("history_count") >= min_history)
        & (col("history_deviation") > min_deviation_pct)
        & ((z_score("highest") >= min_z_score) | (z_score("lowest") <= -min_z_score))
    )
    return (
        matches.join(anomalous_timestamps, ["timestamp", *SYMBOL_AND_PAIR])
        .select(
            *matches.columns, "history_count", z_score("spread_pct").alias("z_score")
        )
        .filter(F.abs("z_score") >= min_z_score)
    )


def _with_rolling_stats(timestamp_stats: DataFrame, window_seconds: int) -> DataFrame:
    """Add the rolling count, mean and sample standard deviation over the ``window_seconds`` before each timestamp.

    A sliding frame would be re-aggregated for every row, and subtracting cumulative sums loses precision
    after a single extreme outlier. Instead, time is split into blocks of the window length, so each window
    is a prefix of the current block plus a suffix of the previous one: two cumulative sums, never subtracted.
    """
    is_current_block = col("carried") == 0
    replicated = timestamp_stats.withColumn(
        "carried", explode(array(lit(0), lit(1)))
    ).withColumns(
        {
            "block": period_index("timestamp", window_seconds) + col("carried"),
            "offset": pmod(
                unix_micros("timestamp"), lit(window_seconds * MICROS_PER_SECOND)
            ),
        }
    )
    block_window = Window.partitionBy("block", *SYMBOL_AND_PAIR)
    # Centre the moments on the approximate median to preserve precision when a spread is large but has low variance.
    centred = replicated.withColumn(
        "centre", percentile_approx("mean", 0.5, 10).over(block_window)
    )
    n = col("n")
    delta = col("mean") - col("centre")
    moments = {
        "history_count": n,
        "sum": n * delta,
        "squares": n * (col("variance") + delta * delta),
    }

    prefix_window = block_window.orderBy("offset", "carried").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset"), desc("carried")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rolling_sums = centred.withColumns(
        {
            name: zeroifnull(F.sum(when(is_current_block, moment)).over(prefix_window))
            + zeroifnull(F.sum(when(~is_current_block, moment)).over(suffix_window))
            for name, moment in moments.items()
        }
    )
    count = col("history_count")
    mean_delta = try_divide("sum", "history_count")
    sum_squared_deviations = greatest(
        col("squares") - col("sum") * mean_delta, lit(0.0)
    )
    return rolling_sums.filter(is_current_block).select(
        *timestamp_stats.columns,
        count,
        (col("centre") + mean_delta).alias("history_mean"),
        sqrt(try_divide(sum_squared_deviations, count - 1)).alias("history_deviation"),
    )
