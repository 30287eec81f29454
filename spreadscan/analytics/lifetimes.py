"""Opportunity duration, decay and simulated returns after an execution delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    unix_micros,
    when,
)

from spreadscan.analytics.series import forward_fill_quotes
from spreadscan.analytics.spreads import (
    SYMBOL_AND_PAIR,
    standard_spreads,
    filter_valid_ticks,
)
from spreadscan.functions.prices import (
    BREAK_EVEN_PCT,
    net_gain_pct,
    opportunity_sign,
    percent_above,
)
from spreadscan.functions.time import seconds_between, add_seconds
from spreadscan.market import (
    EXCHANGES,
    FALLBACK_USD_KRW,
    THRESHOLD_PCT,
    TOLERANCE_SECONDS,
)
from spreadscan.operators.ordered import RANGE_COL, with_range_id


def build_opportunity_episodes(
    ticks: DataFrame,
    max_gap_seconds: int = 60,
    threshold_pct: float = THRESHOLD_PCT,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Sessionize consecutive same-direction opportunities into episodes per symbol and exchange pair.

    An episode ends at a match below the threshold, a change of direction or a gap over ``max_gap_seconds``.
    Runs are computed in parallel within time ranges. Only the first and last run of each range are then
    grouped together and merged across range boundaries.
    """
    spread_pct = col("spread_pct")
    matches = standard_spreads(ticks, tolerance_seconds, usd_krw).select(
        *SYMBOL_AND_PAIR, col("seq_left").alias("seq"), "timestamp", spread_pct
    )
    single_match_runs = with_range_id(
        matches, unix_micros("timestamp"), col("seq"), like=filter_valid_ticks(ticks)
    ).select(
        *SYMBOL_AND_PAIR,
        RANGE_COL,
        opportunity_sign(spread_pct, threshold_pct).alias("sign"),
        col("seq").alias("first_seq"),
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        lit(1).alias("matches"),
        F.abs(spread_pct).alias("peak"),
    )
    runs = _merge_adjacent_runs(
        single_match_runs, max_gap_seconds, may_continue=lit(True)
    )
    is_boundary_run = col("opens_range") | col("closes_range")
    regrouped_runs = runs.withColumn(RANGE_COL, when(~is_boundary_run, col(RANGE_COL)))
    episodes = _merge_adjacent_runs(
        regrouped_runs, max_gap_seconds, may_continue=col("opens_range")
    )
    return episodes.filter(col("sign") != 0).select(
        *SYMBOL_AND_PAIR,
        "first_seq",
        "started_at",
        "ended_at",
        "matches",
        (col("sign") * col("peak")).alias("peak_pct"),
    )


def _merge_adjacent_runs(
    runs: DataFrame, max_gap_seconds: int, may_continue: Column
) -> DataFrame:
    """Merge adjacent same-sign runs in each range if the gap is allowed and the later run meets ``may_continue``."""
    window = Window.partitionBy(RANGE_COL, *SYMBOL_AND_PAIR).orderBy(
        "started_at", "first_seq"
    )
    continues_previous = (
        may_continue
        & (lag("sign").over(window) == col("sign"))
        & (
            seconds_between(lag("ended_at").over(window), "started_at")
            <= max_gap_seconds
        )
    )
    flagged_runs = runs.withColumns(
        {
            "starts": ~continues_previous.eqNullSafe(True),
            "is_first": lag("sign").over(window).isNull(),
            "is_last": lead("sign").over(window).isNull(),
        }
    )
    run_start_seq = last(when(col("starts"), col("first_seq")), ignorenulls=True).over(
        window
    )
    return (
        flagged_runs.withColumn("first_seq", run_start_seq)
        .groupBy(RANGE_COL, *SYMBOL_AND_PAIR, "first_seq", "sign")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("matches").alias("matches"),
            F.max("peak").alias("peak"),
            bool_or("is_first").alias("opens_range"),
            bool_or("is_last").alias("closes_range"),
        )
    )


def opportunity_decay(
    ticks: DataFrame,
    delays_seconds: Sequence[int] = (3, 10, 60),
    threshold_pct: float = THRESHOLD_PCT,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Count the opportunities per symbol and pair that are still open in the same direction after each delay."""
    sign = opportunity_sign(col("spread_pct"), threshold_pct)
    opportunity_counts = (
        standard_spreads(ticks, tolerance_seconds, usd_krw)
        .filter(sign != 0)
        .groupBy(*SYMBOL_AND_PAIR, "timestamp", sign.alias("sign"))
        .count()
    )
    is_still_open = opportunity_sign(
        percent_above(col("left_krw"), col("right_krw")), threshold_pct
    ) == col("sign")
    return (
        _with_delayed_prices(
            opportunity_counts, ticks, delays_seconds, tolerance_seconds, usd_krw
        )
        .groupBy(*SYMBOL_AND_PAIR, "delay_seconds")
        .agg(
            F.sum("count").alias("opportunities"),
            F.sum(when(is_still_open, col("count")).otherwise(0)).alias("still_open"),
        )
    )


def simulate_paper_trades(
    ticks: DataFrame,
    delay_seconds: int = 5,
    fee_bps: float = 10,
    threshold_pct: float = THRESHOLD_PCT,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Simulate one trade per episode and summarize net returns by symbol and route.

    Each order fills at the latest prices ``delay_seconds`` after its episode starts, even if the
    spread has closed. Unlike a count of profitable spreads, the result includes losing trades.
    """
    episodes = build_opportunity_episodes(
        ticks,
        threshold_pct=threshold_pct,
        tolerance_seconds=tolerance_seconds,
        usd_krw=usd_krw,
    )
    orders = episodes.select(
        *SYMBOL_AND_PAIR, col("started_at").alias("timestamp"), "peak_pct"
    )

    def get_buy_sell_columns(left: str, right: str) -> tuple[Column, Column]:
        is_left_buy = col("peak_pct") < 0
        return tuple(
            when(is_left_buy, col(a)).otherwise(col(b))
            for a, b in ((left, right), (right, left))
        )

    buy_exchange, sell_exchange = get_buy_sell_columns(
        "exchange_left", "exchange_right"
    )
    net_pct = net_gain_pct(*get_buy_sell_columns("left_krw", "right_krw"), fee_bps)
    return (
        _with_delayed_prices(orders, ticks, [delay_seconds], tolerance_seconds, usd_krw)
        .groupBy(
            "symbol",
            buy_exchange.alias("buy_exchange"),
            sell_exchange.alias("sell_exchange"),
        )
        .agg(
            count("*").alias("trades"),
            count_if(net_pct > BREAK_EVEN_PCT).alias("winners"),
            avg(net_pct).alias("avg_net_pct"),
            F.min(net_pct).alias("worst_net_pct"),
        )
    )


def _with_delayed_prices(
    matches: DataFrame,
    ticks: DataFrame,
    delays_seconds: Sequence[int],
    tolerance_seconds: int,
    usd_krw: float,
) -> DataFrame:
    """Return one row per match and ``delay_seconds``, with ``left_krw`` and ``right_krw`` as of the delayed time.

    A match is only known once the tolerance has elapsed, so every delay must be at least that long. Both
    of its ticks are then in the past, which bounds the lookback needed to find each side's latest price.
    """
    if min(delays_seconds) < tolerance_seconds:
        raise ValueError("a delay can't be shorter than the tolerance")
    exploded_matches = matches.withColumn(
        "delay_seconds", explode(lit(list(delays_seconds)))
    )
    probes = exploded_matches.withColumn(
        "timestamp", add_seconds("timestamp", col("delay_seconds"))
    )
    filled_quotes = forward_fill_quotes(
        ticks, EXCHANGES, max(delays_seconds) + tolerance_seconds, usd_krw, probes
    )
    price_cols = {
        f"{side}_krw": col("quotes")[col(f"exchange_{side}")]["price_krw"]
        for side in ("left", "right")
    }
    return filled_quotes.filter(col("delay_seconds").isNotNull()).withColumns(
        price_cols
    )
