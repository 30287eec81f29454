"""Report metrics for an analysis run. ``scope`` lists optional grouping columns, with one report per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count_if, desc, lit, zeroifnull

from spreadscan.analytics.spreads import PAIR, is_opportunity
from spreadscan.market import FALLBACK_USD_KRW, THRESHOLD_PCT, TOLERANCE_SECONDS


def tick_counts(exchanges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``total_ticks`` and the first-seen order, ``appearance``, to the output of ``get_exchange_currencies``."""
    scope_window = Window.partitionBy(*scope)
    return exchanges.select(
        *scope,
        "exchange",
        "currency",
        "first_seq",
        F.row_number().over(scope_window.orderBy("first_seq")).alias("appearance"),
        "tick_count",
        F.sum("tick_count").over(scope_window).alias("total_ticks"),
    )


def pair_stats(
    spreads: DataFrame,
    pairs: DataFrame,
    scope: Sequence[str] = (),
    **count_conditions: Column,
) -> DataFrame:
    """Compute the match count and mean signed spread per pair. Unmatched pairs get 0 and a null mean.

    Each entry in ``count_conditions`` adds a column of that name, counting the matches that satisfy it.
    """
    key_cols = [*scope, *PAIR]
    counts = [
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    ]
    stats = spreads.groupBy(*key_cols).agg(
        F.count("*").alias("matches"), avg("spread_pct").alias("avg_pct"), *counts
    )
    return pairs.join(stats, key_cols, "left").fillna(0, ["matches", *count_conditions])


def compute_pair_metrics(
    spreads: DataFrame,
    pairs: DataFrame,
    exchanges: DataFrame,
    threshold_pct: float,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Extend ``pair_stats`` with each pair's ``opportunities`` count and the tick counts of both exchanges."""
    metrics = pair_stats(
        spreads, pairs, scope, opportunities=is_opportunity(threshold_pct)
    )
    for side in ("left", "right"):
        counts = exchanges.select(*scope, "exchange", "tick_count").toDF(
            *scope, f"exchange_{side}", f"ticks_{side}"
        )
        metrics = metrics.join(counts, [*scope, f"exchange_{side}"])
    return metrics


def compute_symbol_stats(spreads: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute signed spread statistics per symbol across all pairs and matches."""
    return spreads.groupBy(*scope, "symbol").agg(
        avg("spread_pct").alias("avg_pct"),
        F.max("spread_pct").alias("max_pct"),
        F.min("spread_pct").alias("min_pct"),
        F.count("spread_pct").alias("spread_count"),
    )


def build_run_summary(
    exchanges: DataFrame,
    spreads: DataFrame,
    usd_krw: float = FALLBACK_USD_KRW,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the run settings with total matches, opportunities and ticks (from ``get_exchange_currencies``)."""
    matches = spreads.select(
        *scope,
        lit(True).alias("is_match"),
        is_opportunity(threshold_pct).alias("is_open"),
    )
    totals = (
        matches.unionByName(
            exchanges.select(*scope, "tick_count"), allowMissingColumns=True
        )
        .groupBy(*scope)
        .agg(
            zeroifnull(F.sum("tick_count")).alias("total_ticks"),
            count_if("is_match").alias("total_matches"),
            count_if("is_open").alias("total_opportunities"),
        )
    )
    return totals.select(
        *scope,
        lit(float(usd_krw)).alias("usd_krw"),
        lit(tolerance_seconds).alias("tolerance_seconds"),
        "total_ticks",
        "total_matches",
        "total_opportunities",
    )


def top_symbols(
    spreads: DataFrame, count: int = 20, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the symbols with the highest mean signed spread."""
    stats = compute_symbol_stats(spreads, scope).filter(col("spread_count") > 0)
    return _rank_top_n(stats, [desc("avg_pct"), asc("symbol")], count, scope)


def top_opportunities(
    spreads: DataFrame,
    count: int = 10,
    threshold_pct: float = THRESHOLD_PCT,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the largest absolute spreads with their buy and sell exchanges. A symbol can appear more than once."""
    candidates = spreads.filter(is_opportunity(threshold_pct)).select(
        *scope,
        *PAIR,
        "seq_left",
        "symbol",
        "buy_exchange",
        "sell_exchange",
        F.abs("spread_pct").alias("abs_spread_pct"),
        F.abs("spread_krw").alias("abs_spread_krw"),
    )
    order_by = [desc("abs_spread_pct"), *map(asc, ("symbol", *PAIR, "seq_left"))]
    return _rank_top_n(candidates, order_by, count, scope).drop(*PAIR)


def _rank_top_n(
    rows: DataFrame, order_by: Sequence[Column], count: int, scope: Sequence[str]
) -> DataFrame:
    """Return the top ``count`` rows per scope, ranked in ``place``. Each task shuffles only its local top rows."""
    if not scope:
        rows = rows.orderBy(*order_by).limit(count)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*scope).orderBy(*order_by))
        .alias("place")
    )
    return rows.select(*scope, row_number, *rows.drop(*scope).columns).filter(
        col("place") <= count
    )
