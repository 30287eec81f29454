"""Queries for exchange rates and currency conversion."""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.analytics import rates
from spreadscan.analytics.spreads import (
    SYMBOL_AND_PAIR,
    nearest_matches,
    filter_valid_ticks,
)
from spreadscan.jobs import rate_cache
from spreadscan.market import STANDARD_PAIRS
from spreadscan.sources.rate_service import rates_or_fallback
from spreadscan.sources.tables import read_table
from spreadscan.workspace import new_output_path


def _read_cached_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_rates")


def usd_krw_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD/KRW rate from each rate service response, or the fallback rate if it is missing."""
    return rates_or_fallback(read_table(spark, data_dir, "rate_responses"))


def refresh_rate_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fetched rates that are not yet cached to a copy of the cache, and read the copy back."""
    responses = read_table(spark, data_dir, "rate_responses")
    return rate_cache.refresh_rate_cache(
        responses, _read_cached_rates(spark, data_dir), new_output_path(spark, "rates")
    )


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cached rate for each currency pair."""
    return rates.latest_rates(_read_cached_rates(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily KRW cross rate via the shortest path of cached rates."""
    return rates.compute_cross_rates(_read_cached_rates(spark, data_dir))


def ticks_to_krw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick's price to KRW using the rate as of its timestamp."""
    converted = rates.ticks_to_krw(
        read_table(spark, data_dir, "ticks"), _read_cached_rates(spark, data_dir)
    )
    return converted.select(
        "seq", "exchange", "symbol", "timestamp", "rate_id", "usd_krw", "price_krw"
    )


def spreads_at_cached_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreads at point-in-time rates and flag those that a fixed rate would classify differently."""
    matches = nearest_matches(
        filter_valid_ticks(read_table(spark, data_dir, "ticks")), STANDARD_PAIRS
    )
    return rates.compare_with_fixed_rate(
        matches, _read_cached_rates(spark, data_dir)
    ).select(
        "seq_left",
        "seq_right",
        *SYMBOL_AND_PAIR,
        "usd_krw",
        "spread_pct",
        "fixed_rate_pct",
        "verdict_differs"
    )
