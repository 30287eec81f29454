"""Queries that model the premium and price discovery."""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.analytics.premium import premium_series
from spreadscan.models import discovery, forecast, persistence, regimes, segments
from spreadscan.sources.tables import read_table
from spreadscan.workspace import new_output_path


def _load_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return premium_series(read_table(spark, data_dir, "ticks"))


def premium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a one-minute-ahead premium forecast model, and score the held-out weeks."""
    return forecast.train_forecast(
        _load_premiums(spark, data_dir), new_output_path(spark, "forecast")
    ).scored


def opportunity_persistence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for whether an opportunity lasts ten seconds, and score the held-out weeks."""
    return persistence.train_persistence(
        _load_premiums(spark, data_dir), new_output_path(spark, "persistence")
    ).scored


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by activity and premium behaviour."""
    return segments.symbol_segments(_load_premiums(spark, data_dir))


def premium_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's ten-second intervals with a regime: calm, persistent premium or dislocated."""
    return regimes.premium_regimes(_load_premiums(spark, data_dir))


def price_discovery_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's share of price discovery per symbol."""
    return discovery.price_discovery_shares(read_table(spark, data_dir, "ticks"))
