"""Plans for exchange listings, the symbol universe and subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.analytics import universe
from spreadscan.analytics.spreads import is_opportunity, standard_spreads
from spreadscan.jobs import listings
from spreadscan.sources.listings import parse_listings
from spreadscan.sources.tables import read_table
from spreadscan.workspace import new_output_path


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def _load_lookup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.build_lookup_runs(parse_listings(_read_snapshots(spark, data_dir)))


def listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tradable symbols from each successful lookup."""
    return universe.extract_listed_symbols(
        parse_listings(_read_snapshots(spark, data_dir))
    )


def common_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols listed on both Upbit and Binance in each run, flagging those in the universe."""
    return universe.common_symbols(_load_lookup_runs(spark, data_dir))


def universe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols in the listings, their intersections and the universe for each run."""
    return universe.compute_universe_stats(_load_lookup_runs(spark, data_dir))


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols added to or removed from the universe between runs, with the reason."""
    return universe.detect_universe_changes(_load_lookup_runs(spark, data_dir))


def ticks_in_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks whose market was subscribed at the time of the tick."""
    return universe.ticks_in_universe(
        read_table(spark, data_dir, "ticks"), _load_lookup_runs(spark, data_dir)
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opportunities covered by the universe and those excluded by its alphabetical cutoff."""
    opportunities = standard_spreads(read_table(spark, data_dir, "ticks")).filter(
        is_opportunity()
    )
    return universe.compute_universe_coverage(
        opportunities, _load_lookup_runs(spark, data_dir)
    )


def build_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's subscription codes for the three feeds and return the resulting table."""
    return listings.publish_subscriptions(
        _read_snapshots(spark, data_dir), new_output_path(spark, "subscriptions")
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the periods in which each symbol was tradable on each exchange and return the resulting table."""
    history = listings.update_listing_history(
        _read_snapshots(spark, data_dir), new_output_path(spark, "listings")
    )
    return history.drop("last_run_id")
