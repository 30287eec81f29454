"""Queries for matches and spreads over the tick history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spreadscan.analytics import lifetimes, reports, routes, studies
from spreadscan.analytics import spreads as core
from spreadscan.functions.time import seconds_between
from spreadscan.jobs import late_ticks
from spreadscan.market import BITHUMB, UPBIT
from spreadscan.sinks import csv
from spreadscan.sources import schemas
from spreadscan.sources.tables import read_table
from spreadscan.workspace import materialize, new_output_path

_MATCH_KEYS = ("seq_left", "seq_right")


def _load_detected_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.detect_spreads(read_table(spark, data_dir, "ticks"))


def _load_standard_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.standard_spreads(read_table(spark, data_dir, "ticks"))


def detect_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tick to the nearest tick on each paired exchange, and compute the spread and trade direction."""
    return _load_detected_spreads(spark, data_dir).select(
        *_MATCH_KEYS, *schemas.SPREAD_FIELDS
    )


def opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with an absolute spread of at least 1%."""
    opportunity_rows = (
        _load_detected_spreads(spark, data_dir)
        .filter(core.is_opportunity())
        .withColumn("abs_spread_pct", F.abs("spread_pct"))
    )
    return opportunity_rows.select(
        *_MATCH_KEYS,
        "symbol",
        "buy_exchange",
        "sell_exchange",
        "spread_krw",
        "spread_pct",
        "abs_spread_pct",
        "timestamp",
    )


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each Bithumb tick to the nearest Upbit tick for the same symbol within five seconds."""
    matches = core.nearest_matches(
        read_table(spark, data_dir, "ticks"), [(BITHUMB, UPBIT)], tolerance_seconds=5
    )
    return matches.select(
        *_MATCH_KEYS,
        "symbol",
        "timestamp_left",
        "timestamp_right",
        "price_left",
        "price_right",
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all same-symbol ticks on paired exchanges within three seconds of each other, not just the nearest."""
    ticks = read_table(spark, data_dir, "ticks")
    return core.interval_matches(
        ticks, core.collect_pairs_if_small(core.get_exchange_pairs(ticks))
    ).select(
        *_MATCH_KEYS,
        *core.SYMBOL_AND_PAIR,
        col("timestamp_left").alias("timestamp"),
        seconds_between("timestamp_left", "timestamp_right").alias("gap_seconds"),
        "price_left",
        "price_right",
    )


def tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per exchange and in total, with each exchange's currency and first-seen order."""
    return reports.tick_counts(
        core.get_exchange_currencies(read_table(spark, data_dir, "ticks"))
    )


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count and mean spread per exchange pair, including pairs with no matches."""
    ticks = read_table(spark, data_dir, "ticks")
    pairs = materialize(core.get_exchange_pairs(ticks), "pairs")
    return reports.pair_stats(core.detect_spreads(ticks, pairs=pairs), pairs)


def symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and count of signed spreads per symbol."""
    return reports.compute_symbol_stats(_load_detected_spreads(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row with the rate, the tolerance and the tick, match and opportunity counts."""
    ticks = read_table(spark, data_dir, "ticks")
    return reports.build_run_summary(
        core.get_exchange_currencies(ticks), core.detect_spreads(ticks)
    )


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 symbols by mean signed spread."""
    return reports.top_symbols(_load_detected_spreads(spark, data_dir))


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten widest spreads with their buy and sell exchanges."""
    return reports.top_opportunities(_load_detected_spreads(spark, data_dir))


def write_spreads_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all matches as CSV, and read the files back."""
    path = new_output_path(spark, "spreads")
    csv.write_spreads_csv(materialize(detect_spreads(spark, data_dir), "spreads"), path)
    return csv.read_written_csv(spark, path, schemas.SPREAD_SCHEMA)


def merge_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spread table from on-time ticks, merge in late-arriving ticks, and return the corrections."""
    output_path = new_output_path(spark, "late_ticks")
    ticks = materialize(
        late_ticks.with_late_flag(read_table(spark, data_dir, "ticks")), "ticks"
    )
    late_ticks.write_spread_history(ticks.filter(~col("is_late")), output_path)
    corrections = late_ticks.merge_late_ticks(
        ticks, ticks.filter("is_late"), output_path
    )
    return corrections.select(
        "seq_left",
        "exchange_right",
        "symbol",
        "action",
        "old_seq_right",
        "seq_right",
        "spread_pct",
    )


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match coverage and spreads at tolerances of 0, 1, 3, 5 and 10 seconds."""
    return studies.tolerance_sweep(read_table(spark, data_dir, "ticks"))


def fee_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable spreads per symbol and route at fees of 5, 10, 25 and 50 basis points."""
    return studies.run_fee_sweep(_load_standard_spreads(spark, data_dir))


def spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate spread quantiles per symbol and pair, for tuning thresholds."""
    return studies.spread_quantiles(_load_standard_spreads(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price ratio per symbol and pair, flagging symbols that refer to different assets."""
    return studies.detect_symbol_collisions(_load_standard_spreads(spark, data_dir))


def spread_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spreads at least three standard deviations from their trailing ten-minute mean."""
    return studies.detect_spread_anomalies(_load_standard_spreads(spark, data_dir))


def opportunity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive opportunities into episodes, each with a start, end and peak."""
    return lifetimes.build_opportunity_episodes(read_table(spark, data_dir, "ticks"))


def opportunity_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the opportunities still open after 3, 10 and 60 seconds."""
    return lifetimes.opportunity_decay(read_table(spark, data_dir, "ticks"))


def paper_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one trade per episode with a five-second fill delay, and return the result net of fees."""
    return lifetimes.simulate_paper_trades(read_table(spark, data_dir, "ticks"))


def best_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced exchange for each symbol and second with ticks."""
    return routes.best_route(read_table(spark, data_dir, "ticks"))


def round_trip_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-exchange arbitrage cycles that gain more than 1% without currency conversion."""
    return routes.round_trip_cycles(read_table(spark, data_dir, "ticks"))
