"""Plans for the opportunity table, the daily stats table and the outputs derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from spreadscan.analytics import opportunities as summaries
from spreadscan.analytics.spreads import detect_spreads
from spreadscan.jobs import daily, index, opportunities, warehouse
from spreadscan.jobs.backfill import backfill
from spreadscan.operators.ordered import with_row_number
from spreadscan.sinks.catalog import OPPORTUNITIES
from spreadscan.sources.tables import read_table
from spreadscan.workspace import new_output_path


def _read_stored_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_opportunities")


def gold_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the opportunity table from the tick history and return it."""
    output = new_output_path(spark, "opportunities")
    opportunities.replace_opportunities(
        detect_spreads(read_table(spark, data_dir, "ticks")), (), output
    )
    return OPPORTUNITIES.at(spark, output).read().drop("date")


def backfill_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tick, opportunity and daily stats tables from raw frames and return the daily stats."""
    return backfill(
        read_table(spark, data_dir, "feed_frames"), new_output_path(spark, "backfill")
    ).drop("id")


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rate cache, opportunity table and daily stats table in order and return the daily stats."""
    input_tables = ("ticks", "rate_responses", "exchange_rates", "stored_daily_stats")
    stats = warehouse.write_tables(
        *[read_table(spark, data_dir, name) for name in input_tables],
        new_output_path(spark, "tables"),
    )
    return stats.drop("id", "action")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, min and max stats for the stored opportunities per symbol and UTC day."""
    return summaries.daily_stats(_read_stored_opportunities(spark, data_dir))


def upsert_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored opportunities' daily stats into a copy of the daily stats table and return it."""
    existing_stats = read_table(spark, data_dir, "stored_daily_stats")
    merged = daily.upsert_daily_stats(
        _read_stored_opportunities(spark, data_dir),
        existing_stats,
        new_output_path(spark, "daily"),
    )
    return merged.withColumn("stored_id", col("id")).drop("id")


def restate_fallback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate rows that used the fallback rate in a copy of the stored opportunities and return the changes."""
    rates = read_table(spark, data_dir, "exchange_rates")
    restated = opportunities.restate_fallback_rows(
        _read_stored_opportunities(spark, data_dir),
        rates,
        new_output_path(spark, "restatement"),
    )
    is_updated = col("action") == "updated"
    return restated.select(
        "id",
        "action",
        col("exchange_rate").alias("new_rate"),
        "binance_price_krw",
        *[
            when(is_updated, col(name)).alias(name)
            for name in (*summaries.ROUTE, "spread_pct")
        ],
    )


def recent_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's ten latest opportunities to the serving table and return it."""
    return opportunities.publish_recent_opportunities(
        _read_stored_opportunities(spark, data_dir), new_output_path(spark, "serving")
    )


def index_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup-optimized copy of the stored opportunities and return it with row numbers per date and symbol."""
    indexed = index.index_opportunities(
        _read_stored_opportunities(spark, data_dir), new_output_path(spark, "index")
    )
    numbered = with_row_number(
        indexed, ["date", "symbol"], unix_micros("detected_at"), ["id"], "place"
    )
    leading_columns = ["id", "date", "symbol", "place"]
    return numbered.select(*leading_columns, *numbered.drop(*leading_columns).columns)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate opportunities by symbol, route and hour of day, including all subtotals."""
    return summaries.summarize_routes(_read_stored_opportunities(spark, data_dir))


def rolling_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling seven-day opportunity stats and its rank on each date."""
    return summaries.compute_rolling_weekly_stats(
        _read_stored_opportunities(spark, data_dir)
    )
