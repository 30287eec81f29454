"""Load and restate the opportunity table, and refresh the dashboard's serving table."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, unix_micros, when

from spreadscan.analytics.opportunities import (
    build_opportunity_candidates,
    recent_opportunities,
    filter_valid_candidates,
    filter_invalid_candidates,
)
from spreadscan.analytics.rates import with_asof_rate
from spreadscan.functions.decimals import from_unscaled, divide_rounded, to_unscaled
from spreadscan.functions.time import utc_date
from spreadscan.market import BINANCE, FALLBACK_USD_KRW, THRESHOLD_PCT
from spreadscan.operators.ordered import with_row_number
from spreadscan.session import run_together
from spreadscan.sinks.catalog import (
    BY_DATE,
    OPPORTUNITIES,
    OPPORTUNITY_LOG,
    UNSTORABLE_OPPORTUNITIES,
)
from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas
from spreadscan.workspace import materialize, scratch_scope

OPPORTUNITY_HISTORY = TableSpec(
    "opportunity_history",
    f"id bigint, {schemas.OPPORTUNITY_SCHEMA}, date date",
    ("id",),
    BY_DATE,
)
RECENT_OPPORTUNITIES = TableSpec(
    "recent_opportunities",
    "symbol string, place int, id bigint, buy_exchange string, sell_exchange string, spread_krw decimal(20,2), "
    "spread_pct decimal(8,4), detected_at timestamp, copies bigint",
)

_ID_BITS_PER_BATCH = 36


def collect_tick_dates(ticks: DataFrame) -> set[date]:
    """Return the distinct UTC dates in ``ticks``."""
    return {
        day for (day,) in ticks.select(utc_date("timestamp")).distinct().collect()
    } - {None}


@scratch_scope()
def replace_opportunities(
    spreads: DataFrame,
    dates: Collection[date | str],
    output: str,
    threshold_pct: float = THRESHOLD_PCT,
) -> None:
    """Write the opportunities in ``spreads``, overwriting their date partitions and those in ``dates``.

    This leaves no stale rows when a late tick or a new rate changes a match. Rows that don't fit the table
    schema are quarantined.
    """
    spark = spreads.sparkSession
    candidates = materialize(
        build_opportunity_candidates(spreads, threshold_pct), "candidates"
    )
    run_together(
        spark,
        lambda: OPPORTUNITIES.at(spark, output).replace_partitions(
            filter_valid_candidates(candidates), covering=dates
        ),
        lambda: UNSTORABLE_OPPORTUNITIES.at(spark, output).append_missing(
            filter_invalid_candidates(candidates)
        ),
    )


@scratch_scope()
def log_opportunities(
    spreads: DataFrame, output: str, number: int, threshold_pct: float = THRESHOLD_PCT
) -> None:
    """Append the opportunities in finalized ``spreads`` to the table, and to its log as batch ``number``.

    Ids increase with the batch number, then with time within a batch. Replaying a batch is idempotent.
    """
    spark = spreads.sparkSession
    candidates = materialize(
        build_opportunity_candidates(spreads, threshold_pct), "candidates"
    )
    valid_df = filter_valid_candidates(candidates)

    def write_log() -> None:
        numbered = with_row_number(
            valid_df, [], unix_micros("detected_at"), ["seq_left", "seq_right"], "id"
        )
        log_entries = numbered.withColumn(
            "id", col("id") + (number << _ID_BITS_PER_BATCH)
        )
        OPPORTUNITY_LOG.at(spark, output).append_batch(log_entries, number)

    run_together(
        spark,
        write_log,
        lambda: OPPORTUNITIES.at(spark, output).append_missing(valid_df),
        lambda: UNSTORABLE_OPPORTUNITIES.at(spark, output).append_missing(
            filter_invalid_candidates(candidates)
        ),
    )


def publish_recent_opportunities(
    opportunities: DataFrame, output: str, count: int = 10
) -> DataFrame:
    """Overwrite the serving table with each symbol's latest opportunities and return it."""
    table = RECENT_OPPORTUNITIES.at(opportunities.sparkSession, output)
    table.replace(recent_opportunities(opportunities, count))
    return table.read()


def restate_fallback_rows(
    opportunities: DataFrame,
    rates: DataFrame,
    output: str,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Reprice opportunities stored at the fallback rate, using the actual rate as of their detection time.

    The first run seeds the history table from ``opportunities``; corrections apply to that table. Rows that
    still meet the threshold are ``updated`` and the rest are ``deleted``. Rows that predate the first cached
    rate are unchanged. Returns the repriced rows with their ``action`` and ``binance_price_krw``.
    """
    table = OPPORTUNITY_HISTORY.at(opportunities.sparkSession, output)
    table.seed(opportunities.withColumn("date", utc_date("detected_at")))
    restated = materialize(
        _reprice_opportunities(table.read(), rates, threshold_pct), "restated"
    )
    table.merge(
        restated.filter(col("action") == "updated"),
        deletes=restated.filter(col("action") == "deleted"),
    )
    return restated


def _reprice_opportunities(
    opportunities: DataFrame, rates: DataFrame, threshold_pct: float
) -> DataFrame:
    fallback_rate = lit(Decimal(FALLBACK_USD_KRW))
    is_binance_buy = col("buy_exchange") == BINANCE
    is_binance_sell = col("sell_exchange") == BINANCE
    fallback_rows = opportunities.filter(
        (col("exchange_rate") == fallback_rate) & (is_binance_buy != is_binance_sell)
    )
    with_rates = with_asof_rate(fallback_rows, "detected_at", rates).filter(
        col("rate_id").isNotNull()
    )

    def select_side(is_buy: Column, suffix: str) -> Column:
        return when(is_buy, col(f"buy_{suffix}")).otherwise(col(f"sell_{suffix}"))

    rate = col("usd_krw").cast("decimal(15,6)")
    unscaled_price = divide_rounded(
        to_unscaled(select_side(is_binance_buy, "price_krw"), 2) * to_unscaled(rate, 6),
        to_unscaled(fallback_rate, 6),
    )
    repriced = with_rates.withColumns(
        {
            "exchange_rate": rate,
            "binance_price_krw": from_unscaled(unscaled_price, 20, 2),
            "other_price_krw": select_side(is_binance_sell, "price_krw"),
            "other_exchange": select_side(is_binance_sell, "exchange"),
        }
    )

    binance_price = col("binance_price_krw")
    other_price = col("other_price_krw")
    spread = F.abs(other_price - binance_price)
    # The unscaled value of a percentage with four decimal places is the ratio times 10**6.
    spread_pct = from_unscaled(
        divide_rounded(to_unscaled(spread, 2) * 10**6, to_unscaled(binance_price, 2)),
        8,
        4,
    )
    return repriced.withColumns(
        {
            "buy_exchange": when(binance_price < other_price, BINANCE).otherwise(
                col("other_exchange")
            ),
            "sell_exchange": when(
                binance_price < other_price, col("other_exchange")
            ).otherwise(BINANCE),
            "buy_price_krw": least(binance_price, other_price),
            "sell_price_krw": greatest(binance_price, other_price),
            "spread_krw": spread.try_cast("decimal(20,2)"),
            "spread_pct": spread_pct,
        }
    ).select(
        *opportunities.columns,
        binance_price,
        when(col("spread_pct") >= threshold_pct, "updated")
        .otherwise("deleted")
        .alias("action"),
    )
