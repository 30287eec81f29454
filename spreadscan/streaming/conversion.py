"""Convert streaming ticks to KRW using a stream of exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from spreadscan.analytics.rates import ticks_to_krw, filter_usd_krw_rates
from spreadscan.analytics.spreads import filter_valid_ticks
from spreadscan.functions.time import HOUR, period_index
from spreadscan.market import KRW
from spreadscan.sinks.catalog import BY_HOUR
from spreadscan.sinks.table import Table, TableSpec
from spreadscan.sources import schemas
from spreadscan.streaming.runtime import EVERY_MINUTE, Stage, StreamJob, StreamSettings

KRW_TICKS = TableSpec(
    "krw_ticks",
    f"{schemas.SEQUENCED_TICK_SCHEMA}, rate_id bigint, usd_krw double, price_krw double, hour bigint",
    ("seq",),
    BY_HOUR,
)
RECEIVED_RATES = TableSpec("received_rates", schemas.INPUT_TABLES["exchange_rates"])


def start_krw_conversion(
    ticks: DataFrame,
    rates: DataFrame,
    output: str,
    settings: StreamSettings = EVERY_MINUTE,
) -> StreamJob:
    """Maintain a table of valid non-KRW ticks, converted at the rate as of each tick's event time.

    Rates arrive only about hourly, so ticks are converted immediately with the rates received so far.
    A late-arriving rate reprices the ticks it applies to. The table is partitioned by hour, and only
    the affected partitions are rewritten.
    """
    non_krw_ticks = filter_valid_ticks(ticks).filter(~col("currency").eqNullSafe(KRW))
    ticks_and_rates = non_krw_ticks.unionByName(
        filter_usd_krw_rates(rates), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ticks_table = KRW_TICKS.at(spark, output)
        rates_table = RECEIVED_RATES.at(spark, output)
        ticks_table.recover()
        new_rates = batch.filter(col("id").isNotNull())
        if not new_rates.isEmpty():
            rates_table.append_batch(new_rates, batch_id)
            _reprice_affected_ticks(ticks_table, rates_table.read(), new_rates)
        new_ticks = batch.filter(col("seq").isNotNull()).select(*schemas.TICK_COLUMNS)
        ticks_table.append_missing(_convert_to_krw(new_ticks, rates_table.read()))

    return Stage(ticks.sparkSession, output, "ticks_to_krw", settings).for_each_batch(
        ticks_and_rates, process_batch
    )


def _convert_to_krw(ticks: DataFrame, rates: DataFrame) -> DataFrame:
    return ticks_to_krw(ticks, rates).withColumn(
        "hour", period_index("timestamp", HOUR)
    )


def _reprice_affected_ticks(
    ticks_table: Table, rates: DataFrame, new_rates: DataFrame
) -> None:
    """Reprice stored ticks from the earliest new rate up to the first valid rate after the latest new one."""
    if ticks_table.is_new():
        return
    hour = period_index("fetched_at", HOUR)
    fetched_micros = unix_micros("fetched_at")
    first_hour, max_fetched_micros = new_rates.agg(
        F.min(hour), F.max(fetched_micros)
    ).first()
    (last_hour,) = (
        rates.filter((fetched_micros > max_fetched_micros) & (col("rate") > 0))
        .agg(F.min(hour))
        .first()
    )
    stored_hours = map(int, ticks_table.partitions())
    candidates = ticks_table.read(
        [
            h
            for h in stored_hours
            if first_hour <= h and (last_hour is None or h <= last_hour)
        ]
    )
    repriced = _convert_to_krw(
        candidates.select(*schemas.TICK_COLUMNS, col("rate_id").alias("old_rate_id")),
        rates,
    )
    ticks_table.merge(repriced.filter(~col("rate_id").eqNullSafe(col("old_rate_id"))))
