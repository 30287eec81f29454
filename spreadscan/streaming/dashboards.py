"""Tables for live dashboards. Each is upserted after every micro-batch, so late data is never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from spreadscan.analytics.feeds import MARKET
from spreadscan.analytics.opportunities import daily_stats
from spreadscan.analytics.spreads import (
    SYMBOL_AND_PAIR,
    is_opportunity,
    recompute_affected_spreads,
    standard_spreads,
    filter_valid_ticks,
)
from spreadscan.functions.prices import percent_above, tick_price_krw
from spreadscan.functions.time import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
)
from spreadscan.market import (
    BINANCE,
    FALLBACK_USD_KRW,
    THRESHOLD_PCT,
    TOLERANCE_SECONDS,
)
from spreadscan.sinks.catalog import BY_DATE, BY_HOUR
from spreadscan.sinks.table import Table, TableSpec
from spreadscan.sources import schemas
from spreadscan.streaming.runtime import EVERY_MINUTE, Stage, StreamJob, StreamSettings

PRICE_BOARD = TableSpec(
    "price_board",
    "exchange string, symbol string, seq bigint, timestamp timestamp, price double, price_krw double, "
    "updates bigint, premium_pct double, shard int",
    key=MARKET,
    partition_by=("shard",),
)
LOCAL_DAILY_STATS = TableSpec(
    "local_daily_stats", schemas.DAILY_STATS_SCHEMA, ("symbol", "date"), BY_DATE
)
SPREAD_CANDLES = TableSpec(
    "spread_candles",
    "symbol string, exchange_left string, exchange_right string, minute_start timestamp, open_pct double, "
    "high_pct double, low_pct double, close_pct double, matches bigint, opportunities bigint, hour bigint",
    key=(*SYMBOL_AND_PAIR, "minute_start"),
    partition_by=BY_HOUR,
    sort_by=("symbol", "minute_start"),
)
CANDLE_TICKS = TableSpec(
    "candle_ticks",
    f"{schemas.SEQUENCED_TICK_SCHEMA}, hour bigint",
    ("seq",),
    BY_HOUR,
    ("symbol", "timestamp"),
)

KRW_EXCHANGE_ZONE = "+09:00"

_BOARD_SHARDS = 8


def start_price_board(
    ticks: DataFrame,
    output: str,
    usd_krw: float = FALLBACK_USD_KRW,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Maintain each market's latest price by event time and its premium over the same symbol on Binance."""
    tick = struct(
        "timestamp", "seq", "price", tick_price_krw(usd_krw).alias("price_krw")
    )
    latest_prices = (
        filter_valid_ticks(ticks)
        .groupBy("symbol", "exchange")
        .agg(F.max(tick).alias("tick"), count("*").alias("updates"))
        .select(
            *MARKET,
            "tick.*",
            "updates",
            pmod(F.hash("symbol"), lit(_BOARD_SHARDS)).alias("shard"),
        )
        .repartition("shard")
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        board = PRICE_BOARD.at(updates.sparkSession, output)
        board.recover()
        # A new Binance price changes the premium of the symbol's other markets, which are in the same shard.
        unchanged = board.read(board.partitions_of(updates)).join(
            updates, list(MARKET), "left_anti"
        )
        is_binance = col("exchange") == BINANCE
        binance_price = F.max(when(is_binance, col("price_krw"))).over(
            Window.partitionBy("symbol")
        )
        premium = when(~is_binance, percent_above(col("price_krw"), binance_price))
        board.merge(
            updates.unionByName(unchanged.select(updates.columns)).withColumn(
                "premium_pct", premium
            )
        )

    return Stage(ticks.sparkSession, output, "price_board", settings).for_each_batch(
        latest_prices, upsert_batch, mode="update"
    )


def start_daily_stats(
    opportunities: DataFrame,
    output: str,
    zone: str = KRW_EXCHANGE_ZONE,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Maintain statistics per symbol and day in time zone ``zone`` as opportunities are inserted.

    Spark's state store holds each day's running totals and the table is upserted with those totals
    rather than increments, so replaying a micro-batch is idempotent.
    """

    def upsert_batch(updates: DataFrame, _: int) -> None:
        LOCAL_DAILY_STATS.at(updates.sparkSession, output).merge(updates)

    stage = Stage(opportunities.sparkSession, output, "daily_stats", settings)
    return stage.for_each_batch(
        daily_stats(opportunities, zone), upsert_batch, mode="update"
    )


def spread_candles(
    spreads: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Aggregate the signed spread into one-minute OHLC candles per symbol and exchange pair."""
    sort_key = struct("timestamp", "seq_left")
    return spreads.groupBy(
        period_start("timestamp", MINUTE).alias("minute_start"), *SYMBOL_AND_PAIR
    ).agg(
        min_by("spread_pct", sort_key).alias("open_pct"),
        F.max("spread_pct").alias("high_pct"),
        F.min("spread_pct").alias("low_pct"),
        max_by("spread_pct", sort_key).alias("close_pct"),
        count("*").alias("matches"),
        count_if(is_opportunity(threshold_pct)).alias("opportunities"),
    )


def start_spread_candles(
    ticks: DataFrame,
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
    usd_krw: float = FALLBACK_USD_KRW,
    settings: StreamSettings = EVERY_MINUTE,
) -> StreamJob:
    """Maintain one-minute spread candles, including the current incomplete minute.

    Ticks are stored in a history table. Each micro-batch recomputes candles only for the symbols and minutes
    in which its ticks could have changed a match, and touches only those hour partitions in both tables.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        history = CANDLE_TICKS.at(spark, output)
        is_initial_load = history.is_new()
        history.append_missing(
            batch.withColumn("hour", period_index("timestamp", HOUR))
        )
        if is_initial_load:
            spreads = standard_spreads(batch, tolerance_seconds, usd_krw)
        else:
            nearby_ticks = _select_nearby_ticks(
                history, batch, MINUTE + 2 * tolerance_seconds
            )
            spreads = recompute_affected_spreads(
                nearby_ticks, batch, MINUTE, tolerance_seconds, usd_krw
            )
        candles = spread_candles(spreads, threshold_pct)
        SPREAD_CANDLES.at(spark, output).merge(
            candles.withColumn("hour", period_index("minute_start", HOUR))
        )

    return Stage(ticks.sparkSession, output, "spread_candles", settings).for_each_batch(
        filter_valid_ticks(ticks), process_batch
    )


def _select_nearby_ticks(
    history: Table, batch: DataFrame, margin_seconds: int
) -> DataFrame:
    """Read the hour partitions of ``history`` within ``margin_seconds`` of any tick in the batch."""
    hours = sequence(
        *[
            period_index(add_seconds("timestamp", offset), HOUR)
            for offset in (-margin_seconds, margin_seconds)
        ]
    )
    return history.read(
        history.partitions_of(batch.select(explode(hours).alias("hour")))
    )
