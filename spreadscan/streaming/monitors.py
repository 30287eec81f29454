"""Streaming monitors for feed throughput and stale markets."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
)

from spreadscan.analytics.feeds import MARKET
from spreadscan.analytics.spreads import filter_valid_ticks
from spreadscan.functions.prices import is_tradable
from spreadscan.functions.time import (
    DAY,
    MICROS_PER_SECOND,
    period_index,
    seconds_between,
    utc_date,
)
from spreadscan.sinks.table import TableSpec
from spreadscan.streaming.runtime import Stage, StreamJob, StreamSettings
from spreadscan.streaming.settling import WindowFinalizer, FinalizedWindow

FEED_RATES = TableSpec(
    "feed_rates",
    "exchange string, window_start timestamp, tick_count bigint, symbols bigint, bad_prices bigint",
)
MARKET_ACTIVITY = TableSpec(
    "market_activity",
    "exchange string, symbol string, first_seen timestamp, last_seen timestamp, last_seq bigint, "
    "last_price double, resumed_at timestamp, is_warning boolean, resumed_on date",
    key=(*MARKET, "last_seen"),
    partition_by=("resumed_on",),
)

_OPEN_END_DATE = date(9999, 12, 31)


def start_feed_rates(
    ticks: DataFrame,
    output: str,
    window_seconds: int = 60,
    slide_seconds: int = 15,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Append each exchange's tick, distinct symbol and bad price counts per finalized sliding window.

    Each market's ticks are pre-aggregated into panes of one slide interval, and windows are built from
    the panes, which avoids duplicating ticks across overlapping windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    stage = Stage(ticks.sparkSession, output, "feed_rates", settings)
    stage.require_unchanged(window_seconds=window_seconds, slide_seconds=slide_seconds)

    def process_window(finalized: FinalizedWindow) -> None:
        panes = finalized.rows.groupBy(
            period_index("timestamp", slide_seconds).alias("pane"), *MARKET
        ).agg(
            count("*").alias("ticks"),
            count_if(is_tradable(col("price"))).alias("sound"),
        )
        window_start_panes = explode(
            sequence(col("pane") - window_seconds // slide_seconds + 1, "pane")
        )
        rates = (
            panes.withColumn("first_pane", window_start_panes)
            .groupBy(
                "exchange",
                timestamp_seconds(col("first_pane") * slide_seconds).alias(
                    "window_start"
                ),
            )
            .agg(
                F.sum("ticks").alias("tick_count"),
                count_distinct("symbol").alias("symbols"),
                F.sum(col("ticks") - col("sound")).alias("bad_prices"),
            )
            .filter(finalized.covers("window_start"))
        )
        FEED_RATES.at(rates.sparkSession, output).append_batch(rates, finalized.number)

    schema = "exchange string, symbol string, price double, timestamp timestamp"
    look_ahead = window_seconds - slide_seconds
    finalizer = WindowFinalizer(
        stage,
        schema,
        "timestamp",
        process_window,
        look_ahead=look_ahead,
        unit_seconds=slide_seconds,
    )
    return finalizer.start(
        ticks.filter(col("timestamp").isNotNull()).select(*MARKET, "price", "timestamp")
    )


def start_stale_symbols(
    ticks: DataFrame,
    output: str,
    silence_seconds: int = 60,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Maintain a table of each market's activity sessions, flagging those followed by an inactivity gap.

    Staleness is measured against the maximum event time across all markets, so an idle market is flagged
    without waiting for its next tick. A late tick can split or retract a warning. A micro-batch updates only
    the sessions whose trailing gap had not ended before the date of its earliest tick.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        min_date, batch_max_micros = batch.agg(
            utc_date(F.min("timestamp")), unix_micros(F.max("timestamp"))
        ).first()
        if min_date is None:
            return
        table = MARKET_ACTIVITY.at(batch.sparkSession, output)
        table.recover()
        affected_sessions = table.read_since(min_date)
        max_event_micros = affected_sessions.agg(
            greatest(unix_micros(F.max("last_seen")), lit(batch_max_micros))
        ).first()[0]
        table.merge(
            _update_sessions(
                affected_sessions, batch, silence_seconds, max_event_micros
            ),
            deletes=affected_sessions,
        )

    return Stage(ticks.sparkSession, output, "stale_symbols", settings).for_each_batch(
        filter_valid_ticks(ticks), process_batch
    )


def get_stale_warnings(activity: DataFrame) -> DataFrame:
    """Return the warnings in the activity table. ``resumed_at`` is null while a market is still idle."""
    return activity.filter("is_warning").select(
        *MARKET, "last_seen", "resumed_at", "last_price"
    )


def _update_sessions(
    stored_sessions: DataFrame,
    ticks: DataFrame,
    gap_seconds: int,
    max_event_micros: int,
) -> DataFrame:
    last_tick = struct(
        col("timestamp").alias("last_seen"),
        col("seq").alias("last_seq"),
        col("price").alias("last_price"),
    )
    # Buckets are only as wide as the session gap, so a market's ticks in one bucket always share a session.
    buckets = ticks.groupBy(period_index("timestamp", gap_seconds), *MARKET).agg(
        F.min("timestamp").alias("first_seen"), F.max(last_tick).alias("last")
    )
    daily_sessions = _merge_sessions(
        buckets.withColumn("day", period_index("first_seen", DAY)),
        ["day", *MARKET],
        gap_seconds,
    )
    existing_sessions = stored_sessions.select(
        *MARKET,
        "first_seen",
        struct("last_seen", "last_seq", "last_price").alias("last")
    )
    sessions = _merge_sessions(
        daily_sessions.drop("day").unionByName(existing_sessions), MARKET, gap_seconds
    )

    resumed_at = lead("first_seen").over(
        Window.partitionBy(*MARKET).orderBy("first_seen")
    )
    return sessions.select(
        *MARKET, "first_seen", "last.*", resumed_at.alias("resumed_at")
    ).withColumns(
        {
            "is_warning": unix_micros("last_seen")
            < max_event_micros - gap_seconds * MICROS_PER_SECOND,
            "resumed_on": coalesce(utc_date("resumed_at"), lit(_OPEN_END_DATE)),
        }
    )


def _merge_sessions(
    sessions: DataFrame, key_cols: list[str] | tuple[str, ...], gap_seconds: int
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap_seconds`` apart."""
    window_spec = Window.partitionBy(*key_cols).orderBy("first_seen", "last")
    previous_end = F.max("last.last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_silence", seconds_between(previous_end, "first_seen") > gap_seconds
    )
    return (
        flagged.withColumn("spell", count_if("after_silence").over(window_spec))
        .groupBy(*key_cols, "spell")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last").alias("last"))
        .drop("spell")
    )
