"""Health metrics, data quality checks and content statistics for the exchange feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    max_by,
    octet_length,
    percentile_approx,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spreadscan.functions.prices import is_finite, is_tradable
from spreadscan.functions.time import (
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    utc_date,
)
from spreadscan.market import BINANCE, EXCHANGES, KRW, USDT
from spreadscan.operators.ordered import (
    SizedRanges,
    highest,
    latest,
    total,
    with_running_aggregates,
)
from spreadscan.sources.frames import frame_latencies, parse_frames
from spreadscan.sources.schemas import MAX_NAME_LENGTH
from spreadscan.workspace import materialize

MARKET = ("exchange", "symbol")


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and a finite price."""
    return ticks.filter(col("symbol").isNotNull() & is_finite(col("price")))


def with_previous_price(
    ticks: DataFrame, ranges: SizedRanges | Column | int | None = None
) -> DataFrame:
    """Filter to priced ticks and add each market's ``previous_price``, based on arrival order."""
    return with_running_aggregates(
        filter_priced_ticks(ticks),
        MARKET,
        col("seq"),
        {"previous_price": latest(col("price"))},
        ranges,
    )


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest ``seq`` and ``price`` for each market."""
    return ticks.groupBy(*MARKET).agg(
        F.max("seq").alias("seq"), max_by("price", "seq").alias("price")
    )


def is_price_change() -> Column:
    return ~col("price").eqNullSafe(col("previous_price"))


def price_changes(ticks: DataFrame) -> DataFrame:
    """Drop consecutive duplicate prices within each market: 1, 1, 2, 1 becomes 1, 2, 1."""
    return with_previous_price(ticks).filter(is_price_change()).drop("previous_price")


def with_validation_errors(ticks: DataFrame) -> DataFrame:
    """Add ``reasons``: the fields that violate the message schema or a storage limit, or '' if the tick is valid."""
    exchange = col("exchange")
    symbol = col("symbol")
    rules = {
        "exchange": exchange.isin(*EXCHANGES),
        "symbol": length(symbol).between(1, MAX_NAME_LENGTH) & ~symbol.rlike("[ a-z]"),
        "price": is_tradable(col("price")),
        "currency": col("currency") == when(exchange == BINANCE, USDT).otherwise(KRW),
        "timestamp": col("timestamp").isNotNull(),
    }
    violations = [
        when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items()
    ]
    return ticks.withColumn("reasons", concat_ws(",", *violations))


def compute_feed_funnel(frames: DataFrame) -> DataFrame:
    """Count frames per exchange and day by outcome: rejected, ignored, unchanged or changed."""
    parsed = materialize(
        parse_frames(frames).select(
            "seq",
            *MARKET,
            "price",
            utc_date("received_at").alias("date"),
            col("reason").isNotNull().alias("is_rejected"),
            coalesce(octet_length("payload"), lit(0)).alias("size"),
        ),
        "frames",
    )
    unpriced_frames = parsed.filter(col("price").isNull()).withColumn(
        "fate", when(col("is_rejected"), "rejected").otherwise("ignored")
    )
    ticks = with_previous_price(parsed).withColumn(
        "fate", when(is_price_change(), "changed").otherwise("unchanged")
    )
    outcome_counts = [
        count_if(col("fate") == outcome).alias(outcome)
        for outcome in ("rejected", "ignored", "unchanged", "changed")
    ]
    return (
        unpriced_frames.unionByName(ticks.drop("previous_price"))
        .groupBy("exchange", "date")
        .agg(
            count("*").alias("frames"),
            *outcome_counts,
            F.sum("size").alias("payload_bytes"),
        )
    )


def late_ticks(
    ticks: DataFrame, watermark_delays_seconds: Sequence[int] = (0, 3, 10, 60, 600)
) -> DataFrame:
    """Count the late ticks per exchange that a streaming job would drop at each watermark delay.

    Lateness is how far a tick's event time lags the maximum event time of all ticks that arrived before it.
    """
    timestamped_ticks = ticks.filter(col("timestamp").isNotNull()).select(
        "seq", "exchange", "timestamp"
    )
    with_max_event_time = with_running_aggregates(
        timestamped_ticks, [], col("seq"), {"clock": highest(col("timestamp"))}
    )
    lateness = greatest(seconds_between("timestamp", "clock"), lit(0.0))
    late_counts = [
        struct(
            lit(delay).alias("allowed_seconds"),
            count_if(lateness > delay).alias("late_count"),
        )
        for delay in watermark_delays_seconds
    ]
    per_exchange = with_max_event_time.groupBy("exchange").agg(
        count("*").alias("tick_count"),
        F.max(lateness).alias("max_lateness_seconds"),
        array(*late_counts).alias("losses"),
    )
    return per_exchange.select("*", inline("losses")).select(
        "exchange",
        "allowed_seconds",
        "tick_count",
        "late_count",
        "max_lateness_seconds",
    )


def detect_feed_outages(ticks: DataFrame, gap_threshold_seconds: int = 10) -> DataFrame:
    """Find gaps in each feed, with ``other_ticks`` counting the ticks from other feeds during the gap.

    A high count suggests a dropped connection, while zero suggests that all recording was paused.
    """
    feed_counts = (
        ticks.filter(col("timestamp").isNotNull())
        .groupBy("timestamp", "exchange")
        .count()
    )
    timestamp_counts = materialize(
        feed_counts.groupBy("timestamp").agg(
            F.sum("count").alias("ticks"), collect_list("exchange").alias("exchanges")
        ),
        "instants",
    )
    timestamp = col("timestamp")
    hour = period_index("timestamp", HOUR)
    running_counts = with_running_aggregates(
        timestamp_counts,
        [],
        timestamp,
        {"ticks_before": total(col("ticks"))},
        ranges=hour,
    )
    gap_start_aggs = {
        "silent_from": highest(timestamp),
        "ticks_by_then": highest(col("ticks_before") + col("ticks")),
    }
    feed_activity = running_counts.select(
        explode("exchanges").alias("exchange"), "timestamp", "ticks", "ticks_before"
    )
    gaps = with_running_aggregates(
        feed_activity, ["exchange"], timestamp, gap_start_aggs, ranges=hour
    ).select(
        "exchange",
        "silent_from",
        timestamp.alias("silent_to"),
        seconds_between("silent_from", timestamp).alias("gap_seconds"),
        (col("ticks_before") - col("ticks_by_then")).alias("other_ticks"),
    )
    return gaps.filter(col("gap_seconds") > gap_threshold_seconds)


def compute_feed_latency_quantiles(
    frames: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute daily quantiles of exchange-to-receipt latency. The relative rank error is at most 1 / ``accuracy``."""
    quantiles = percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        frame_latencies(frames)
        .groupBy("exchange", utc_date("received_at").alias("date"))
        .agg(
            count("*").alias("frames"),
            F.max("latency_ms").alias("max_ms"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ],
        )
    )


def compute_daily_turnover(frames: DataFrame) -> DataFrame:
    """Compute each symbol's daily turnover on the KRW exchanges and its share of the daily total."""
    price = col("price")
    volume = col("volume")
    turnover = col("turnover_krw")
    trades = parse_frames(frames.filter(col("exchange") != BINANCE)).filter(
        (price > 0) & (volume > 0)
    )
    daily_turnover = trades.groupBy(
        "symbol", utc_date("received_at").alias("date")
    ).agg(
        count("*").alias("trades"),
        F.sum(price * volume).alias("turnover_krw"),
        (F.sum(price * volume) / F.sum(volume)).alias("avg_price_krw"),
    )
    return daily_turnover.withColumn(
        "day_share",
        try_divide(turnover, F.sum(turnover).over(Window.partitionBy("date"))),
    )


def sample_tick_minutes(
    ticks: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample whole (symbol, minute) groups of ticks so that cross-exchange matches are preserved.

    Sampling hashes the symbol and minute, so it is deterministic and independent of row order and partitioning.
    """
    num_buckets = 1 << 32
    hash_bucket = pmod(
        xxhash64(lit(seed), "symbol", period_index("timestamp", MINUTE)),
        lit(num_buckets),
    )
    return ticks.filter(
        col("symbol").isNotNull()
        & col("timestamp").isNotNull()
        & (hash_bucket < fraction * num_buckets)
    )
