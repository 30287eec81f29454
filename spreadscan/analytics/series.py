"""Resample irregular ticks into regular price series.

Within a market, ticks are ordered by event time and then by arrival, so late ticks are ordered correctly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    map_from_arrays,
    max_by,
    min_by,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from spreadscan.analytics.feeds import MARKET
from spreadscan.analytics.spreads import filter_valid_ticks
from spreadscan.functions.columns import with_pushdown_barrier, unpivot_values
from spreadscan.functions.prices import tick_price_krw
from spreadscan.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    period_start,
    seconds_between,
    utc_date,
)
from spreadscan.market import EXCHANGES, FALLBACK_USD_KRW
from spreadscan.operators.blocks import (
    BLOCK_COL,
    is_primary_block,
    with_overlapping_blocks,
)
from spreadscan.operators.ordered import RANGE_COL, with_range_id


def last_by_time(value: Column, condition: Column | None = None) -> Column:
    """Aggregate to the ``value`` of the group's latest tick, considering only ticks that meet ``condition`` if given."""
    sort_key = struct("timestamp", "seq")
    return max_by(value, sort_key if condition is None else when(condition, sort_key))


def closes(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return each market's last price in its native currency, as ``close``, for every non-empty bucket."""
    bucket = period_start("timestamp", bucket_seconds).alias("bucket_start")
    return (
        filter_valid_ticks(ticks)
        .groupBy(bucket, *MARKET)
        .agg(last_by_time(col("price")).alias("close"))
    )


def compute_closes_with_returns(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return ``closes`` with the ``log_return`` since the preceding bucket, or null if that bucket is empty.

    The result stays partitioned by market and ``BLOCK_COL``, which is the UTC day.
    """
    day_blocks = with_overlapping_blocks(
        closes(ticks, bucket_seconds), "bucket_start", DAY, look_back=bucket_seconds
    )
    market_window = Window.partitionBy(BLOCK_COL, *MARKET).orderBy("bucket_start")
    is_consecutive = (
        seconds_between(lag("bucket_start").over(market_window), "bucket_start")
        == bucket_seconds
    )
    log_return = when(
        is_consecutive, log(col("close") / lag("close").over(market_window))
    )
    return day_blocks.withColumn("log_return", log_return).filter(
        is_primary_block("bucket_start", DAY)
    )


def build_price_candles(ticks: DataFrame) -> DataFrame:
    """Build minute, hour and day OHLC candles per market. Hours and days are rolled up from the minute candles."""
    price = col("price")
    minute_candles = (
        filter_valid_ticks(ticks)
        .groupBy(period_start("timestamp", MINUTE).alias("period_start"), *MARKET)
        .agg(
            min_by(price, struct("timestamp", "seq")).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            last_by_time(price).alias("close_price"),
            count("*").alias("tick_count"),
        )
    )
    periods = {"hour": period_start("minute", HOUR), "day": period_start("minute", DAY)}
    rollup_candles = (
        minute_candles.withColumnRenamed("period_start", "minute")
        .select("*", unpivot_values(periods, "resolution", "period_start"))
        .groupBy("resolution", *MARKET, "period_start")
        .agg(
            min_by("open_price", "minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "minute").alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
        )
    )
    return rollup_candles.unionByName(
        minute_candles.withColumn("resolution", lit("minute"))
    )


def build_price_grid(
    ticks: DataFrame,
    step_seconds: int = 10,
    max_age_seconds: int = 30,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Pivot the three exchanges' KRW prices into ``<exchange>_krw`` columns at every ``grid_time``.

    A price is forward-filled while it is less than ``max_age_seconds`` old. Only the last tick before
    each grid time can appear in the output, so ticks are reduced to those before the explode.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    tick_micros = unix_micros("timestamp")
    latest_ticks = (
        filter_valid_ticks(ticks)
        .filter(col("exchange").isin(*EXCHANGES))
        .groupBy(
            floor_div(tick_micros + step_micros - 1, step_micros).alias("first_step"),
            *MARKET,
        )
        .agg(
            last_by_time(tick_price_krw(usd_krw)).alias("price_krw"),
            F.max("timestamp").alias("timestamp"),
        )
        .withColumn(
            "last_step",
            floor_div(
                tick_micros + max_age_seconds * MICROS_PER_SECOND - 1, step_micros
            ),
        )
        .filter(col("first_step") <= col("last_step"))
    )
    forward_filled = latest_ticks.withColumn(
        "step", explode(sequence("first_step", "last_step"))
    )
    price_aggs = [
        max_by("price_krw", when(col("exchange") == exchange, col("first_step"))).alias(
            f"{exchange}_krw"
        )
        for exchange in EXCHANGES
    ]
    return forward_filled.groupBy(
        "symbol", timestamp_micros(col("step") * step_micros).alias("grid_time")
    ).agg(*price_aggs)


def forward_fill_quotes(
    ticks: DataFrame,
    exchanges: Sequence[str],
    look_back_seconds: int,
    usd_krw: float = FALLBACK_USD_KRW,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Return ``quotes`` per symbol and tick timestamp: a map of exchange to its latest ``price_krw`` and timestamp.

    Rows in ``probes``, which need ``symbol`` and ``timestamp``, are appended with their as-of quotes.
    The result is split into hourly blocks (``BLOCK_COL``), each of which also holds copies of the rows
    from the preceding ``look_back_seconds``. Quotes older than that may be missing.
    """
    exchange_by_column = {
        f"_price_{index}": exchange for index, exchange in enumerate(exchanges)
    }
    pivoted_prices = (
        filter_valid_ticks(ticks)
        .filter(col("exchange").isin(*exchanges))
        .groupBy("symbol", "timestamp")
        .agg(
            *[
                max_by(
                    tick_price_krw(usd_krw),
                    when(col("exchange") == exchange, col("seq")),
                ).alias(column)
                for column, exchange in exchange_by_column.items()
            ]
        )
    )
    timeline = with_overlapping_blocks(
        pivoted_prices, "timestamp", HOUR, look_back=look_back_seconds
    )
    if probes is not None:
        timeline = timeline.unionByName(
            with_overlapping_blocks(probes, "timestamp", HOUR), allowMissingColumns=True
        )

    fill_window = Window.partitionBy(BLOCK_COL, "symbol").orderBy("timestamp")
    latest_quotes = [
        last(
            when(
                col(column).isNotNull(),
                struct(col(column).alias("price_krw"), "timestamp"),
            ),
            True,
        )
        for column in exchange_by_column
    ]
    quote_map = map_from_arrays(
        lit(list(exchanges)),
        array(*[quote.over(fill_window) for quote in latest_quotes]),
    )
    return timeline.withColumn("quotes", quote_map).drop(*exchange_by_column)


def compute_realized_volatility(
    ticks: DataFrame, bucket_seconds: int = 30
) -> DataFrame:
    """Compute realized volatility (root sum of squared log returns) and maximum drawdown per market and day."""
    running_peak = F.max("close").over(
        Window.partitionBy(BLOCK_COL, *MARKET).orderBy("bucket_start")
    )
    return (
        compute_closes_with_returns(ticks, bucket_seconds)
        .withColumn("peak", running_peak)
        .groupBy(*MARKET, BLOCK_COL)
        .agg(
            utc_date(F.min("bucket_start")).alias("date"),
            count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.max((col("peak") - col("close")) / col("peak")).alias("max_drawdown"),
        )
        .drop(BLOCK_COL)
    )


def estimate_distinct_prices(ticks: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct prices per market, by day and by week (starting Monday).

    Weekly estimates are unions of the daily HyperLogLog sketches. With 14 bits the standard error is
    0.8 percent, and small counts are exact.
    """
    daily_sketches = (
        filter_valid_ticks(ticks)
        .groupBy(utc_date("timestamp").alias("date"), *MARKET)
        .agg(
            count("*").alias("tick_count"),
            hll_sketch_agg(xxhash64("price"), sketch_bits).alias("sketch"),
        )
    )
    periods = {"day": col("date"), "week": trunc("date", "week")}
    return (
        daily_sketches.select(
            "*", unpivot_values(periods, "resolution", "period_start")
        )
        .groupBy("period_start", "resolution", *MARKET)
        .agg(
            F.sum("tick_count").alias("tick_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("price_levels"),
        )
        .select("resolution", *MARKET, "period_start", "tick_count", "price_levels")
    )


def detect_price_spikes(
    ticks: DataFrame,
    window_radius: int = 5,
    within_seconds: int = 60,
    min_neighbours: int = 3,
    max_deviation: float = 0.2,
) -> DataFrame:
    """Return outlier ticks whose relative deviation from their neighbours' median price exceeds ``max_deviation``.

    Neighbours are the ``window_radius`` ticks on either side, limited to those within ``within_seconds``.
    Each market is split into ranges that are processed in parallel. The few ticks at a range boundary,
    whose neighbours may be in another range, are evaluated in a second pass over only the boundary rows
    of all the market's ranges.
    """
    valid_ticks = filter_valid_ticks(ticks).select("seq", *MARKET, "timestamp", "price")
    range_window = Window.partitionBy(RANGE_COL, *MARKET).orderBy("timestamp", "seq")
    price, neighbour_prices, at_boundary, near_boundary = (
        col(name) for name in ("price", "around", "at_end", "near_end")
    )
    offsets = {
        f"_neighbour_{window_radius + offset}": offset
        for offset in range(-window_radius, window_radius + 1)
        if offset != 0
    }
    neighbour_cols = {
        name: _neighbour_price(range_window, offset, within_seconds)
        for name, offset in offsets.items()
    }

    def is_boundary_row(num_rows: int) -> Column:
        return (
            lag("timestamp", num_rows).over(range_window).isNull()
            | lead("timestamp", num_rows).over(range_window).isNull()
        )

    def exceeds_deviation(low_price: Column, high_price: Column) -> Column:
        return (price > (1 + max_deviation) * low_price) | (
            price < (1 - max_deviation) * high_price
        )

    # A tick that is close to all its neighbours is also close to their median, so most rows skip the sort.
    is_candidate = exceeds_deviation(least(*neighbour_cols), greatest(*neighbour_cols))
    sorted_prices = when(
        is_candidate, sort_array(array_compact(array(*neighbour_cols)))
    )
    neighbour_count = array_size(neighbour_prices)
    median = (
        get(neighbour_prices, shiftright(neighbour_count - 1, 1))
        + get(neighbour_prices, shiftright(neighbour_count, 1))
    ) / 2
    is_spike = (neighbour_count >= min_neighbours) & exceeds_deviation(median, median)

    first_pass = (
        with_range_id(valid_ticks, unix_micros("timestamp"), col("seq"))
        .withColumns(
            {
                **neighbour_cols,
                "at_end": is_boundary_row(window_radius),
                "near_end": is_boundary_row(2 * window_radius),
            }
        )
        .withColumn("around", with_pushdown_barrier(sorted_prices))
    )
    second_pass = (
        first_pass.filter(near_boundary | is_spike)
        .withColumn(RANGE_COL, when(~near_boundary, col(RANGE_COL)))
        .withColumns(neighbour_cols)
        .withColumn(
            "around",
            with_pushdown_barrier(
                when(at_boundary, sorted_prices).otherwise(neighbour_prices)
            ),
        )
    )
    return second_pass.filter(is_spike).select(
        *valid_ticks.columns,
        median.alias("median_price"),
        neighbour_count.alias("neighbours"),
    )


def _neighbour_price(window: WindowSpec, offset: int, within_seconds: int) -> Column:
    gap_seconds = F.abs(
        seconds_between("timestamp", lead("timestamp", offset).over(window))
    )
    return when(gap_seconds <= within_seconds, lead("price", offset).over(window))
