"""Arbitrage routes computed across all exchanges rather than for a single pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    array_remove,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    get,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    sort_array,
    struct,
    unix_micros,
)

from spreadscan.analytics.series import closes
from spreadscan.analytics.spreads import filter_valid_ticks
from spreadscan.functions.columns import with_pushdown_barrier
from spreadscan.functions.prices import percent_above, tick_price_krw
from spreadscan.functions.time import HOUR, MICROS_PER_SECOND
from spreadscan.market import FALLBACK_USD_KRW, TOLERANCE_SECONDS
from spreadscan.operators.blocks import (
    BLOCK_COL,
    is_primary_block,
    with_overlapping_blocks,
)
from spreadscan.workspace import materialize

# A 1% gain plus an epsilon, so floating-point error can't push a cycle of exactly 1% over the threshold.
MIN_CYCLE_FACTOR = 1.010000001


def best_route(
    ticks: DataFrame,
    max_age_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Return the lowest- and highest-priced exchange at each timestamp where a symbol has two or more fresh quotes.

    Only past ticks are used, which avoids look-ahead bias. Price ties are broken alphabetically by
    exchange name.
    """
    latest_ticks = (
        filter_valid_ticks(ticks)
        .groupBy("symbol", "timestamp", "exchange")
        .agg(max_by(tick_price_krw(usd_krw), "seq").alias("price"))
        .withColumn("micros", unix_micros("timestamp"))
    )
    symbol_window = Window.partitionBy(BLOCK_COL, "symbol").orderBy("micros")
    fresh_quotes = collect_list(struct("price", "exchange")).over(
        symbol_window.rangeBetween(-max_age_seconds * MICROS_PER_SECOND, 0)
    )
    quotes_by_timestamp = (
        with_overlapping_blocks(
            latest_ticks, "timestamp", HOUR, look_back=max_age_seconds
        )
        .withColumns(
            {
                "newest_first": reverse(fresh_quotes),
                "next_micros": lead("micros").over(symbol_window),
            }
        )
        .filter(
            is_primary_block("timestamp", HOUR)
            & ~col("micros").eqNullSafe(col("next_micros"))
        )
        .filter(size("newest_first") >= 2)
    )
    latest_per_exchange = F.filter(
        "newest_first",
        lambda quote, index: array_position("newest_first.exchange", quote["exchange"])
        == index + 1,
    )
    snapshots = quotes_by_timestamp.select(
        "symbol",
        "timestamp",
        with_pushdown_barrier(sort_array(latest_per_exchange)).alias("rising"),
    )

    quote_count = size("rising")
    buy_quote = get("rising", 0)
    other_quotes = F.slice("rising", 2, quote_count)
    sell_quote = element_at(
        other_quotes,
        array_position(other_quotes["price"], array_max(other_quotes["price"])).cast(
            "int"
        ),
    )
    return snapshots.filter(quote_count >= 2).select(
        "symbol",
        "timestamp",
        quote_count.alias("quotes"),
        buy_quote["exchange"].alias("buy_exchange"),
        buy_quote["price"].alias("buy_price_krw"),
        sell_quote["exchange"].alias("sell_exchange"),
        sell_quote["price"].alias("sell_price_krw"),
        percent_above(sell_quote["price"], buy_quote["price"]).alias("gain_pct"),
    )


def round_trip_cycles(
    ticks: DataFrame, bucket_seconds: int = 10, min_factor: float = MIN_CYCLE_FACTOR
) -> DataFrame:
    """Find arbitrage cycles across exchanges that multiply the starting capital by more than ``min_factor``.

    Each leg buys the most profitable symbol on one exchange and sells it on the next. A cycle starts and
    ends on the same exchange and in the same currency, so no FX conversion is needed. Each cycle is
    reported starting from its alphabetically first exchange.
    """
    legs = materialize(_select_best_legs(closes(ticks, bucket_seconds)), "legs")
    path = col("path")
    leg = struct("source", "target", "symbol", "factor")
    origin = path[0]["source"]
    current = element_at(path, -1)["target"]
    target = col("target")

    # Each iteration extends the open paths by one leg and accumulates completed cycles, until no open paths remain.
    open_paths = legs.filter(col("source") < target).select(
        "bucket_start", array(leg).alias("path")
    )
    closed_paths = open_paths.limit(0)
    while not open_paths.isEmpty():
        candidates = open_paths.withColumn("source", current).join(
            legs, ["bucket_start", "source"]
        )
        unvisited = candidates.filter(
            (target >= origin) & ~array_contains(path["target"], target)
        )
        extended_paths = materialize(
            unvisited.select("bucket_start", array_append(path, leg).alias("path")),
            "tours",
        )
        closed_paths = closed_paths.union(extended_paths.filter(current == origin))
        open_paths = extended_paths.filter(current != origin)

    cycles = closed_paths.select(
        "bucket_start",
        concat_ws(">", origin, path["target"]).alias("route"),
        concat_ws(">", path["symbol"]).alias("symbols"),
        size(path).alias("legs"),
        aggregate(
            path["factor"], lit(1.0), lambda product, factor: product * factor
        ).alias("factor"),
    )
    return cycles.filter(col("factor") > min_factor)


def _select_best_legs(bucket_closes: DataFrame) -> DataFrame:
    """Select the most profitable symbol for each bucket, source exchange and target exchange."""
    closes_by_symbol = bucket_closes.groupBy("bucket_start", "symbol").agg(
        collect_list(struct("exchange", "close")).alias("closes")
    )
    candidate_legs = (
        closes_by_symbol.filter(size("closes") >= 2)
        .withColumn("bought", explode("closes"))
        .withColumn("sold", explode(array_remove("closes", col("bought"))))
        .select(
            "bucket_start",
            col("bought.exchange").alias("source"),
            col("sold.exchange").alias("target"),
            "symbol",
            (col("sold.close") / col("bought.close")).alias("factor"),
        )
    )
    return candidate_legs.groupBy("bucket_start", "source", "target").agg(
        min_by("symbol", struct(-col("factor"), "symbol")).alias("symbol"),
        F.max("factor").alias("factor"),
    )
