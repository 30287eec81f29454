"""Core spread computation: pair exchanges, join their ticks by time, and compute the spread in KRW.

``scope`` lists extra grouping columns, such as a capture's ``file_id``. Each group is processed independently.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from spreadscan.functions.prices import (
    finite_or_null,
    is_tradable,
    percent_above,
    to_krw,
)
from spreadscan.market import (
    FALLBACK_USD_KRW,
    KRW,
    STANDARD_PAIRS,
    THRESHOLD_PCT,
    TOLERANCE_SECONDS,
    USDT,
)
from spreadscan.operators.blocks import (
    BLOCK_COL,
    is_primary_block,
    with_overlapping_blocks,
)
from spreadscan.operators.interval import interval_join
from spreadscan.operators.nearest import (
    is_skewed,
    nearest_self_join,
    nearest_join,
    sampled_block_hash,
    sample_indicates_skew,
)
from spreadscan.session import run_together
from spreadscan.workspace import materialize

# A list of (left, right) exchanges, or a DataFrame of ``exchange_left`` and ``exchange_right`` per scope.
Pairs = Sequence[tuple[str, str]] | DataFrame

PAIR = ("exchange_left", "exchange_right")
SYMBOL_AND_PAIR = ("symbol", *PAIR)

_MAX_LISTED_PAIRS = 32


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have a symbol, a timestamp and a finite positive price."""
    return ticks.filter(
        col("symbol").isNotNull()
        & col("timestamp").isNotNull()
        & is_tradable(col("price"))
    )


def get_exchange_currencies(ticks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each exchange with the ``currency`` of its first tick, its ``first_seq`` and its ``tick_count``."""
    # Group by currency first so that the full scan of ticks stays a hash aggregation.
    per_currency = ticks.groupBy(*scope, "exchange", "currency").agg(
        F.min("seq").alias("seq"), count("*").alias("n")
    )
    return per_currency.groupBy(*scope, "exchange").agg(
        min_by("currency", "seq").alias("currency"),
        F.min("seq").alias("first_seq"),
        F.sum("n").alias("tick_count"),
    )


def get_exchange_pairs(ticks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Apply ``build_exchange_pairs`` to the exchanges present in ``ticks``."""
    return build_exchange_pairs(get_exchange_currencies(ticks, scope), scope)


def build_exchange_pairs(exchanges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the exchange pairs to compare, with their ``pair_kind``, from the output of ``get_exchange_currencies``.

    Each KRW exchange is paired, as the left side, with every USDT exchange (``cross_currency``) and every
    KRW exchange first seen after it (``domestic``). Exchanges in other currencies are excluded.
    """
    exchange_lists = exchanges.groupBy(*scope).agg(
        collect_list(_supported_exchange_struct()).alias("all")
    )
    return exchange_lists.select(*scope, inline(_build_pair_array(col("all"))))


def _supported_exchange_struct() -> Column:
    return when(
        col("currency").isin(KRW, USDT), struct("exchange", "currency", "first_seq")
    )


def _build_pair_array(exchanges: Column) -> Column:
    def build_pairs_for_left(left: Column) -> Column:
        def build_pair(right: Column) -> Column:
            kind = (
                when(right.currency == USDT, "cross_currency")
                .otherwise("domestic")
                .alias("pair_kind")
            )
            return struct(
                left.exchange.alias("exchange_left"),
                right.exchange.alias("exchange_right"),
                kind,
            )

        right_exchanges = F.filter(
            exchanges,
            lambda other: (other.currency == USDT) | (other.first_seq > left.first_seq),
        )
        return transform(right_exchanges, build_pair)

    return flatten(
        transform(
            F.filter(exchanges, lambda exchange: exchange.currency == KRW),
            build_pairs_for_left,
        )
    )


def collect_pairs_if_small(pairs: Pairs) -> Pairs:
    """Collect the distinct pairs to the driver if there are few, so a scan filter can replace a join."""
    if not isinstance(pairs, DataFrame):
        return pairs
    first_rows = pairs.select(*PAIR).distinct().take(_MAX_LISTED_PAIRS + 1)
    return (
        sorted(map(tuple, first_rows))
        if len(first_rows) <= _MAX_LISTED_PAIRS
        else pairs
    )


def nearest_matches(
    ticks: DataFrame,
    pairs: Pairs | None = None,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    scope: Sequence[str] = (),
    keep_unmatched: bool = False,
) -> DataFrame:
    """For every pair, join each left tick to the right tick of the same symbol that is nearest in time.

    If the nearest tick has no finite price, the left tick is unmatched: there is no fallback to the next
    nearest. If ``pairs`` is omitted, the pairs are inferred from ``ticks``.
    """
    join_keys = [*scope, "symbol"]
    if pairs is None and not scope:
        resolved_pairs, has_skew = _get_pairs_and_density(ticks, tolerance_seconds)
    else:
        pairs = get_exchange_pairs(ticks, scope) if pairs is None else pairs
        resolved_pairs, has_skew = run_together(
            ticks.sparkSession,
            lambda: collect_pairs_if_small(pairs),
            lambda: is_skewed(ticks, join_keys, tolerance_seconds),
        )
    has_scoped_pairs = bool(scope) and isinstance(pairs, DataFrame)
    if has_skew or isinstance(resolved_pairs, DataFrame) or not resolved_pairs:
        left, right = _build_join_sides(
            ticks, pairs if has_scoped_pairs else resolved_pairs, scope
        )
        matches = nearest_join(
            left,
            right,
            [*join_keys, "exchange_right"],
            tolerance_seconds,
            keep_unmatched,
        )
    else:
        matches = nearest_self_join(
            _select_quotes(ticks, scope),
            "exchange",
            resolved_pairs,
            join_keys,
            tolerance_seconds,
            keep_unmatched,
        )
        if has_scoped_pairs:
            matches = matches.join(pairs, [*scope, *PAIR], "left_semi")
    return matches if keep_unmatched else matches.filter(col("price_right").isNotNull())


def _get_pairs_and_density(
    ticks: DataFrame, tolerance_seconds: int
) -> tuple[Pairs, bool]:
    """Return the exchange pairs (as a list if there are few) and whether the ticks are skewed, from a single scan."""
    block = col("block")
    partial_aggs = (
        ticks.withColumn(
            "block", sampled_block_hash(ticks, ["symbol"], tolerance_seconds)
        )
        .groupBy("exchange", "currency", block)
        .agg(F.min("seq").alias("seq"), count(block).alias("drawn"))
    )
    totals = partial_aggs.groupingSets(
        [["exchange"], ["block"]], "exchange", "block"
    ).agg(
        min_by("currency", "seq").alias("currency"),
        F.min("seq").alias("first_seq"),
        F.sum("drawn").alias("drawn"),
    )
    pair_array = F.slice(
        _build_pair_array(
            collect_list(
                when(col("exchange").isNotNull(), _supported_exchange_struct())
            )
        ),
        1,
        _MAX_LISTED_PAIRS + 1,
    )
    block_sample_count = when(block.isNotNull(), col("drawn"))
    pair_rows, *sample_counts = totals.agg(
        pair_array, F.max(block_sample_count), F.sum(block_sample_count)
    ).first()
    resolved_pairs = (
        sorted(tuple(pair[:2]) for pair in pair_rows)
        if len(pair_rows) <= _MAX_LISTED_PAIRS
        else get_exchange_pairs(ticks)
    )
    return resolved_pairs, sample_indicates_skew(ticks, *sample_counts)


def interval_matches(
    ticks: DataFrame,
    pairs: Pairs,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """For every pair, join each left tick to all right ticks of the same symbol within the tolerance."""
    left, right = _build_join_sides(ticks, pairs, scope)
    return interval_join(
        left, right, [*scope, "symbol", "exchange_right"], tolerance_seconds
    )


def _select_quotes(ticks: DataFrame, scope: Sequence[str]) -> DataFrame:
    price = finite_or_null(col("price"))
    in_krw = col("currency").eqNullSafe(KRW)
    return ticks.select(
        *scope,
        "symbol",
        "exchange",
        "seq",
        "timestamp",
        price.alias("price"),
        in_krw.alias("in_krw"),
    )


def _build_join_sides(
    ticks: DataFrame, pairs: Pairs, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the left and right ticks, both keyed by ``exchange_right`` so that a single join covers all pairs."""
    exchange = col("exchange")
    quotes = _select_quotes(ticks, scope)
    if isinstance(pairs, DataFrame):
        counterparts = pairs.select(
            *scope, col("exchange_left").alias("exchange"), "exchange_right"
        )
        return quotes.join(
            counterparts, [*scope, "exchange"]
        ), quotes.withColumnRenamed("exchange", "exchange_right")

    right_exchanges_by_left = defaultdict(set)
    for left, right in pairs:
        right_exchanges_by_left[left].add(right)
    counterparts = array().cast("array<string>")
    for left, right_exchanges in right_exchanges_by_left.items():
        counterparts = when(exchange == left, lit(sorted(right_exchanges))).otherwise(
            counterparts
        )
    return (
        quotes.filter(exchange.isin(*right_exchanges_by_left)).withColumn(
            "exchange_right", explode(counterparts)
        ),
        quotes.filter(exchange.isin(*[right for _, right in pairs])).withColumnRenamed(
            "exchange", "exchange_right"
        ),
    )


def with_krw_prices(
    matches: DataFrame, usd_krw: Column | float = FALLBACK_USD_KRW
) -> DataFrame:
    """Add the exchange rate as ``usd_krw``, and the left and right prices converted to KRW."""
    krw_price_cols = {
        f"price_{side}_krw": to_krw(
            col(f"price_{side}"), col(f"in_krw_{side}"), usd_krw
        )
        for side in ("left", "right")
    }
    return matches.withColumns(
        {**krw_price_cols, "usd_krw": lit(usd_krw).cast("double")}
    )


def with_spreads(
    matches: DataFrame, usd_krw: Column | float = FALLBACK_USD_KRW
) -> DataFrame:
    """Add the spread (left minus right) in KRW and as a percentage of right, and the buy and sell exchanges.

    ``timestamp`` is taken from the left tick. The buy exchange is the right one unless left is strictly cheaper.
    """
    left_price = col("price_left_krw")
    right_price = col("price_right_krw")
    left_is_cheaper = left_price < right_price
    return with_krw_prices(matches, usd_krw).withColumns(
        {
            "spread_krw": left_price - right_price,
            "spread_pct": percent_above(left_price, right_price),
            "buy_exchange": when(left_is_cheaper, col("exchange_left")).otherwise(
                col("exchange_right")
            ),
            "sell_exchange": when(left_is_cheaper, col("exchange_right")).otherwise(
                col("exchange_left")
            ),
            "timestamp": col("timestamp_left"),
        }
    )


def is_opportunity(
    threshold_pct: float = THRESHOLD_PCT, pct: str = "spread_pct"
) -> Column:
    """Return whether the unrounded spread reaches the threshold in either direction."""
    return F.abs(pct) >= threshold_pct


def detect_spreads(
    ticks: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
    pairs: Pairs | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the spread of every nearest match. If ``pairs`` is omitted, the pairs are inferred from ``ticks``."""
    return with_spreads(
        nearest_matches(ticks, pairs, tolerance_seconds, scope), usd_krw
    )


def standard_spreads(
    ticks: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Compute the spreads of valid ticks for the three standard pairs, whose left and right sides are fixed."""
    return detect_spreads(
        filter_valid_ticks(ticks), tolerance_seconds, usd_krw, STANDARD_PAIRS
    )


def recompute_affected_spreads(
    ticks: DataFrame,
    new_ticks: DataFrame,
    period_seconds: int,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Recompute ``standard_spreads`` for each symbol and period in which ``new_ticks`` may have changed a match.

    ``ticks`` must include ``new_ticks``. Unaffected periods are not recomputed.
    """

    def assign_periods(df: DataFrame) -> DataFrame:
        return with_overlapping_blocks(
            filter_valid_ticks(df),
            "timestamp",
            period_seconds,
            tolerance_seconds,
            tolerance_seconds,
        )

    affected_periods = materialize(
        assign_periods(new_ticks).select("symbol", BLOCK_COL).distinct(), "periods"
    )
    affected_ticks = (
        assign_periods(ticks)
        .join(affected_periods, ["symbol", BLOCK_COL], "left_semi")
        .withColumnRenamed(BLOCK_COL, "period")
    )
    # Materialize because matching reads its input more than once, and each read would rescan all ticks.
    affected_ticks = materialize(affected_ticks, "nearby")
    spreads = detect_spreads(
        affected_ticks, tolerance_seconds, usd_krw, STANDARD_PAIRS, scope=["period"]
    )
    return (
        spreads.withColumnRenamed("period", BLOCK_COL)
        .filter(is_primary_block("timestamp", period_seconds))
        .drop(BLOCK_COL)
    )
