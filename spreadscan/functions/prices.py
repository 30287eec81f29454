"""Price checks, currency conversion and spread arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from spreadscan.market import FALLBACK_USD_KRW, KRW

# A net gain must exceed this, so that rounding error can't make a break-even trade look profitable.
BREAK_EVEN_PCT = 0.000001

_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite.

    Spark orders NaN above infinity, so two comparisons exclude both and can be pushed down to the scan.
    """
    return (number > -math.inf) & (number < math.inf)


def is_tradable(price: Column) -> Column:
    """Check whether a price is finite and positive; null for a null price."""
    return (price > 0) & (price < math.inf)


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``nan``, ``1f`` and hex."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_krw(price: Column, is_krw: Column, usd_krw: Column | float) -> Column:
    """Convert a price to KRW. Any non-KRW price, even in an unknown currency, is treated as USD."""
    return when(is_krw, price).otherwise(price * usd_krw)


def tick_price_krw(usd_krw: Column | float = FALLBACK_USD_KRW) -> Column:
    """Return the price of a tick row in KRW."""
    return to_krw(col("price"), col("currency") == KRW, usd_krw)


def percent_above(price: Column, base: Column) -> Column:
    """Return ``price - base`` as a percentage of ``base``; null if ``base`` is zero."""
    return try_divide(price - base, base) * 100


def net_gain_pct(buy_price: Column, sell_price: Column, fee_bps: float) -> Column:
    """Return the percentage gain from buying and selling at these prices, net of a fee on each trade."""
    fee_rate = fee_bps / 10_000
    return (sell_price * (1 - fee_rate) / (buy_price * (1 + fee_rate)) - 1) * 100


def opportunity_sign(spread_pct: Column, threshold_pct: float) -> Column:
    """Return 1 or -1 if a spread reaches the threshold in that direction, otherwise 0."""
    return (
        when(spread_pct >= threshold_pct, 1)
        .when(spread_pct <= -threshold_pct, -1)
        .otherwise(0)
    )
