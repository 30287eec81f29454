"""Exact decimal division.

Spark rounds a decimal quotient to an inferred scale, so rounding that result again can be off by one
in the last place. These functions round once, half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod, when

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """Check whether a double fits ``decimal(precision, scale)`` after rounding; much cheaper than trying the cast."""
    return F.abs(value) < float(
        Decimal(10) ** (precision - scale) - Decimal(5).scaleb(-scale - 1)
    )


def to_unscaled(value: Column, scale: int) -> Column:
    """Convert a decimal with the given ``scale`` to its unscaled integer value."""
    return (value * 10**scale).cast(_INTEGER_DECIMAL_TYPE)


def from_unscaled(unscaled: Column, precision: int, scale: int) -> Column:
    """Convert an unscaled integer back to a decimal (the inverse of ``to_unscaled``); null on overflow."""
    narrowed = unscaled.try_cast(f"decimal({precision},0)")
    return (narrowed * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def divide_rounded(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero; null unless the denominator is positive."""
    magnitude = F.abs(numerator.cast(_INTEGER_DECIMAL_TYPE))
    divisor = denominator.cast(_INTEGER_DECIMAL_TYPE)
    remainder = try_mod(magnitude, divisor)
    rounded = try_divide(magnitude - remainder, divisor).cast(_INTEGER_DECIMAL_TYPE) + (
        remainder * 2 >= divisor
    ).cast("int")
    return when(divisor > 0, when(numerator < 0, -rounded).otherwise(rounded))


def exact_mean(total: Column, count: Column, precision: int, scale: int) -> Column:
    """Return ``total / count`` as a ``decimal(precision, scale)``. ``total`` must have the same scale."""
    return from_unscaled(
        divide_rounded(to_unscaled(total, scale), count), precision, scale
    )
