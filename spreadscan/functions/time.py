"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_DATE_MINUTE_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"
_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer, with exact results over the full 64-bit range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the period of length ``seconds`` that contains the timestamp, counted from the epoch."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its period of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the calendar date in ``zone``, a region such as ``Asia/Seoul`` or an offset such as ``+09:00``."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with second precision, like ``2026-02-02T09:30:00Z``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_text = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_text, lit(" "), lit("T")), lit("Z"))


def parse_utc_second(text: Column) -> Column:
    """Parse the exact format produced by ``format_instant``; null for anything else."""
    return when(
        text.rlike(rf"\A{_DATE_MINUTE_PATTERN}:\d{{2}}Z\z"), text.try_cast("timestamp")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit zone; null if the zone is missing or the timestamp is invalid."""
    minute_precision_pattern = rf"\A({_DATE_MINUTE_PATTERN}){_ZONE_PATTERN}"
    normalized = when(
        text.rlike(rf"\A{_DATE_MINUTE_PATTERN}:\d{{2}}(\.\d+)?{_ZONE_PATTERN}"), text
    ).when(
        text.rlike(minute_precision_pattern),
        regexp_replace(text, minute_precision_pattern, "$1:00$2"),
    )
    return normalized.try_cast("timestamp")
