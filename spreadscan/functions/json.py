"""Strict JSON parsing on top of ``from_json``, which by itself ignores trailing content after the first value.

A field declared as ``string`` holds the text of a value of any JSON type, and is the fastest to read. A
field declared as ``variant`` preserves the type, and distinguishes a null from a missing key.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    from_json,
    get,
    is_variant_null,
    left,
    lit,
    schema_of_variant,
    size,
    transform,
    try_validate_utf8,
    when,
)

from spreadscan.functions.columns import with_pushdown_barrier
from spreadscan.functions.prices import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Possible first characters of a serialized object, array, number or boolean. An infinite number is quoted.
_NON_STRING_START_CHARS = '{[-0123456789tf"'
# Randomized per process so that input data cannot spoof the sentinel.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse text into a struct of ``fields`` (DDL); null unless the text is exactly one JSON object.

    The result is wrapped in ``with_pushdown_barrier``, so select it as a top-level column.
    """
    return _parse_single_value(
        text,
        f"struct<{fields}, {_SENTINEL_KEY} boolean>",
        _SENTINEL_JSON,
        lambda last: last[_SENTINEL_KEY],
    )


def parse_json_object_array(text: Column, fields: str) -> Column:
    """Like ``parse_json_object``, but for text that is exactly one JSON array of objects."""
    schema = f"array<struct<{fields}, {_SENTINEL_KEY} boolean>>"
    return _parse_single_value(
        text, schema, f"[{_SENTINEL_JSON}]", lambda last: get(last, 0)[_SENTINEL_KEY]
    )


def _parse_single_value(
    text: Column, schema: str, sentinel: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``[text, sentinel]``; the sentinel is the second element only if the text is one complete value."""
    parsed = from_json(
        concat(lit("["), text, lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )

    def first_if_complete(values: Column) -> Column:
        return when((size(values) == 2) & is_sentinel(get(values, 1)), get(values, 0))

    return with_pushdown_barrier(transform(array(parsed), first_if_complete)[0])


def is_json_missing(value: Column) -> Column:
    """Check whether the key is missing or its value is null."""
    return value.isNull() | is_variant_null(value)


def json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Return a finite JSON number as a double; null for anything else, including quoted numbers."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        finite_or_null(value.try_cast("double")),
    )


def get_string_field(text: Column, parsed: Column, key: str) -> Column:
    """Return a ``string`` field of ``parse_json_object(text, ...)``; null unless the value was a JSON string.

    The first character almost always identifies a string. The text is reparsed only when it is ambiguous.
    """
    is_ambiguous = contains(lit(_NON_STRING_START_CHARS), left(parsed[key], lit(1)))
    return when(
        is_ambiguous, json_string(from_json(text, f"{key} variant")[key])
    ).otherwise(parsed[key])
