"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown. Select it as a top-level column.

    Spark pushes a filter through a projection by inlining the expressions it refers to, which repeats
    expensive work such as parsing. It can't push a filter through a generator.
    """
    return explode(array(value))


def unpivot_values(
    values: Mapping[str | bool, Column], key_name: str, name: str
) -> Column:
    """Generate one row per entry of ``values``, with the key in column ``key_name`` and the value in column ``name``."""
    entries = [
        struct(lit(key).alias(key_name), value.alias(name))
        for key, value in values.items()
    ]
    return inline(array(*entries))
