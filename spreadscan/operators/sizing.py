"""Choose a join strategy from the actual row count."""

from pyspark.sql import DataFrame

MAX_BROADCAST_ROWS = 500_000


def with_join_hint(
    rows: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Use this where Spark badly underestimates the size, e.g. after exploding arrays from a small file.
    """
    return rows.hint("broadcast" if rows.count() <= max_broadcast_rows else "merge")
