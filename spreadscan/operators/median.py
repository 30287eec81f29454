"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from spreadscan.operators.ordered import RANGE_COL, with_range_id


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``count`` and ``median``, averaging the two middle values for an even count.

    Spark's built-in ``median`` collects a group's distinct values in one task. This counts rows per
    value range instead, then sorts only the range that contains the median. Keys must not be
    null and values must be finite. The input is scanned more than once.
    """
    bucketed = with_range_id(rows.select(*keys, value_col), col(value_col))
    size = col("_size")
    preceding_count = col("_before")
    group_count = col("count")
    contains_median = (2 * preceding_count <= group_count) & (
        2 * (preceding_count + size) >= group_count
    )

    group_window = Window.partitionBy(*keys)
    median_ranges = (
        bucketed.groupBy(*keys, RANGE_COL)
        .agg(count("*").alias("_size"))
        .withColumns(
            {
                "count": F.sum(size).over(group_window),
                "_before": F.sum(size).over(group_window.orderBy(RANGE_COL)) - size,
            }
        )
        .filter(contains_median)
        .drop("_size")
    )
    median_values = (
        bucketed.groupBy(*keys, RANGE_COL, value_col)
        .agg(count("*").alias("_size"))
        .join(median_ranges, [*keys, RANGE_COL])
        .withColumn(
            "_before",
            preceding_count
            + F.sum(size).over(Window.partitionBy(*keys, RANGE_COL).orderBy(value_col))
            - size,
        )
        .filter(contains_median)
    )
    return median_values.groupBy(*keys).agg(
        F.max(group_count).alias("count"), avg(value_col).alias("median")
    )
