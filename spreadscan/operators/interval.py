"""Interval join for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spreadscan.operators.blocks import BLOCK_COL, with_overlapping_blocks


def interval_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    """Join rows with equal ``on`` columns whose ``timestamp`` differs by at most the tolerance.

    Columns other than ``on`` are suffixed with ``_left`` or ``_right``. The join key includes a short time
    block, which spreads a hot key across tasks and compares each row only with rows close in time.
    In batch queries, adaptive query execution also splits a single skewed block. Streaming inputs must
    have a watermark on ``timestamp`` so that Spark can evict old rows from the join state.
    """
    if tolerance_seconds < 0:
        raise ValueError("the tolerance can't be negative")
    block_seconds = max(1, 4 * tolerance_seconds)
    left_blocks = with_overlapping_blocks(left, "timestamp", block_seconds)
    right_blocks = with_overlapping_blocks(
        right, "timestamp", block_seconds, tolerance_seconds, tolerance_seconds
    )

    tolerance = expr(f"INTERVAL {tolerance_seconds} SECONDS")
    left_time = col("l.timestamp")
    conditions = [col(f"l.{key}") == col(f"r.{key}") for key in (BLOCK_COL, *on)]
    conditions.append(
        col("r.timestamp").between(left_time - tolerance, left_time + tolerance)
    )
    # Both sides grow with the data, so force a sort-merge join even if the size estimate allows a broadcast.
    joined = left_blocks.alias("l").join(
        right_blocks.alias("r").hint("merge"), conditions
    )
    return joined.select(
        *[col(f"l.{key}") for key in on],
        *[
            col(f"l.{name}").alias(f"{name}_left")
            for name in left.columns
            if name not in on
        ],
        *[
            col(f"r.{name}").alias(f"{name}_right")
            for name in right.columns
            if name not in on
        ],
    )
