"""Split time series into blocks, so that a hot key's history is distributed across many tasks.

A window with a bounded look-back or look-ahead can be partitioned by key *and* block. Rows near a
boundary are replicated into the adjacent block as context; filter on ``is_primary_block`` to drop the copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence

from spreadscan.functions.time import period_index, add_seconds

BLOCK_COL = "_block"


def with_overlapping_blocks(
    rows: DataFrame,
    time_col: str,
    block_seconds: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Add ``BLOCK_COL``, replicating each row into every block whose window frames can include it.

    ``look_back`` and ``look_ahead`` are the inclusive window frame bounds, in seconds.
    """
    if not look_back and not look_ahead:
        return rows.withColumn(BLOCK_COL, period_index(time_col, block_seconds))
    first_block = period_index(add_seconds(time_col, -look_ahead), block_seconds)
    last_block = period_index(add_seconds(time_col, look_back), block_seconds)
    return rows.withColumn(BLOCK_COL, explode(sequence(first_block, last_block)))


def is_primary_block(time_col: str, block_seconds: int) -> Column:
    return col(BLOCK_COL) == period_index(time_col, block_seconds)
