"""Throttle rows per key with a cooldown period."""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from spreadscan.functions.time import MICROS_PER_SECOND

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_cooldown(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    time_col: str,
    cooldown_seconds: int,
) -> DataFrame:
    """Keep each key's first row by ``order_col``, then rows at least ``cooldown_seconds`` after the last kept row.

    Each decision depends on the previous one, so a key's rows are processed sequentially in one task.
    Deduplicate hot keys to one row per timestamp first.
    """

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooldown_end = 0
        for batch in batches:
            timestamps = batch[time_col].cast(pa.int64()).to_numpy().tolist()
            keep_mask = batch["_is_first"].to_numpy(zero_copy_only=False).tolist()
            for i, timestamp in enumerate(timestamps):
                if keep_mask[i] or timestamp >= cooldown_end:
                    keep_mask[i], cooldown_end = (
                        True,
                        timestamp + cooldown_seconds * MICROS_PER_SECOND,
                    )
            yield batch.drop_columns("_is_first").filter(
                pa.array(keep_mask, pa.bool_())
            )

    flagged = rows.withColumn(
        "_is_first",
        row_number().over(Window.partitionBy(*keys).orderBy(order_col)) == 1,
    )
    return flagged.sortWithinPartitions(*keys, order_col).mapInArrow(
        throttle_batches, rows.schema
    )
