"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

MAX_CLASSES = 512

_OVERSAMPLING_FACTOR = 2
_HASH_RANGE = 1 << 52


def stratified_sample(
    rows: DataFrame,
    label_col: str,
    value_col: str,
    max_rows: int,
    max_bytes: int | None = None,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct values per non-null label, with a 1-based ``rank``.

    Values are selected in hash order, so the sample does not depend on partitioning. If ``max_bytes`` is set,
    it caps the total size of each label's sample, and values larger than a tenth of it are excluded.

    Rows are downsampled before the shuffle, so no task processes much more than one label's sample. The
    sampling rate is based on each label's distinct count, so duplicates do not displace other values.
    """
    value_bytes = octet_length(col(value_col).cast("string"))
    rows = rows.select(label_col, value_col).dropna()
    rows = rows if max_bytes is None else rows.filter(value_bytes <= max_bytes // 10)
    distinct_counts = (
        rows.groupBy(label_col)
        .agg(approx_count_distinct(value_col).alias("count"))
        .limit(MAX_CLASSES + 1)
        .toArrow()
    )
    if len(distinct_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    downsampled_df = (
        rows.join(
            broadcast(rows.sparkSession.createDataFrame(distinct_counts)), label_col
        )
        .withColumn("draw", pmod(xxhash64(value_col), lit(_HASH_RANGE)) / _HASH_RANGE)
        .filter(col("draw") * col("count") < _OVERSAMPLING_FACTOR * max_rows)
        .distinct()
    )
    running_window = (
        Window.partitionBy(label_col)
        .orderBy("draw", value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = downsampled_df.withColumns(
        {
            "rank": row_number().over(running_window),
            "bytes": F.sum(value_bytes).over(running_window),
        }
    )
    within_byte_limit = lit(True) if max_bytes is None else col("bytes") <= max_bytes
    return ranked_df.filter((col("rank") <= max_rows) & within_byte_limit).select(
        label_col, value_col, "rank"
    )
