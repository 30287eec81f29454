"""Repartition by key and sort within partitions, splitting skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    struct,
    width_bucket,
)

MAX_ROWS_PER_KEY = 250_000


def repartition_and_sort_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Repartition by ``keys`` and sort each key by the numeric ``order_col``. ``rows`` is scanned twice.

    Only keys with more than ``max_rows`` rows are split, into ranges of ``order_col``. To bound the broadcast,
    no more keys are split than there are shuffle partitions; any other key is smaller than an average partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_key", struct(*keys))
    position = col(order_col).cast("double")
    key_stats = keyed.groupBy("_key").agg(
        count("*").alias("_rows"),
        F.min(position).alias("_first"),
        F.max(position).alias("_last"),
    )
    skewed_keys = (
        key_stats.filter(col("_rows") > max_rows)
        .orderBy(desc("_rows"), "_key")
        .limit(num_partitions)
    )
    bucket = width_bucket(
        position, "_first", col("_last") + 1, ceil(col("_rows") / max_rows)
    )
    bucketed = keyed.join(broadcast(skewed_keys), "_key", "left").select(
        *rows.columns, bucket.alias("_piece")
    )
    return (
        bucketed.repartition(*keys, "_piece")
        .sortWithinPartitions(*keys, order_col)
        .drop("_piece")
    )
