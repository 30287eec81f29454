"""Pack rows into shards with best-fit decreasing bin packing, keeping each group in a single shard.

Groups of equal size are interchangeable, so packing needs only a histogram of group sizes. The histogram is
small for any corpus: ``n`` bytes allow at most ``sqrt(2 n)`` distinct sizes. Spark builds the histogram,
ranks the groups within each size, and joins those ranks to the packing plan. The result is the same as
placing each group sequentially, without collecting groups or rows on a single machine.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from spreadscan.llm.best_fit import Placement, best_fit_decreasing, find_min_capacity
from spreadscan.llm.skew import skew_aware_join
from spreadscan.operators.ordered import total, with_running_aggregates
from spreadscan.workspace import materialize

_RANKS_PER_BLOCK = 128


def pack_shards(
    rows: DataFrame,
    size: Column,
    group_key: Column,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Pass either ``capacity``, the shard size limit, to use as few shards as the heuristic can, or ``shards``,
    the maximum shard count, to balance shard sizes. An oversized group gets its own shard.

    Null or negative sizes count as 0, each group has a size of at least 1, and null is a valid group key.
    Groups of equal size are assigned in hash order. Slots are ordered by a hash of ``doc_id`` and the group
    key, so duplicate documents are not clustered together; duplicate rows each get their own slot. Existing
    ``shard`` and ``slot`` columns are replaced, and empty input produces empty output. All columns of ``rows``
    are materialized and shuffled, so drop unneeded columns first.
    """
    if (shards is None) == (capacity is None) or (
        capacity if shards is None else shards
    ) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    keyed_df = rows.select(
        struct("*").alias("row"),
        struct(group_key.alias("key")).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct(
            xxhash64("doc_id", group_key).alias("hash"), monotonically_increasing_id()
        ).alias("order"),
    )
    members_df = materialize(keyed_df, "members")
    group_size = greatest(F.sum("size"), lit(1)).alias("size")
    groups_df = materialize(
        members_df.groupBy("group").agg(group_size, count("*").alias("members")),
        "groups",
    )

    histogram = list(
        zip(*groups_df.groupBy("size").count().toArrow().to_pydict().values())
    )
    plan = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )

    hashed_groups_df = groups_df.withColumn(
        "order", struct(xxhash64("group").alias("hash"), "group")
    )
    assignments_df = (
        _with_rank_by_key(hashed_groups_df, "size", "rank")
        .withColumn("block", floor(col("rank") / _RANKS_PER_BLOCK))
        .join(
            _explode_placements_by_block(rows.sparkSession, plan).hint("merge"),
            ["size", "block"],
        )
        .filter("rank BETWEEN first AND last")
        .select("group", "members", col("bin").cast("int").alias("shard"))
    )
    sharded_df = skew_aware_join(
        members_df, materialize(assignments_df, "assigned"), "group"
    ).select("row", "order", "shard")
    ranked_df = _with_rank_by_key(materialize(sharded_df, "placed"), "shard", "slot")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.select(*passthrough_cols, "shard", "slot")


def _with_rank_by_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` with each row's zero-based rank within ``key``, sorted by ``order``.

    Rows are bucketed by the high bits of ``order.hash`` to spread a skewed key across many tasks.
    """
    bucket_bits = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    range_bucket = shiftright("order.hash", 64 - bucket_bits)
    return with_running_aggregates(
        rows, [key], col("order"), {name: total(lit(1))}, range_bucket
    )


def _explode_placements_by_block(
    spark: SparkSession, plan: list[Placement]
) -> DataFrame:
    """Explode each placement into one row per rank block it overlaps, so that the range lookup is an equi-join."""
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    blocks = sequence(
        *[floor(col(bound) / _RANKS_PER_BLOCK) for bound in ("first", "last")]
    )
    return spark.createDataFrame(pa.table(list(columns), Placement._fields)).withColumn(
        "block", explode(blocks)
    )
