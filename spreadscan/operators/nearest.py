"""Nearest as-of joins.

Each left row is matched to the right row with equal ``on`` columns that is nearest in time. The tolerance
is inclusive, and ties in distance go to the earlier timestamp. Among right rows with that timestamp, the
last by ``seq`` is used if it is at or before the left row's timestamp, otherwise the first. Rows need
``timestamp`` and a unique ``seq``; rows with a null join key or timestamp are dropped. Columns other than
``on`` are suffixed with ``_left`` or ``_right``.

Rows are merged in time order within blocks of a few minutes, without enumerating candidate pairs.
"""

from collections.abc import Collection, Mapping, Sequence
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    element_at,
    explode,
    expr,
    last,
    least,
    lit,
    max_by,
    min_by,
    rand,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from spreadscan.functions.columns import unpivot_values
from spreadscan.functions.time import MICROS_PER_SECOND, period_index
from spreadscan.operators.blocks import (
    BLOCK_COL,
    is_primary_block,
    with_overlapping_blocks,
)

SKEW_THRESHOLD_CONF = "spark.spreadscan.crowdedBlockRows"
_DEFAULT_SKEW_THRESHOLD = 50_000
_SAMPLES_PER_SKEWED_BLOCK = 200
_MIN_BLOCK_SECONDS = 300


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tolerance_seconds: int,
    keep_unmatched: bool = False,
) -> DataFrame:
    """As-of join two tables, handling any number of rows with the same key and timestamp.

    Both sides are reduced to their distinct timestamps per key before the merge. The matches are then
    joined back to the left rows, where adaptive query execution splits any skewed partition.
    """
    join_keys = [*on, "timestamp"]
    left, right = (_drop_nulls(side, join_keys) for side in (left, right))
    payload_cols = right.drop(*on).columns
    first_and_last = [
        struct(*[agg_fn(name, "seq").alias(name) for name in payload_cols])
        for agg_fn in (min_by, max_by)
    ]
    candidates = (
        right.groupBy(*join_keys)
        .agg(array_distinct(array(*first_and_last)).alias("_ends"))
        .select(*join_keys, explode("_ends").alias("_match"))
    )
    timeline = candidates.unionByName(
        left.select(join_keys).distinct(), allowMissingColumns=True
    )
    tie_breakers = [col("_match.seq").asc_nulls_last()]
    merged = _merge(
        timeline, on, tolerance_seconds, tie_breakers, {"_nearest": col("_match")}
    )
    matches = merged.filter(col("_match").isNull()).select(
        *join_keys, col("_nearest").alias("_match")
    )
    return _select_pair_columns(
        left.join(matches, join_keys), on, left.columns, payload_cols, keep_unmatched
    )


def nearest_self_join(
    rows: DataFrame,
    source_col: str,
    pairs: Collection[tuple[str, str]],
    on: Sequence[str],
    tolerance_seconds: int,
    keep_unmatched: bool = False,
) -> DataFrame:
    """As-of join a table to itself for a small set of (left, right) ``pairs`` of ``source_col`` values.

    Each row is scanned and shuffled once regardless of how many pairs it is in, which on sparse data is over
    twice as fast as ``nearest_join``. Each key and time block goes to one task, so check ``is_skewed`` first.
    """
    if any(left == right for left, right in pairs):
        raise ValueError("a source can't be paired with itself")
    right_sources_by_left = {
        left: [right for pair_left, right in pairs if pair_left == left]
        for left, _ in pairs
    }
    try:
        sources, right_rows_first = (
            list(TopologicalSorter(right_sources_by_left).static_order()),
            True,
        )
    except CycleError:
        sources, right_rows_first = (
            sorted({name for pair in pairs for name in pair}),
            False,
        )

    # Encode each source as its 1-based index in that order, which also breaks ties within a timestamp.
    source_names = lit(sources).cast("array<string>")
    source_index = col("_place")
    payload_cols = rows.drop(*on, source_col).columns
    encoded = (
        _drop_nulls(rows, [*on, "timestamp"])
        .filter(col(source_col).isin(sources))
        .select(
            *on,
            *payload_cols,
            array_position(source_names, col(source_col)).cast("int").alias("_place"),
        )
    )
    right_indexes = {right: sources.index(right) + 1 for _, right in pairs}
    candidates = {
        f"_nearest_{index}": when(source_index == index, struct(*payload_cols))
        for index in right_indexes.values()
    }
    merged = _merge(
        encoded,
        on,
        tolerance_seconds,
        [source_index, col("seq")],
        candidates,
        right_rows_first,
    )

    right_source_col = f"{source_col}_right"
    nearest_by_source = {
        right: col(f"_nearest_{index}") for right, index in right_indexes.items()
    }
    matches = merged.filter(
        source_index.isin([sources.index(left) + 1 for left in right_sources_by_left])
    ).select(
        *on,
        *payload_cols,
        element_at(source_names, source_index).alias(source_col),
        unpivot_values(nearest_by_source, right_source_col, "_match"),
    )
    is_requested_pair = lit(False)
    for left, right_sources in right_sources_by_left.items():
        is_requested_pair |= (col(source_col) == left) & col(right_source_col).isin(
            right_sources
        )
    return _select_pair_columns(
        matches.filter(is_requested_pair),
        [*on, right_source_col],
        rows.columns,
        payload_cols,
        keep_unmatched,
    )


def is_skewed(rows: DataFrame, on: Sequence[str], tolerance_seconds: int) -> bool:
    """Estimate from a sample whether any key has enough rows in one time block to cause a straggler task.

    A block is skewed if its row count exceeds both ``SKEW_THRESHOLD_CONF`` and a tenth of an average partition.
    For data known to be dense, set the threshold to 0 to skip sampling and always report skew.
    """
    if _get_skew_threshold(rows) <= 0:
        return True
    sample = rows.select(
        sampled_block_hash(rows, on, tolerance_seconds).alias("block")
    ).filter("block IS NOT NULL")
    return sample_indicates_skew(
        rows,
        *sample.groupBy("block").count().agg(F.max("count"), F.sum("count")).first(),
    )


def sampled_block_hash(
    rows: DataFrame, on: Sequence[str], tolerance_seconds: int
) -> Column:
    """Return a hash of the key and time block for a random sample of ``rows``, and null for the rest.

    Count these in an existing pass and call ``sample_indicates_skew`` to avoid the extra scan of ``is_skewed``.
    """
    is_sampled = (rand(seed=1) < _sample_fraction(rows)) & _all_not_null(
        [*on, "timestamp"]
    )
    return when(
        is_sampled,
        xxhash64(*on, period_index("timestamp", _block_seconds(tolerance_seconds))),
    )


def sample_indicates_skew(
    rows: DataFrame, max_block_count: int | None, sample_size: int | None
) -> bool:
    """Check for skew given the count of the most frequent ``sampled_block_hash`` value and the sample size."""
    threshold = _get_skew_threshold(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return threshold <= 0 or (max_block_count or 0) > max(
        threshold * _sample_fraction(rows), 0.1 * (sample_size or 0) / num_partitions
    )


def _get_skew_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(_DEFAULT_SKEW_THRESHOLD))
    )


def _sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_SKEWED_BLOCK / max(_get_skew_threshold(rows), 1))


def _block_seconds(tolerance_seconds: int) -> int:
    """Return a block length at which at most a tenth of the rows are replicated to adjacent blocks."""
    if tolerance_seconds < 0:
        raise ValueError("the tolerance can't be negative")
    return max(_MIN_BLOCK_SECONDS, 20 * tolerance_seconds)


def _drop_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return rows.filter(_all_not_null(columns))


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _merge(
    rows: DataFrame,
    on: Sequence[str],
    tolerance_seconds: int,
    tie_breakers: Sequence[Column],
    candidates: Mapping[str, Column],
    right_rows_first: bool = True,
) -> DataFrame:
    """Add a column per entry in ``candidates`` with the nearest candidate within the tolerance, or null.

    Each candidate is a struct that is set only on right rows. ``tie_breakers`` orders rows with the same
    timestamp and must sort right rows by ``seq``; a right row at the same timestamp counts as earlier.
    ``right_rows_first`` means they also sort before the left rows, which avoids a range frame over the ties.
    """
    block_seconds = _block_seconds(tolerance_seconds)
    blocks = with_overlapping_blocks(
        rows, "timestamp", block_seconds, tolerance_seconds, tolerance_seconds
    )
    # Build the candidate structs after sorting to keep the duplicated data out of the shuffle.
    ordered = (
        blocks.repartition(BLOCK_COL, *on)
        .sortWithinPartitions(BLOCK_COL, *on, "timestamp", *tie_breakers)
        .withColumns(candidates)
    )

    ordered_window = Window.partitionBy(BLOCK_COL, *on).orderBy(
        "timestamp", *tie_breakers
    )
    row_frame = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    range_frame = (
        Window.partitionBy(BLOCK_COL, *on)
        .orderBy("timestamp")
        .rangeBetween(Window.unboundedPreceding, 0)
    )

    def forward_fill(candidate: Column) -> Column:
        if right_rows_first:
            return last(candidate, ignorenulls=True).over(row_frame)
        return max_by(
            candidate, when(candidate.isNotNull(), struct("timestamp", *tie_breakers))
        ).over(range_frame)

    earlier = {f"{name}_earlier": forward_fill(col(name)) for name in candidates}
    later = {
        f"{name}_later": expr(f"lead({name}) IGNORE NULLS").over(ordered_window)
        for name in candidates
    }
    nearest = {
        name: _pick_nearest(
            col(f"{name}_earlier"), col(f"{name}_later"), tolerance_seconds
        )
        for name in candidates
    }
    return (
        ordered.withColumns(earlier | later)
        .filter(is_primary_block("timestamp", block_seconds))
        .withColumns(nearest)
    )


def _pick_nearest(earlier: Column, later: Column, tolerance_seconds: int) -> Column:
    row_micros = unix_micros("timestamp")
    backward_gap = row_micros - unix_micros(earlier["timestamp"])
    forward_gap = unix_micros(later["timestamp"]) - row_micros
    nearest = when(
        backward_gap.isNull() | (forward_gap < backward_gap), later
    ).otherwise(earlier)
    return when(
        least(backward_gap, forward_gap) <= tolerance_seconds * MICROS_PER_SECOND,
        nearest,
    )


def _select_pair_columns(
    joined: DataFrame,
    shared_cols: Sequence[str],
    left: Sequence[str],
    right: Sequence[str],
    keep_unmatched: bool,
) -> DataFrame:
    match = col("_match")
    return (joined if keep_unmatched else joined.filter(match.isNotNull())).select(
        *shared_cols,
        *[col(name).alias(f"{name}_left") for name in left if name not in shared_cols],
        *[match[name].alias(f"{name}_right") for name in right],
    )
