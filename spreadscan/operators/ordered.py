"""Running aggregates that do not require all rows of a key to be in one partition.

``Window.partitionBy(key).orderBy(position)`` sorts a whole key in one task. Here the position is first
bucketed into ranges of roughly equal size. Windows are evaluated per key and range, then combined with
the aggregate of the preceding ranges, taken from a summary with one row per key and range.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    struct,
    when,
    width_bucket,
)

RANGE_COL = "_range"
SINGLE_RANGE = 0

_RANGES_PER_PARTITION = 4
_ROWS_WORTH_A_RANGE = 10_000
_ROWS_PER_TASK = 500_000
_MIN_RANGES = 32
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 20


def with_range_id(
    rows: DataFrame,
    position: Column,
    tie_breaker: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``RANGE_COL``, which buckets the numeric, non-null ``position`` into ordered ranges of similar size.

    Rows with the same position share a range, unless ``tie_breaker`` is given to order them and split
    skewed positions. Boundaries come from a bounded sample of ``rows``, or of ``like`` if given as a cheaper
    source. They are then fixed, so range assignment is deterministic across tasks and retries.
    """
    sort_cols = [position] if tie_breaker is None else [position, tie_breaker]
    population = (rows if like is None else like).select(
        [column.cast("double") for column in sort_cols]
    )
    row_count = population.count()
    num_ranges = max(_MIN_RANGES, _range_count(rows, row_count))
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1))
    sample = sorted(
        row
        for row in population.sample(fraction, seed=1).collect()
        if math.isfinite(row[0])
    )
    split_points = sample[:: max(1, len(sample) // num_ranges)] or [(0.0, 0.0)]

    boundaries = [point[0] for point in split_points]
    if tie_breaker is None:
        return _with_bucket(rows, RANGE_COL, position, boundaries)
    # Each boundary value gets its own odd-numbered bucket, which the tie-breaker then subdivides.
    position_bucketed = _with_bucket(
        rows,
        RANGE_COL,
        position,
        boundaries + [math.nextafter(boundary, math.inf) for boundary in boundaries],
    )
    tie_bucketed = _with_bucket(
        position_bucketed, "_tie", tie_breaker, [point[1] for point in split_points]
    )
    return tie_bucketed.withColumn(
        RANGE_COL,
        col(RANGE_COL) * (len(split_points) + 1) + col(RANGE_COL) % 2 * col("_tie"),
    ).drop("_tie")


@dataclass(frozen=True)
class SizedRanges:
    """A range ID expression and the number of partitions the rows require."""

    number: Column
    tasks: int


def equal_width_ranges(
    rows: DataFrame, position_col: str
) -> SizedRanges | Column | int:
    """Build equal-width ``ranges`` over roughly uniform integers, such as a micro-batch's sequence numbers.

    Takes one pass and no sampling. Positions below the minimum in ``rows`` fall into the first range.
    Inputs too large for one task are partitioned by row count, even if the session has few shuffle partitions.
    """
    min_position, max_position, row_count = rows.agg(
        F.min(position_col), F.max(position_col), count("*")
    ).first()
    num_tasks = math.ceil(row_count / _ROWS_PER_TASK)
    num_ranges = _range_count(rows, row_count, num_tasks)
    if num_ranges <= 1:
        return SINGLE_RANGE
    range_id = width_bucket(
        col(position_col).cast("double") - min_position,
        lit(0),
        lit(max_position - min_position + 1.0),
        num_ranges,
    )
    return (
        range_id
        if num_tasks == 1
        else SizedRanges(
            range_id, max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        )
    )


def _range_count(rows: DataFrame, row_count: int, min_partitions: int = 1) -> int:
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return min(
        _RANGES_PER_PARTITION * num_partitions,
        row_count // _ROWS_WORTH_A_RANGE,
        _MAX_RANGES,
    )


def _with_bucket(
    rows: DataFrame, name: str, value: Column, boundaries: Sequence[float]
) -> DataFrame:
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket", handleInvalid="keep"
    )
    bucketed = bucketizer.transform(rows.withColumn("_value", value))
    return bucketed.select(*rows.columns, col("_bucket").cast("long").alias(name))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over preceding rows. Build one with ``latest``, ``highest`` or ``total``."""

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        over_window=lambda column: last(column, ignorenulls=True),
        over_group=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        combine=coalesce,
    )


def highest(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate(
        value,
        over_window=F.max,
        over_group=lambda column, _: F.max(column),
        combine=greatest,
    )


def total(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_group=lambda column, _: F.sum(column),
        combine=lambda range_sum, preceding_sum: coalesce(range_sum, lit(0))
        + coalesce(preceding_sum, lit(0)),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    ranges: SizedRanges | Column | int | None = None,
) -> DataFrame:
    """Add aggregates over the rows with the same ``keys`` that strictly precede each row by ``position``.

    Keys must not be null and positions must be unique within a key. ``keys`` may be empty. The input
    is scanned more than once, so materialize it first if it is expensive to compute.

    Pass ``ranges`` to skip sampling when range sizes have a known bound, e.g. the hour for rows already
    reduced to one per second. It must be non-decreasing in ``position``. For inputs known to be small,
    pass ``SINGLE_RANGE`` to use a plain window.
    """
    range_id, num_partitions = (
        (ranges.number, ranges.tasks)
        if isinstance(ranges, SizedRanges)
        else (ranges, None)
    )
    bucketed = (
        with_range_id(rows, position)
        if ranges is None
        else rows.withColumn(RANGE_COL, lit(range_id))
    )
    if ranges is SINGLE_RANGE:
        bucketed = bucketed.withColumns(
            {f"_before_{name}": lit(None) for name in aggregates}
        )
    else:
        # The join and the window share this shuffle. Spark does not coalesce an explicit partition count.
        partitioned = (
            bucketed
            if num_partitions is None
            else bucketed.repartition(num_partitions, *keys, RANGE_COL)
        )
        bucketed = partitioned.join(
            _aggregate_preceding_ranges(bucketed, keys, position, aggregates),
            [*keys, RANGE_COL],
            "left",
        )
    preceding_rows = (
        Window.partitionBy(*keys, RANGE_COL)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed.select(
        *rows.columns,
        *[
            aggregate.combine(
                aggregate.over_window(aggregate.value).over(preceding_rows),
                col(f"_before_{name}"),
            ).alias(name)
            for name, aggregate in aggregates.items()
        ],
    )


def _aggregate_preceding_ranges(
    bucketed: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    summaries = bucketed.groupBy(*keys, RANGE_COL).agg(
        *[
            aggregate.over_group(aggregate.value, position).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        *keys,
        RANGE_COL,
        *[
            aggregate.over_window(col(name))
            .over(preceding_ranges)
            .alias(f"_before_{name}")
            for name, aggregate in aggregates.items()
        ],
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    tie_breakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Number each key's rows from 1 by ``position``, then ``tie_breakers``, the first of which splits skewed positions."""
    bucketed = with_range_id(rows, position, col(tie_breakers[0]))
    numbered = with_running_aggregates(
        bucketed,
        keys,
        struct(position, *tie_breakers),
        {name: total(lit(1))},
        col(RANGE_COL),
    )
    return numbered.withColumn(name, col(name) + 1).drop(RANGE_COL)
