"""Process event-time windows once the watermark has passed them.

Rows are buffered in Parquet files partitioned by day rather than in Spark's state store. A job checkpoints only
its progress and the files still pending. When a large range is finalized at once, such as at the end of a backlog,
it is split into windows of bounded size, each committed before the next. Pre-epoch timestamps are supported.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from spreadscan.functions.time import DAY, MICROS_PER_SECOND, floor_div
from spreadscan.session import empty_dataframe
from spreadscan.sinks.table import BATCH_ID, TableSpec
from spreadscan.streaming.runtime import JsonCheckpoint, Stage, StreamJob
from spreadscan.workspace import Folder, ScratchFolder, scratch_scope

log = logging.getLogger(__name__)

_LATE_QUARANTINE_PATH = "quarantine/late"
_WINDOW_ROWS_PER_CORE = 2_000_000
_MAX_MICROS = 1 << 62


@dataclass(frozen=True)
class FinalizedWindow:
    """The event-time range ``[start, end)`` in microseconds. ``rows`` includes the look-back and look-ahead margins.

    Windows are numbered consecutively. The last window may be replayed after a failure.
    """

    number: int
    start: int
    end: int
    rows: DataFrame

    def covers(self, time_col: Column | str) -> Column:
        return unix_micros(time_col).between(self.start, self.end - 1)


@dataclass
class _FinalizerState:
    """Checkpointed progress of a ``WindowFinalizer``.

    Event time before ``closed`` is finalized. ``ends`` holds the end times of pending windows, and ``pieces``
    describes the directories of buffered rows.
    """

    batch_id: int = -1
    stretches: int = 0
    closed: int = -_MAX_MICROS
    ends: list[int] = field(default_factory=list)
    clocks: dict[str, int] = field(default_factory=dict)
    pieces: list[dict] = field(default_factory=list)


class WindowFinalizer:
    """Buffers rows with the given ``schema`` and passes each ``FinalizedWindow`` to ``process_window``.

    A window includes ``look_back`` and ``look_ahead`` seconds of surrounding rows and ends on a multiple of
    ``unit_seconds``. ``feed`` names a low-cardinality column; the watermark follows the slowest feed seen in
    the last two micro-batches. Late rows that would change a finalized window are quarantined.

    With ``feeds_apart``, each buffer file is sorted by ``feed``, so filtering on it skips other feeds' Parquet pages.
    """

    def __init__(
        self,
        stage: Stage,
        schema: str,
        time_col: str,
        process_window: Callable[[FinalizedWindow], None],
        look_back: int = 0,
        look_ahead: int = 0,
        unit_seconds: int = 1,
        feed: str | None = None,
        feeds_apart: bool = False,
    ):
        self._stage = stage
        self._time = time_col
        self._process = process_window
        self._feed = feed
        self._order = ["_day", feed, "_micros"] if feeds_apart else ["_day", "_micros"]
        self._spark = stage.folder.spark
        self._schema = f"{schema}, _micros bigint"
        self._back = look_back * MICROS_PER_SECOND
        self._ahead = look_ahead * MICROS_PER_SECOND
        self._unit = unit_seconds * MICROS_PER_SECOND
        self._late = TableSpec(
            f"{_LATE_QUARANTINE_PATH}/job={stage.folder.name}", schema
        )
        self._waiting = stage.folder / "waiting"
        self._landed: list[ScratchFolder] = []
        self._bookmark = JsonCheckpoint(stage.folder / "progress")
        self._progress = _FinalizerState(**self._bookmark.read())

    def start(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamJob:
        """Start consuming ``rows``. If given, ``process_batch`` receives each micro-batch and must call ``take``."""
        return self._stage.for_each_batch(
            rows, process_batch or self.take, at_end=self._close
        )

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Buffer a micro-batch and process the windows it finalizes. Event times must not be null."""
        self._work_off()
        if batch_id > self._progress.batch_id:
            self._plan(self._land(batch, batch_id))
            self._work_off()

    def _close(self) -> None:
        self._work_off()
        self._plan(_MAX_MICROS)
        self._work_off()

    def _land(self, batch: DataFrame, batch_id: int) -> int:
        """Buffer on-time rows, quarantine late rows and return the watermark in microseconds."""
        progress = self._progress
        settings = self._stage.settings
        micros = col("_micros")
        annotated = batch.withColumn("_micros", unix_micros(self._time)).withColumns(
            {
                "_day": floor_div(micros, DAY * MICROS_PER_SECOND),
                "_late": micros < progress.closed + self._ahead,
            }
        )
        feed = col(self._feed) if self._feed else lit("")
        group_stats = (
            annotated.groupBy("_late", "_day", feed)
            .agg(F.min(micros), F.max(micros), count("*"))
            .collect()
        )
        on_time_stats = [group[1:] for group in group_stats if not group[0]]
        if late_count := sum(group[-1] for group in group_stats if group[0]):
            self._late.at(batch.sparkSession, self._stage.output).append_batch(
                annotated.filter("_late"), batch_id
            )
            log.warning(
                "%s, batch %d: %d rows came too late",
                self._stage.folder.name,
                batch_id,
                late_count,
            )
        progress.batch_id = batch_id
        if not on_time_stats:
            return progress.closed

        folder = ScratchFolder(self._waiting, "batch")
        feed_times = {}
        self._landed.append(folder)
        on_time_rows = (
            annotated.filter("NOT _late")
            .drop("_late")
            .hint("rebalance", "_day")
            .sortWithinPartitions(self._order)
        )
        on_time_rows.write.partitionBy("_day").parquet(folder.path, mode="append")
        for day, feed_name, min_micros, max_micros, row_count in on_time_stats:
            progress.pieces.append(
                {
                    "batch": folder.name,
                    "day": day,
                    "first": min_micros,
                    "last": max_micros,
                    "rows": row_count,
                }
            )
            feed_times[feed_name] = max(
                max_micros,
                feed_times.get(feed_name, max_micros),
                progress.clocks.get(feed_name, max_micros),
            )
        slowest_feed_time, progress.clocks = (
            min((progress.clocks | feed_times).values()),
            feed_times,
        )
        step = -(-settings.slice_seconds * MICROS_PER_SECOND // self._unit) * self._unit
        return (
            (
                slowest_feed_time
                - settings.lateness_seconds * MICROS_PER_SECOND
                - self._ahead
            )
            // step
            * step
        )

    def _plan(self, watermark: int) -> None:
        """Split event time up to ``watermark`` into windows, unless no row has fallen in that range yet."""
        progress = self._progress
        partitions = self._pieces_for(progress.closed, watermark)
        if watermark > progress.closed and (partitions or progress.stretches):
            target_rows = self._stage.settings.stretch_rows
            target_rows = (
                target_rows
                or _WINDOW_ROWS_PER_CORE * self._spark.sparkContext.defaultParallelism
            )
            num_windows = (
                sum(partition["rows"] for partition in partitions) // target_rows + 1
            )
            probabilities = [i / num_windows for i in range(1, num_windows)]
            quantiles = probabilities and self._read(
                progress.closed, watermark
            ).approxQuantile("_micros", probabilities, 0.02 / num_windows)
            window_ends = {
                int(quantile) // self._unit * self._unit for quantile in quantiles
            }
            progress.ends = [
                *sorted(
                    end for end in window_ends if progress.closed < end < watermark
                ),
                watermark,
            ]
        self._bookmark.write(asdict(progress))

    def _work_off(self) -> None:
        progress = self._progress
        while progress.ends:
            start, end = progress.closed, progress.ends[0]
            with scratch_scope():
                self._process(
                    FinalizedWindow(
                        progress.stretches,
                        start,
                        end,
                        self._read(start, end).drop("_micros"),
                    )
                )
            progress.stretches, progress.closed = (
                progress.stretches + 1,
                progress.ends.pop(0),
            )
            progress.pieces = self._pieces_for(end, _MAX_MICROS)
            self._bookmark.write(asdict(progress))
            pending_batches = {partition["batch"] for partition in progress.pieces}
            for folder in [
                folder for folder in self._landed if folder.name not in pending_batches
            ]:
                self._landed.remove(folder)
                folder.discard()

    def _pieces_for(self, start: int, end: int) -> list[dict]:
        lower_bound = start - self._back
        upper_bound = end + self._ahead
        return [
            partition
            for partition in self._progress.pieces
            if partition["last"] >= lower_bound and partition["first"] < upper_bound
        ]

    def _read(self, start: int, end: int) -> DataFrame:
        paths = {
            f"{self._waiting.path}/{partition['batch']}/_day={partition['day']}"
            for partition in self._pieces_for(start, end)
        }
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        buffered_rows = self._spark.read.schema(self._schema).parquet(*sorted(paths))
        return buffered_rows.filter(
            col("_micros").between(start - self._back, end + self._ahead - 1)
        )


def count_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Count the late rows quarantined by each ``job`` under ``output``."""
    folder = Folder(spark, output) / _LATE_QUARANTINE_PATH
    schema = f"job string, {BATCH_ID} bigint"
    late_rows = (
        spark.read.schema(schema).parquet(folder.path)
        if folder.exists()
        else empty_dataframe(spark, schema)
    )
    return late_rows.groupBy("job").agg(count("*").alias("late_rows"))
