"""Shared runtime for streaming jobs: settings, checkpoints, end-of-input handling and query lifecycle."""

import json
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spreadscan.functions.time import DAY
from spreadscan.session import is_local, temporary_settings
from spreadscan.sinks.table import Table, TableSpec
from spreadscan.workspace import Folder, ScratchFolder, scratch_scope

_START_LOCK = threading.Lock()
_POLL_SECONDS = 0.2
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger interval, allowed lateness and window sizing for a streaming job.

    Jobs that emit only finalized results may quarantine rows more than ``lateness_seconds`` late.
    Jobs that upsert their tables accept arbitrarily late rows. The watermark advances in steps of
    ``slice_seconds``: smaller steps lower latency, larger ones lower cost. ``stretch_rows`` is the approximate
    number of rows per finalized window; by default it scales with the cluster's parallelism.
    """

    trigger_seconds: float = 1
    lateness_seconds: int = 10
    slice_seconds: int = 10
    stretch_rows: int | None = None


# For jobs that add files on every micro-batch to a table they also read.
EVERY_MINUTE = StreamSettings(trigger_seconds=60)

# For backfilling historical data, whose files may arrive in any order: allowed lateness is effectively unlimited.
BACKFILL = StreamSettings(
    trigger_seconds=0, lateness_seconds=10_000 * 365 * DAY, slice_seconds=300
)


class Stage:
    """A single streaming query, checkpointed in ``<output>/checkpoints/<name>``."""

    def __init__(
        self, spark: SparkSession, output: str, name: str, settings: StreamSettings
    ):
        self.folder = Folder(spark, output) / "checkpoints" / name
        self.query: StreamingQuery | None = None
        self.output = output
        self.settings = settings
        self.end_input: Callable[[], None] = lambda: None
        self._spark = spark

    def first_value(self, key: str, value: int) -> int:
        """Return the checkpoint's initial value for a setting its state depends on, storing ``value`` on first use."""
        setting_dir = self.folder / "settings" / key
        if not setting_dir.children():
            (setting_dir / str(value)).create()
        return int(setting_dir.children()[0])

    def require_unchanged(self, **settings: int) -> None:
        for setting, value in settings.items():
            initial_value = self.first_value(setting, value)
            if value != initial_value:
                raise ValueError(
                    f"{self.folder.path} was started with {setting} {initial_value}; use a new output to change it"
                )

    def catch_up(self) -> None:
        """Block until all available input is processed.

        Waits twice because the first wait can end on a file listing that began earlier and missed the newest files.
        """
        for _ in range(2):
            self.query.processAllAvailable()

    def append_to(self, rows: DataFrame, table: Table) -> "StreamJob":
        """Start appending ``rows`` to ``table`` exactly once, using the RocksDB state store by default."""
        table.claim()
        writer = (
            rows.select(table.columns)
            .writeStream.format("parquet")
            .option("path", table.folder.path)
        )
        return self._start(writer, large_state=True)

    def for_each_batch(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        at_end: Callable[[], None] | None = None,
    ) -> "StreamJob":
        """Start calling ``process_batch`` with each micro-batch and its id. A batch is replayed after a failure.

        The batch is cached during the call, and anything the call materializes is deleted when it returns.
        ``at_end`` is called if the input is marked complete.
        """
        self.end_input = at_end or self.end_input
        batch_conf = _micro_batch_conf(self._spark)

        def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                with scratch_scope(), temporary_settings(
                    batch.sparkSession, batch_conf
                ):
                    process_batch(batch, batch_id)
            finally:
                batch.unpersist()

        return self._start(
            rows.writeStream.outputMode(mode).foreachBatch(process_cached_batch)
        )

    def _start(
        self, writer: DataStreamWriter, large_state: bool = False
    ) -> "StreamJob":
        """Start the query with defaults for unset session configs. The query keeps its own copy of them."""
        # The state partition count is fixed for the checkpoint's lifetime, and executors may still be starting.
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            1 if is_local(self._spark) else 200,
        )
        defaults = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            **(_ROCKSDB_CONF if large_state else {}),
        }
        writer = writer.option("checkpointLocation", (self.folder / "query").path)
        with _START_LOCK:
            missing_conf = {
                key: value
                for key, value in defaults.items()
                if self._spark.conf.get(key, None) is None
            }
            with temporary_settings(self._spark, missing_conf):
                self.query = writer.trigger(
                    processingTime=f"{self.settings.trigger_seconds} seconds"
                ).start()
        return StreamJob([self])


def _micro_batch_conf(spark: SparkSession) -> dict[str, str]:
    """Return configs that base a micro-batch's broadcast joins on runtime statistics only.

    Spark disables adaptive query execution for stateful streams. It also estimates a micro-batch's size from
    its input, which can be empty while the state store emits millions of rows, and would broadcast those rows.
    """
    aqe_enabled_key = "spark.sql.adaptive.enabled"
    static_threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_threshold_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    return {
        aqe_enabled_key: spark.conf.get(aqe_enabled_key),
        aqe_threshold_key: spark.conf.get(aqe_threshold_key, None)
        or spark.conf.get(static_threshold_key),
        static_threshold_key: "-1",
    }


class StreamJob:
    """A group of running stages, ordered upstream first. Exiting a ``with`` block stops them."""

    def __init__(self, stages: Sequence[Stage]):
        self.stages = tuple(stages)

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available input has been processed by every stage."""
        for stage in self.stages:
            stage.catch_up()

    def finish(self) -> None:
        """Mark the input as permanently complete, flush buffered results and stop.

        Jobs that emit only finalized results treat any subsequent row as late data.
        """
        with self:
            for stage in self.stages:
                stage.catch_up()
                stage.end_input()

    def run_until(
        self, should_stop: Callable[[], bool], grace_seconds: float = 30
    ) -> None:
        """Run until ``should_stop`` returns true, raising as soon as a stage fails.

        On shutdown, available input is drained for at most ``grace_seconds``. Any remaining input
        is processed on the next run.
        """
        with self:
            while not should_stop() and all(
                stage.query.isActive for stage in self.stages
            ):
                time.sleep(_POLL_SECONDS)
            shutdown_timer = threading.Timer(grace_seconds, self.stop)
            shutdown_timer.start()
            try:
                self.catch_up()
            finally:
                shutdown_timer.cancel()

    def stop(self) -> None:
        """Stop all stages. A job restarted with the same output resumes from the checkpoints."""
        for stage in self.stages:
            stage.query.stop()


def start_all(*job_factories: Callable[[], StreamJob]) -> StreamJob:
    """Start jobs, upstream first, and combine them. If one fails to start, stop those already running."""
    with ExitStack() as stack:
        jobs = [stack.enter_context(start_job()) for start_job in job_factories]
        stack.pop_all()
    return StreamJob([stage for job in jobs for stage in job.stages])


class JsonCheckpoint:
    """A small JSON object persisted across restarts. Each version is committed before the previous is deleted."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._versions = len(names := folder.children()) and int(
            names[-1].partition("-")[0]
        )
        self._previous: ScratchFolder | None = None

    def read(self) -> dict:
        files = (
            self._folder / name / "value.json"
            for name in reversed(self._folder.children())
        )
        return next(
            (json.loads(file.read_bytes()) for file in files if file.exists()), {}
        )

    def write(self, value: dict) -> None:
        self._versions += 1
        version_dir = ScratchFolder(self._folder, f"{self._versions:012}")
        (version_dir / "draft").write_bytes(json.dumps(value).encode())
        (version_dir / "draft").move_to(version_dir / "value.json")
        if self._previous is not None:
            self._previous.discard()
        self._previous = version_dir


class StateTable:
    """A table that carries state from one micro-batch to the next.

    Spark's keyed state would route all rows of a hot key through one task. Keeping state in a table lets a
    batch use operators that split skewed keys. Batches alternate between two locations, so a replayed batch
    reads the previous batch's state intact. Every batch must write its state.
    """

    def __init__(self, stage: Stage, schema: str):
        self._root = (stage.folder / "memory").path
        self._places = TableSpec("even", schema), TableSpec("odd", schema)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._places[(batch_id - 1) % 2].at(spark, self._root).read()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._places[batch_id % 2].at(rows.sparkSession, self._root).replace(rows)
