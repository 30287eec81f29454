"""Parquet tables with idempotent writes.

Each table supports one writer at a time. To prevent data loss, writes to a non-empty folder that the library
did not create are rejected, and data from earlier runs is never deleted. When that data is replaced, its
files are retained in ``<output>/_tables/<name>/replaced`` until an operator removes them.
"""

import random
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from spreadscan.session import empty_dataframe
from spreadscan.sources.tables import stream_files
from spreadscan.workspace import Folder, ScratchFolder, materialize

BATCH_ID = "batch_id"
_SWAP_DIR = "swap"

# Paths of tables and partitions written entirely by this process. They need no backup when replaced.
_written_by_this_run: set[str] = set()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, primary key, partitioning and sort order.

    Each file is sorted by ``sort_by``. ``sort_across_files`` sorts globally across all files of a write,
    which reads the input twice.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    sort_across_files: bool = False

    def at(self, spark: SparkSession, root: str) -> "Table":
        return Table(self, Folder(spark, root))


class Table:
    """A ``TableSpec`` bound to an output folder. Here, a *partition* is a value of the first partition column."""

    def __init__(self, spec: TableSpec, root: Folder):
        self.spec = spec
        self.folder = root / spec.name
        self._records = root / "_tables" / spec.name
        self._spark = root.spark
        self._schema = StructType.fromDDL(spec.schema)
        self.columns = self._schema.names

    def is_new(self) -> bool:
        """Return whether no data has been written to the table yet."""
        return not _list_visible_entries(self.folder)

    def claim(self) -> None:
        """Register the folder as managed by this table, or raise if it already contains unmanaged files."""
        if not self._records.exists():
            if self.folder.children():
                raise FileExistsError(
                    f"{self.folder.path} exists and is not a table of this library"
                )
            self._records.create()
            _written_by_this_run.add(self.folder.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table's current rows. If ``partitions`` is given, others are pruned before file listing."""
        if partitions is None:
            folders = [self.folder] if self.folder.exists() else []
        else:
            folders = [
                self._partition(value)
                for value in sorted(self.partitions() & set(map(str, partitions)))
            ]
        return (
            self._read(self.folder, folders)
            if folders
            else empty_dataframe(self._spark, self.spec.schema)
        )

    def stream_batches(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream a table written by ``append_batch``. If it is sorted across files, rows arrive in that order."""
        self.claim()
        schema = f"{self.spec.schema}, {BATCH_ID} bigint"
        return stream_files(
            self._spark, self.folder.create().path, schema, batch_bytes
        ).drop(BATCH_ID)

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.spec.partition_by[0]}="
        return {
            name.removeprefix(prefix)
            for name in self.folder.children()
            if name.startswith(prefix)
        }

    def read_since(self, start_date: date) -> DataFrame:
        """Read a date-partitioned table from ``start_date`` onward, inclusive."""
        return self.read(
            [day for day in self.partitions() if day >= start_date.isoformat()]
        )

    def partitions_of(self, rows: DataFrame) -> set:
        """Return the distinct partition values in ``rows``."""
        return {
            row[0]
            for row in rows.select(self.spec.partition_by[0]).distinct().collect()
        }

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        with self._swapping() as staging_dir:
            self._writer(rows).parquet((staging_dir / "table").path)

    def replace_partitions(self, rows: DataFrame, covering: Collection = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate those in ``covering`` that receive no rows."""
        with self._swapping() as staging_dir:
            self._writer(rows).parquet((staging_dir / "partitions").path)
            for value in self.partitions() & set(map(str, covering)):
                (staging_dir / "partitions" / self._partition(value).name).create()

    def append_missing(self, rows: DataFrame) -> None:
        """Append the rows whose key is not already in the table. ``rows`` is read more than once.

        The anti join only scans the input's partitions and its range of the first key column, so the
        cost scales with the input rather than the table size.
        """
        if not self.is_new():
            leading_key = col(self.spec.key[0])
            partition_columns = self.spec.partition_by[:1]
            min_key, max_key, *affected_partitions = rows.agg(
                F.min(leading_key),
                F.max(leading_key),
                *map(collect_set, partition_columns),
            ).first()
            existing = self.read(*affected_partitions).filter(
                leading_key.between(min_key, max_key)
            )
            rows = rows.join(existing, list(self.spec.key), "left_anti")
        # Use a random attempt ID so that the commit can't pick up files left behind by a crashed run.
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
        )
        writer.parquet(self.folder.path, mode="append")

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Atomically append a micro-batch unless it already exists, and return the stored batch."""

        def write_batch(staging_dir: Folder) -> None:
            batch = rows.select([name for name in self.columns if name != BATCH_ID])
            self._sorted(batch).write.partitionBy(*self.spec.partition_by).parquet(
                staging_dir.path, mode="append"
            )
            if self.spec.sort_across_files:
                staging_dir.age_in_name_order()

        self.claim()
        target = self.folder / f"{BATCH_ID}={batch_id}"
        target.fill_once(write_batch)
        return self._read(target).drop(BATCH_ID)

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Apply ``upserts`` and ``deletes`` by key, rewriting only the affected partitions."""
        self.recover()
        if self.is_new():
            self.replace_partitions(upserts)
            return
        changes = upserts.select(*self.columns, lit(True).alias("_kept"))
        if deletes is not None:
            key_and_partition_columns = dict.fromkeys(
                self.spec.key + self.spec.partition_by
            )
            changes = changes.unionByName(
                deletes.select(*key_and_partition_columns), allowMissingColumns=True
            )
        changes = materialize(changes, "changes")
        affected_partitions = self.partitions_of(changes)
        if not affected_partitions:
            return
        unchanged = self.read(affected_partitions).join(
            changes, list(self.spec.key), "left_anti"
        )
        self.replace_partitions(
            unchanged.unionByName(changes.filter("_kept").drop("_kept")),
            covering=affected_partitions,
        )

    def seed(self, rows: DataFrame) -> None:
        """Atomically create the table from ``rows`` if it does not exist."""
        self.recover()
        if not self.folder.exists():
            self.replace(rows)

    def recover(self) -> None:
        """Complete any overwrite interrupted by a failed run. Call this before a read-modify-write."""
        for name in self._records.children():
            if name.startswith(_SWAP_DIR) and (self._records / name / "ready").exists():
                self._move_in(self._records / name)

    @contextmanager
    def _swapping(self) -> Iterator[Folder]:
        """Yield a staging folder whose files are moved into the table only after the write completes."""
        self.claim()
        self.recover()
        staging_dir = ScratchFolder(self._records, _SWAP_DIR)
        yield staging_dir
        (staging_dir / "ready").create()
        self._move_in(staging_dir)
        staging_dir.discard()

    def _move_in(self, staging_dir: Folder) -> None:
        moves = [
            (staging_dir / "partitions" / name, self.folder / name)
            for name in _list_visible_entries(staging_dir / "partitions")
        ]
        if (staging_dir / "table").exists():
            moves.append((staging_dir / "table", self.folder))
        for source, target in moves:
            if target.exists():
                is_from_this_run = {
                    target.path,
                    self.folder.path,
                } & _written_by_this_run
                target.move_to(
                    (
                        staging_dir / "old"
                        if is_from_this_run
                        else self._records / "replaced" / staging_dir.name
                    )
                    / target.name
                )
            source.move_to(target)
            if isinstance(staging_dir, ScratchFolder):
                _written_by_this_run.add(target.path)

    def _partition(self, value: str) -> Folder:
        return self.folder / f"{self.spec.partition_by[0]}={value}"

    def _read(self, base_dir: Folder, folders: Collection[Folder] = ()) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option("basePath", base_dir.path)
        return reader.parquet(
            *[folder.path for folder in folders or [base_dir]]
        ).select(self.columns)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer that enforces the table schema, coalescing small partitions and splitting large ones."""
        self.claim()
        conformed = rows.select(self.columns).to(self._schema)
        partition_columns = self.spec.partition_by
        rebalanced = (
            conformed.hint("rebalance", *partition_columns)
            if partition_columns and not self.spec.sort_across_files
            else conformed
        )
        return self._sorted(rebalanced).write.partitionBy(*partition_columns)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        sort_columns = (*self.spec.partition_by, *self.spec.sort_by)
        if self.spec.sort_across_files:
            return rows.orderBy(*sort_columns)
        return rows.sortWithinPartitions(*sort_columns) if self.spec.sort_by else rows


def _list_visible_entries(folder: Folder) -> list[str]:
    """List the folder's entries, excluding the hidden and metadata files that Spark ignores."""
    return [name for name in folder.children() if not name.startswith(("_", "."))]
