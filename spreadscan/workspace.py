"""Helpers for folders and intermediate tables on the cluster's shared storage."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spreadscan.session import is_local

_scoped_scratch: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so that it resolves identically on every node."""
        return self._fs.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._location).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def last_numbered(self) -> "Folder | None":
        """Return the highest-numbered subfolder (see ``next_numbered``), or None if there is none."""
        numbered_names = [name for name in self.children() if name.isdigit()]
        return self / max(numbered_names, key=int) if numbered_names else None

    def next_numbered(self) -> "Folder":
        """Return the next unused subfolder path for a run's output: ``000001``, ``000002`` and so on."""
        return (
            self
            / f"{max((int(name) for name in self.children() if name.isdigit()), default=0) + 1:06}"
        )

    def create(self) -> "Folder":
        self._fs.mkdirs(self._location)
        return self

    def fill_once(self, write: Callable[["Folder"], None]) -> None:
        """If the folder does not exist, call ``write`` on a hidden staging folder and atomically rename it into place."""
        if not self.exists():
            staging_folder = ScratchFolder(
                Folder(self.spark, self.path.rpartition("/")[0]), "_staged"
            )
            write(staging_folder)
            staging_folder.move_to(self)

    def age_in_name_order(self) -> None:
        """Set increasing modification times in file name order, since file stream sources read the oldest file first."""
        mtime_ms = 0
        for name in self.children():
            file_path = (self / name)._location
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._fs.setTimes(file_path, mtime_ms, -1)
            if self._fs.getFileStatus(file_path).getModificationTime() != mtime_ms:
                raise OSError(
                    f"the file system of {self.path} does not keep the times of files"
                )

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the file already exists."""
        stream = self._fs.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        self._fs.mkdirs(target._location.getParent())
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def discard(self) -> None:
        self._fs.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="spreadscan-")
        sc.setCheckpointDir(path)
    return Folder(spark, path) / "spreadscan"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for runs without an explicit output path."""
    return f"{get_shared_folder(spark).path}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics. The
    table is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    scratch = ScratchFolder(get_shared_folder(spark), "scratch")
    scoped_folders = _scoped_scratch.get()
    if scoped_folders is None:
        scratch.discard_at_exit()
    else:
        scoped_folders.append(scratch)
    path = f"{scratch.path}/{name}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that long-running jobs do not accumulate temporary data."""
    folders: list[ScratchFolder] = []
    token = _scoped_scratch.set(folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in folders:
            folder.discard()
