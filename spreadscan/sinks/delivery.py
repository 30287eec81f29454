"""Send records to a downstream service in chunks and retry rejected records."""

import importlib
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from spreadscan.operators.keyed import MAX_ROWS_PER_KEY, repartition_and_sort_by_key

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-task buffer limit for one output file or one round of retries.
_MAX_BUFFERED_BYTES = 32 << 20


@dataclass(frozen=True)
class DeliveryPolicy:
    """Chunking and retry settings. Backoff starts at ``first_wait_seconds`` and doubles with each further retry."""

    chunk_size: int = 100
    max_attempts: int = 3
    first_wait_seconds: float = 0.2
    max_rows_per_key: int = MAX_ROWS_PER_KEY


class Destination(Protocol):
    """A downstream service. It is called on executors, so it must be picklable.

    If it defines ``flush``, each task calls it before finishing and before its outcomes are committed.
    """

    def __call__(self, chunk: pa.RecordBatch, attempt: int) -> Sequence[str | None]:
        """Send each row's ``data`` with its ``partition_key`` and return one error code per row (None on success).

        An exception fails the task, and Spark's task retry then resends that task's records.
        """


@dataclass
class FolderDestination:
    """Accepts all records and buffers them per task to write as few Parquet files as possible under ``uri``."""

    uri: str
    _held: list[pa.RecordBatch] = field(default_factory=list, init=False, repr=False)
    _held_bytes: int = field(default=0, init=False, repr=False)

    def __call__(self, chunk: pa.RecordBatch, attempt: int) -> list[None]:
        self._held.append(chunk.select(["record_id", "partition_key", "data"]))
        self._held_bytes += self._held[-1].nbytes
        if self._held_bytes > _MAX_BUFFERED_BYTES:
            self.flush()
        return [None] * chunk.num_rows

    def flush(self) -> None:
        if self._held:
            filesystem, folder = pyarrow.fs.FileSystem.from_uri(self.uri)
            filename = f"{uuid.uuid4().hex}.parquet"
            # Write to a hidden file and rename it, so readers never see a partial file from a lost executor.
            pq.write_table(
                pa.Table.from_batches(self._held),
                f"{folder}/.{filename}",
                filesystem=filesystem,
            )
            filesystem.move(f"{folder}/.{filename}", f"{folder}/{filename}")
            self._held, self._held_bytes = [], 0


class KinesisDestination:
    """An Amazon Kinesis stream. Executors need ``boto3``, which resolves the region and credentials automatically."""

    # Kinesis rejects the entire request if any partition key is empty.
    _EMPTY_KEY = "-"

    def __init__(
        self, stream_name: str, client_factory: Callable[[], Any] | None = None
    ):
        self._stream = stream_name
        self._connect = client_factory or (
            lambda: importlib.import_module("boto3").client("kinesis")
        )

    @cached_property
    def _client(self) -> Any:
        return self._connect()

    def __call__(self, chunk: pa.RecordBatch, attempt: int) -> list[str | None]:
        records = [
            {"PartitionKey": key or self._EMPTY_KEY, "Data": data.encode()}
            for key, data in zip(
                chunk["partition_key"].to_pylist(), chunk["data"].to_pylist()
            )
        ]
        results = self._client.put_records(StreamName=self._stream, Records=records)[
            "Records"
        ]
        return [result.get("ErrorCode") for result in results]


@dataclass(frozen=True)
class RejectionReplayDestination:
    """Replays recorded rejections from each row's ``answers`` column, which holds one error code per attempt.

    Rows that are not rejected are forwarded to ``destination``.
    """

    destination: Destination

    def __call__(self, chunk: pa.RecordBatch, attempt: int) -> list[str | None]:
        error_codes = [
            recorded[attempt - 1] if recorded else None
            for recorded in chunk["answers"].to_pylist()
        ]
        forward_indices = [
            index for index, code in enumerate(error_codes) if code is None
        ]
        if forward_indices:
            for index, code in zip(
                forward_indices,
                self.destination(chunk.take(forward_indices), attempt),
                strict=True,
            ):
                error_codes[index] = code
        return error_codes

    def flush(self) -> None:
        _flush(self.destination)


def deliver_records(
    records: DataFrame,
    destination: Destination,
    policy: DeliveryPolicy = DeliveryPolicy(),
) -> DataFrame:
    """Send records and add their ``attempts``, last ``error_code`` and ``status`` (``delivered`` or ``failed``).

    Records are sent as a side effect of evaluating the result, so run exactly one action on it. ``records``
    is read twice. Delivery is at-least-once. Each key's records are sent by a single task in ``record_id``
    order, unless the key exceeds the policy's ``max_rows_per_key``. Rejected records from multiple chunks
    are retried together after a single backoff, so they arrive out of order.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _send_with_retries(batches, destination, policy)
        _flush(destination)

    schema = (
        StructType([*records.schema])
        .add("attempts", "integer")
        .add("error_code", "string")
    )
    sorted_records = repartition_and_sort_by_key(
        records, ["partition_key"], "record_id", policy.max_rows_per_key
    )
    status = when(col("error_code").isNull(), "delivered").otherwise("failed")
    return sorted_records.mapInArrow(send_partition, schema).withColumn(
        "status", status
    )


def _send_with_retries(
    batches: Iterable[pa.RecordBatch],
    destination: Destination,
    policy: DeliveryPolicy,
    attempt: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Send all records, retry rejected ones with exponential backoff and yield the final outcomes."""
    rejected = []

    def retry_rejected() -> Iterator[pa.RecordBatch]:
        if (retry_batch := pa.concat_batches(rejected)).num_rows:
            time.sleep(policy.first_wait_seconds * 2 ** (attempt - 1))
            yield from _send_with_retries(
                [retry_batch], destination, policy, attempt + 1
            )
        rejected.clear()

    for batch in batches:
        chunks = (
            batch.slice(start, policy.chunk_size)
            for start in range(0, batch.num_rows, policy.chunk_size)
        )
        error_codes = pa.array(
            [code for chunk in chunks for code in destination(chunk, attempt)],
            pa.string(),
        )
        attempts = pa.repeat(pa.scalar(attempt, pa.int32()), batch.num_rows)
        outcomes = batch.append_column("attempts", attempts).append_column(
            "error_code", error_codes
        )
        if attempt < policy.max_attempts:
            rejected.append(batch.filter(error_codes.is_valid()))
            outcomes = outcomes.filter(error_codes.is_null())
        yield outcomes
        if (
            sum(rejected_batch.nbytes for rejected_batch in rejected)
            > _MAX_BUFFERED_BYTES
        ):
            yield from retry_rejected()
    if rejected:
        yield from retry_rejected()


def _flush(destination: Destination) -> None:
    if hasattr(destination, "flush"):
        destination.flush()
