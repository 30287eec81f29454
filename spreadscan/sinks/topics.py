"""Publish ticks as keyed JSON records to file-backed or Kafka topics, one topic per exchange."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
)

from spreadscan.functions.prices import finite_or_null
from spreadscan.functions.time import format_instant
from spreadscan.market import TOPIC_PREFIX
from spreadscan.operators.keyed import MAX_ROWS_PER_KEY, repartition_and_sort_by_key
from spreadscan.session import temporary_settings
from spreadscan.sinks.table import BATCH_ID, TableSpec
from spreadscan.sources.kafka import SEQ_HEADER
from spreadscan.sources.tables import stream_files
from spreadscan.workspace import Folder

PARTITIONS = 3

# With a single writer, each task sorts its records by topic first. One concurrent writer per topic avoids that sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_RECORD_SCHEMA = (
    "record_id bigint, partition_no int, offset_no bigint, appended_at timestamp, "
    "record_key binary, record_value binary"
)
_STORAGE_SCHEMA = f"{_RECORD_SCHEMA}, publisher string, {BATCH_ID} bigint, topic string"
_RECORD_COLUMNS = (
    "record_id",
    "topic",
    "partition_no",
    "offset_no",
    "appended_at",
    "record_key",
    "record_value",
)


def encode_ticks(ticks: DataFrame, *extra_columns: Column) -> DataFrame:
    """Serialize ticks to ``seq``, ``topic``, and UTF-8 encoded ``record_key`` (the symbol) and ``record_value``.

    The value always contains all five fields. An empty symbol becomes a null key, and a non-finite price
    becomes null. ``seq`` is a separate column, so that consumers can restore per-key ordering.
    """
    message = struct(
        "exchange",
        "symbol",
        finite_or_null(col("price")).alias("price"),
        "currency",
        format_instant("timestamp").alias("timestamp"),
    )
    return ticks.select(
        "seq",
        concat(lit(TOPIC_PREFIX), "exchange").alias("topic"),
        nullif("symbol", lit("")).cast("binary").alias("record_key"),
        to_json(message, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("record_value"),
        *extra_columns,
    )


class TopicFolders:
    """File-backed topics stored under ``<root>/topics/publisher=P/batch_id=N/topic=T``. Reads span all publishers.

    Records use the ``topic_records`` schema, so any job that consumes broker topics can also consume these.
    Each batch is committed exactly once, atomically across all its topics.
    """

    def __init__(self, spark: SparkSession, root: str, publisher: str = "replay"):
        self._spark = spark
        self.folder = (Folder(spark, root) / "topics").create()
        spec = TableSpec(
            f"topics/publisher={publisher}",
            f"{_RECORD_SCHEMA}, topic string",
            partition_by=("topic",),
        )
        self._batches = spec.at(spark, root)

    def publish(self, ticks: DataFrame, batch_id: int) -> None:
        """Append a batch of ticks, using ``seq`` as the record ID and offset.

        ``appended_at`` is ``received_at`` if that column exists, otherwise the current time.
        """
        appended_at = (
            col("received_at")
            if "received_at" in ticks.columns
            else current_timestamp()
        )
        partition_no = pmod(F.hash("record_key"), lit(PARTITIONS))
        records = encode_ticks(ticks, appended_at.alias("appended_at")).withColumns(
            {
                "record_id": col("seq"),
                "offset_no": col("seq"),
                "partition_no": partition_no,
            }
        )
        with temporary_settings(ticks.sparkSession, _CONCURRENT_WRITER_CONF):
            self._batches.append_batch(records, batch_id)

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(_STORAGE_SCHEMA)
            .parquet(self.folder.path)
            .select(*_RECORD_COLUMNS)
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        return stream_files(
            self._spark, self.folder.path, _STORAGE_SCHEMA, batch_bytes
        ).select(*_RECORD_COLUMNS)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka sink for the tick topics. Requires Spark's ``spark-sql-kafka`` connector on the classpath.

    Delivery is at-least-once: a retried batch is resent, and consumers can deduplicate on the ``seq`` header.
    """

    bootstrap_servers: str

    def publish(self, ticks: DataFrame, batch_id: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "kafka.linger.ms": "10",
        }
        to_kafka_messages(ticks).write.format("kafka").options(**options).save()


def to_kafka_messages(
    ticks: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Convert ticks to the Kafka sink schema.

    Each key is sent by a single task in ``seq`` order, unless it exceeds ``max_rows_per_key``.
    """
    header = struct(
        lit(SEQ_HEADER).alias("key"),
        col("seq").cast("string").cast("binary").alias("value"),
    )
    return repartition_and_sort_by_key(
        encode_ticks(ticks), ["topic", "record_key"], "seq", max_rows_per_key
    ).select(
        "topic",
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(header).alias("headers"),
    )
