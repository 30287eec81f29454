"""Read the tick topics from Kafka. Requires Spark's ``spark-sql-kafka`` connector on the classpath."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    raise_error,
    try_element_at,
    when,
)

from spreadscan.market import EXCHANGES, TOPIC_PREFIX

TICK_TOPICS = tuple(TOPIC_PREFIX + exchange for exchange in EXCHANGES)

SEQ_HEADER = "seq"

_BATCH_RECORDS_PER_CORE = 500_000
_MAX_TOPICS = 64
_MAX_PARTITIONS = 16_384


def stream_kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = TICK_TOPICS,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream the topics with the ``topic_records`` schema. An existing checkpoint overrides ``starting_offsets``."""
    max_offsets = _BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    options = _kafka_source_options(bootstrap_servers, topics) | {
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": max_offsets,
    }
    return as_topic_records(
        spark.readStream.format("kafka").options(**options).load(), topics
    )


def read_kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    start: datetime,
    seconds: int,
    topics: Sequence[str] = TICK_TOPICS,
) -> DataFrame:
    """Fetch only the records appended within ``seconds`` after ``start``, with the ``topic_records`` schema."""
    options = _kafka_source_options(bootstrap_servers, topics) | time_range_options(
        start, seconds
    )
    return as_topic_records(
        spark.read.format("kafka").options(**options).load(), topics
    )


def time_range_options(start: datetime, seconds: int) -> dict[str, str]:
    """Build Kafka source options for a time range. Partitions with no records since ``start`` return no rows."""
    start_ms, end_ms = (
        str(int(bound.timestamp() * 1000))
        for bound in (start, start + timedelta(seconds=seconds))
    )
    return {
        "startingTimestamp": start_ms,
        "endingTimestamp": end_ms,
        "startingOffsetsByTimestampStrategy": "latest",
    }


def as_topic_records(
    messages: DataFrame, topics: Sequence[str] = TICK_TOPICS
) -> DataFrame:
    """Rename the Kafka source columns, and pack offset, topic and partition into one ``record_id``.

    The ID is deterministic and increases monotonically within each partition, and therefore for each key. If
    ``headers`` is present, ``seq`` is added: the tick's sequence number, or null for records from other producers.
    """
    if len(topics) > _MAX_TOPICS:
        raise ValueError(f"at most {_MAX_TOPICS} topics fit into a record id")
    topic_index = array_position(lit(list(topics)), col("topic")) - 1
    partition_no = when(col("partition") < _MAX_PARTITIONS, col("partition")).otherwise(
        raise_error(f"at most {_MAX_PARTITIONS} partitions fit into a record id")
    )
    seq_values = F.filter("headers", lambda header: header["key"] == SEQ_HEADER)[
        "value"
    ]
    seq = (
        try_element_at(seq_values, lit(-1)).cast("string").try_cast("long").alias("seq")
    )
    return messages.select(
        (
            (col("offset") * _MAX_TOPICS + topic_index) * _MAX_PARTITIONS + partition_no
        ).alias("record_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        *([seq] if "headers" in messages.columns else []),
    )


def _kafka_source_options(
    bootstrap_servers: str, topics: Sequence[str]
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "includeHeaders": "true",
    }
