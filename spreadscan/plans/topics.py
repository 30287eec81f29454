"""Read, write and audit the tick topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadscan.analytics import topics
from spreadscan.sinks import delivery
from spreadscan.sinks.topics import TopicFolders
from spreadscan.sources.records import decode_and_deduplicate_records
from spreadscan.sources.tables import read_table
from spreadscan.streaming.relay import build_relay_messages
from spreadscan.workspace import Folder, materialize, new_output_path


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def read_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated broker records, decoded into ticks and labeled with their feed."""
    return decode_and_deduplicate_records(_records(spark, data_dir))


def write_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored ticks to their exchange topics and return the records with string keys and values."""
    topic_folders = TopicFolders(spark, new_output_path(spark, "replay"))
    topic_folders.publish(read_table(spark, data_dir, "ticks"), batch_id=0)
    return topic_folders.read().select(
        col("record_id").alias("seq"),
        "topic",
        *[col(name).cast("string") for name in ("record_key", "record_value")],
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate records per topic partition."""
    return topics.offset_audit(_records(spark, data_dir))


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, peak per-second load and peak single-key burst for sizing the downstream stream."""
    return topics.compute_peak_load(_records(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for at least 2% of their topic's traffic."""
    return topics.hot_keys(_records(spark, data_dir))


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted, sent and failed records when the backlog is relayed in batches of 100."""
    return topics.delivery_stats(
        _records(spark, data_dir), read_table(spark, data_dir, "put_refusals")
    )


def deliver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the backlog to a folder in one batch, replaying recorded rejections, and return each record's outcome."""
    policy = delivery.DeliveryPolicy(first_wait_seconds=0)
    error_codes = topics.collect_attempt_error_codes(
        read_table(spark, data_dir, "put_refusals"), policy.max_attempts
    )
    messages = build_relay_messages(_records(spark, data_dir)).filter(
        col("data").isNotNull()
    )
    deduplicated = materialize(
        messages.select("record_id", "partition_key", "data").distinct(), "messages"
    )
    records_to_send = deduplicated.join(error_codes, "record_id", "left")
    destination = delivery.FolderDestination(
        Folder(spark, new_output_path(spark, "downstream")).create().uri
    )
    outcomes = delivery.deliver_records(
        records_to_send, delivery.RejectionReplayDestination(destination), policy
    )
    return materialize(
        outcomes.select(
            "record_id", "partition_key", "status", "attempts", "error_code"
        ),
        "outcomes",
    )
