"""Forward the tick topics to a downstream stream."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from spreadscan.functions.json import decode_utf8
from spreadscan.sinks.delivery import DeliveryPolicy, Destination, deliver_records
from spreadscan.sinks.table import BATCH_ID, TableSpec
from spreadscan.sources.records import decode_records
from spreadscan.streaming.runtime import (
    JsonCheckpoint,
    Stage,
    StreamJob,
    StreamSettings,
)
from spreadscan.workspace import materialize

log = logging.getLogger(__name__)

OUTCOMES = TableSpec(
    "relay_outcomes",
    "record_id bigint, partition_key string, data string, status string, attempts int, error_code string, "
    f"undecodable_value binary, {BATCH_ID} bigint",
)

NO_SYMBOL_KEY = "unknown"


def build_relay_messages(records: DataFrame) -> DataFrame:
    """Build messages with each record's JSON text as ``data`` and its symbol as ``partition_key``.

    Both are null for a record that can't be decoded; its raw bytes are kept in ``undecodable_value``.
    """
    is_decodable = col("decodable")
    return decode_records(records).select(
        "record_id",
        "topic",
        "partition_no",
        when(is_decodable, coalesce("symbol", lit(NO_SYMBOL_KEY))).alias(
            "partition_key"
        ),
        when(is_decodable, decode_utf8(col("record_value"))).alias("data"),
        when(~is_decodable, col("record_value")).alias("undecodable_value"),
    )


def start_relay(
    records: DataFrame,
    destination: Destination,
    output: str,
    policy: DeliveryPolicy = DeliveryPolicy(),
    attachments: DataFrame | None = None,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Send every record to ``destination`` at least once and store one outcome row per record.

    Each trigger flushes all available records, including partial chunks. Records are deduplicated against
    the outcome table, so a replayed record is detected however old it is. The lookup runs only when a batch
    has ids at or below their partition's high-water mark. ``attachments`` holds extra columns that are
    joined on ``record_id`` and passed to the destination.
    """
    stage = Stage(records.sparkSession, output, "relay", settings)
    checkpoint = JsonCheckpoint(stage.folder / "highest_ids")
    max_ids, totals = checkpoint.read(), Counter()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = OUTCOMES.at(batch.sparkSession, output)
        topic_partition = concat_ws("/", "topic", "partition_no")
        id_ranges = (
            batch.groupBy(topic_partition)
            .agg(F.min("record_id"), F.max("record_id"))
            .collect()
        )
        if not id_ranges:
            return
        batch = batch.drop("topic", "partition_no").distinct()
        if overlap_bounds := [
            bound
            for key, *bounds in id_ranges
            if key in max_ids and bounds[0] <= max_ids[key]
            for bound in bounds
        ]:
            processed = table.read().filter(
                col("record_id").between(min(overlap_bounds), max(overlap_bounds))
            )
            batch = batch.join(processed, "record_id", "left_anti")
        max_ids.update(
            {key: max(max_id, max_ids.get(key, max_id)) for key, _, max_id in id_ranges}
        )
        checkpoint.write(max_ids)

        batch = materialize(batch, "records")
        messages = batch.filter(col("data").isNotNull()).select(
            "record_id", "partition_key", "data"
        )
        if attachments is not None:
            messages = messages.join(attachments, "record_id", "left")
        undecodable = batch.filter(col("data").isNull()).withColumns(
            {"status": lit("undecodable"), "attempts": lit(0)}
        )
        outcomes = deliver_records(messages, destination, policy).unionByName(
            undecodable, allowMissingColumns=True
        )
        counts = (
            table.append_batch(outcomes, batch_id)
            .agg(*_outcome_count_columns())
            .first()
        )
        totals.update(counts.asDict())
        log.info(
            "batch %d: sent %d of %d; since the start %d of %d",
            *(batch_id, counts.sent, counts.offered, totals["sent"], totals["offered"]),
        )

    return stage.for_each_batch(build_relay_messages(records), process_batch)


def build_relay_report(spark: SparkSession, output: str) -> DataFrame:
    """Count offered, sent and failed records per micro-batch. The grand total row has a null ``batch_id``."""
    return (
        OUTCOMES.at(spark, output)
        .read()
        .rollup(BATCH_ID)
        .agg(*_outcome_count_columns())
    )


def _outcome_count_columns() -> tuple[Column, ...]:
    status = col("status")
    return (
        count_if(status != "undecodable").alias("offered"),
        count_if(status == "delivered").alias("sent"),
        count_if(status == "failed").alias("failed"),
    )
