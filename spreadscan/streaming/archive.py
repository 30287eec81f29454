"""Write the tick topics to a date-partitioned archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from spreadscan.functions.time import utc_date
from spreadscan.session import run_together
from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas
from spreadscan.sources.records import decode_records
from spreadscan.streaming.runtime import EVERY_MINUTE, Stage, StreamJob, StreamSettings

ARCHIVE = TableSpec(
    "tick_archive",
    f"record_id bigint, partition_no int, offset_no bigint, {schemas.TICK_SCHEMA}, date date, topic string",
    key=("record_id",),
    partition_by=("date", "topic"),
)
QUARANTINED_RECORDS = TableSpec(
    "quarantine/records",
    f"{schemas.INPUT_TABLES['topic_records']}, reason string",
    ("record_id",),
)


def start_archive(
    records: DataFrame, output: str, settings: StreamSettings = EVERY_MINUTE
) -> StreamJob:
    """Archive each valid tick exactly once, and quarantine invalid records with their raw bytes.

    Records are deduplicated against the archive itself. This needs no streaming state, catches redeliveries
    after any delay, and makes micro-batch retries idempotent.
    """
    reason = (
        when(~col("decodable"), "undecodable")
        .when(col("symbol").isNull() | (col("symbol") == ""), "no_symbol")
        .when(col("price").isNull(), "no_price")
        .when(col("timestamp").isNull(), "no_timestamp")
    )
    is_valid = col("reason").isNull()
    validated_df = (
        decode_records(records)
        .withColumns({"reason": reason, "date": utc_date("timestamp")})
        .withColumn("record_value", when(~is_valid, col("record_value")))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        archive = ARCHIVE.at(spark, output)
        quarantine = QUARANTINED_RECORDS.at(spark, output)
        run_together(
            spark,
            lambda: archive.append_missing(
                batch_df.filter(is_valid).select(archive.columns).distinct()
            ),
            lambda: quarantine.append_missing(
                batch_df.filter(~is_valid).select(quarantine.columns).distinct()
            ),
        )

    return Stage(records.sparkSession, output, "archive", settings).for_each_batch(
        validated_df, write_batch
    )


def archive_summary(archive: DataFrame) -> DataFrame:
    """Return the record count, record ID range and last price per topic, symbol and date."""
    return archive.groupBy("topic", "symbol", "date").agg(
        count("*").alias("record_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        max_by("price", "record_id").alias("last_price"),
    )
