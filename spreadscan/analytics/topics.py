"""Audits and capacity metrics for the tick topics and their relay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    min_by,
    octet_length,
    struct,
    transform,
    when,
)

from spreadscan.functions.json import decode_utf8
from spreadscan.functions.time import floor_div, period_start, utc_date
from spreadscan.operators.ordered import (
    RANGE_COL,
    total,
    with_running_aggregates,
    with_range_id,
)
from spreadscan.sinks.delivery import DeliveryPolicy
from spreadscan.sources.records import decode_records
from spreadscan.workspace import materialize

_PARTITION_KEY = ("topic", "partition_no")


def offset_audit(records: DataFrame) -> DataFrame:
    """Report duplicate reads and missing offsets per topic partition."""
    offset = col("offset_no")
    read_counts = records.groupBy(*_PARTITION_KEY, "offset_no").agg(
        count("*").alias("rows_read")
    )
    offset_ranges = with_range_id(read_counts, offset, like=records).withColumns(
        {
            "first_offset": offset,
            "last_offset": offset,
            "offsets_seen": lit(1),
            "gaps": lit(0),
            "longest_gap": lit(0),
        }
    )
    audit = _merge_offset_ranges(
        _merge_offset_ranges(offset_ranges, (*_PARTITION_KEY, RANGE_COL)),
        _PARTITION_KEY,
    )
    offsets_seen = col("offsets_seen")
    return audit.select(
        *_PARTITION_KEY,
        "rows_read",
        offsets_seen,
        (col("rows_read") - offsets_seen).alias("reread"),
        "first_offset",
        "last_offset",
        (col("last_offset") - col("first_offset") + 1 - offsets_seen).alias("missing"),
        "gaps",
        "longest_gap",
    )


def _merge_offset_ranges(
    offset_ranges: DataFrame, group_keys: tuple[str, ...]
) -> DataFrame:
    """Merge each group's disjoint offset ranges into one, counting the gaps between them."""
    gap_size = (
        col("first_offset")
        - lag("last_offset").over(
            Window.partitionBy(*group_keys).orderBy("first_offset")
        )
        - 1
    )
    return (
        offset_ranges.withColumn("hole", gap_size)
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("offsets_seen").alias("offsets_seen"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(col("hole") > 0)).alias("gaps"),
            F.max(greatest("longest_gap", "hole")).alias("longest_gap"),
        )
    )


def compute_peak_load(records: DataFrame) -> DataFrame:
    """Compute daily volume and peak per-second throughput, overall and per key, for sizing a downstream stream."""
    value_bytes = coalesce(octet_length("record_value"), lit(0)).alias("size")
    deduplicated = records.select(
        "record_id",
        period_start("appended_at", 1).alias("second"),
        "record_key",
        value_bytes,
    ).distinct()
    per_key = deduplicated.groupBy("second", "record_key").agg(
        count("*").alias("records"), F.sum("size").alias("size")
    )
    per_second = per_key.groupBy("second").agg(
        F.sum("records").alias("records"),
        F.sum("size").alias("size"),
        F.max("records").alias("key_records"),
    )
    return per_second.groupBy(utc_date("second").alias("date")).agg(
        F.sum("records").alias("record_count"),
        F.sum("size").alias("value_bytes"),
        min_by("second", struct(-col("records"), "second")).alias("peak_second"),
        F.max("records").alias("peak_records"),
        F.max("size").alias("peak_bytes"),
        F.max("key_records").alias("peak_key_records"),
    )


def hot_keys(records: DataFrame, min_share_pct: float = 2) -> DataFrame:
    """Return keys with at least ``min_share_pct`` percent of their topic's rows, which would overload a single shard.

    Map-side partial aggregation makes exact counts as cheap as a sketch.
    """
    per_key = records.groupBy("topic", "record_key").agg(
        count("*").alias("estimated_rows")
    )
    key_counts = per_key.select(
        "topic", decode_utf8(col("record_key")).alias("symbol"), "estimated_rows"
    ).filter(col("symbol").isNotNull())
    topic_totals = key_counts.groupBy("topic").agg(
        F.sum("estimated_rows").alias("topic_rows")
    )
    return key_counts.join(topic_totals, "topic").filter(
        col("estimated_rows") * 100 >= col("topic_rows") * min_share_pct
    )


def collect_attempt_error_codes(rejections: DataFrame, max_attempts: int) -> DataFrame:
    """Collect each rejected record's error codes into ``answers``, in attempt order, with null for a successful attempt."""
    error_codes = [
        F.max(when(col("attempt") == attempt, col("error_code")))
        for attempt in range(1, max_attempts + 1)
    ]
    return rejections.groupBy("record_id").agg(array(*error_codes).alias("answers"))


def delivery_stats(
    records: DataFrame, rejections: DataFrame, policy: DeliveryPolicy = DeliveryPolicy()
) -> DataFrame:
    """Compute per-batch and cumulative delivery statistics for relaying the decodable records in ``record_id`` order.

    Nothing is sent: each record's outcome is derived from the destination's ``rejections``.
    """
    decodable_ids = (
        decode_records(records).filter("decodable").select("record_id").distinct()
    )
    success_flags = transform(
        coalesce("answers", array(lit(None))), lambda code: code.isNull()
    )
    first_successful_attempt = array_position(success_flags, True)
    outcomes = materialize(
        decodable_ids.join(
            collect_attempt_error_codes(rejections, policy.max_attempts),
            "record_id",
            "left",
        ).select(
            "record_id",
            (first_successful_attempt > 0).cast("int").alias("sent"),
            when(first_successful_attempt > 0, first_successful_attempt)
            .otherwise(policy.max_attempts)
            .cast("int")
            .alias("attempts"),
        ),
        "fates",
    )
    running_totals = {
        "offered_before": total(lit(1)),
        "sent_before": total(col("sent")),
    }
    batch_no = floor_div(col("offered_before"), policy.chunk_size) + 1
    return (
        with_running_aggregates(outcomes, [], col("record_id"), running_totals)
        .groupBy(batch_no.alias("batch_no"))
        .agg(
            count("*").alias("offered"),
            F.sum("sent").alias("sent"),
            count_if(col("sent") == 0).alias("failed"),
            F.max("attempts").alias("calls"),
            F.max(col("sent_before") + col("sent")).alias("total_sent"),
        )
    )
