"""Decode records from the tick topics. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace

from spreadscan.functions.json import parse_json_object, get_string_field, decode_utf8
from spreadscan.functions.prices import parse_number
from spreadscan.functions.time import parse_instant
from spreadscan.market import TOPIC_PREFIX
from spreadscan.sources.schemas import TICK_FIELDS

_MESSAGE_SCHEMA = ", ".join(f"{name} string" for name in TICK_FIELDS)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``decodable`` and the five tick fields parsed from ``record_value``, without dropping any rows.

    A value is decodable if it is a single UTF-8 JSON object. Missing or unparseable fields become
    null, so a malformed record cannot fail the job.
    """
    text = decode_utf8(col("record_value"))
    message = col("message")
    return records.withColumn(
        "message", parse_json_object(text, _MESSAGE_SCHEMA)
    ).select(
        *records.columns,
        message.isNotNull().alias("decodable"),
        get_string_field(text, message, "exchange").alias("exchange"),
        get_string_field(text, message, "symbol").alias("symbol"),
        parse_number(message["price"]).alias("price"),
        get_string_field(text, message, "currency").alias("currency"),
        parse_instant(message["timestamp"]).alias("timestamp"),
    )


def extract_record_ticks(decoded_df: DataFrame) -> DataFrame:
    """Return the ticks from decodable records, using the publisher's ``seq`` if present, otherwise ``record_id``."""
    seq = (
        coalesce("seq", "record_id")
        if "seq" in decoded_df.columns
        else col("record_id")
    )
    return decoded_df.filter("decodable").select(seq.alias("seq"), *TICK_FIELDS)


def decode_and_deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one decoded row per broker record, labelled with its ``feed``.

    A redelivered record produces identical rows. Deduplication runs after decoding to avoid
    shuffling the raw values.
    """
    feed = replace("topic", lit(TOPIC_PREFIX)).alias("feed")
    return (
        decode_records(records)
        .select(
            "record_id", feed, "partition_no", "offset_no", "decodable", *TICK_FIELDS
        )
        .distinct()
    )
