"""Read CSV captures: a header, then one tick per line in arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from spreadscan.functions.columns import with_pushdown_barrier
from spreadscan.functions.prices import parse_number
from spreadscan.functions.time import parse_utc_second
from spreadscan.sources.schemas import TICK_FIELDS

HEADER = ",".join(TICK_FIELDS)

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_RAW_TICK_SCHEMA = ", ".join(f"{name} string" for name in TICK_FIELDS)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TICK_FIELDS) - 1}}}\z"
)
_MISSING_PRICE = "nan"


def read_capture_files(
    spark: SparkSession, path: str, per_file: bool = True
) -> DataFrame:
    """Read CSV files as ``(file_id, line_no, line)``.

    ``file_id`` comes from the ``file_id=N`` partition directory if present, otherwise from a hash of the path.
    If ``per_file`` is false, the files in each directory are treated as parts of one capture, in name order.
    Lines are numbered per file split and then offset, so a large file can be read in parallel.
    """
    file_path = col("_metadata.file_path")
    text_df = spark.read.text(path)
    path_hash = xxhash64(
        file_path if per_file else regexp_replace(file_path, "/[^/]*$", "")
    )
    lines = text_df.select(
        (
            col("file_id").cast("long") if "file_id" in text_df.columns else path_hash
        ).alias("file_id"),
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    split_keys = ["file_id", "file", "split_start"]
    lines_by_split = lines.repartition(*split_keys)
    # Reference all columns in the count so that Spark reuses the shuffle exchange and scans the files only once.
    split_counts = lines_by_split.groupBy(*split_keys).agg(
        expr("count(place, line)").alias("count")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("file", "split_start")
    )
    offsets = split_counts.select(
        *split_keys, (running_count - col("count")).alias("lines_before")
    )
    line_no = col("lines_before") + row_number().over(
        Window.partitionBy(*split_keys).orderBy("place")
    )
    return lines_by_split.join(offsets, split_keys).select(
        "file_id", line_no.alias("line_no"), "line"
    )


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, then add ``status`` and the typed tick fields.

    The status is ``ok`` or the first validation error: ``bad_shape``, ``no_exchange``, ``bad_price`` or
    ``bad_timestamp``. Fields are populated only for ``ok`` lines; an empty field or a ``nan`` price is null.
    """
    line = col("line")
    parsed = when(
        line.rlike(_VALID_LINE_PATTERN), from_csv(line, _RAW_TICK_SCHEMA, CSV_DIALECT)
    )
    fields_df = lines.filter(~line.isin("", HEADER)).withColumn(
        "fields", with_pushdown_barrier(parsed)
    )

    raw_cols = {name: nullif(col("fields")[name], lit("")) for name in TICK_FIELDS}
    typed_cols = {
        **raw_cols,
        "price": parse_number(raw_cols["price"]),
        "timestamp": parse_utc_second(raw_cols["timestamp"]),
    }
    status = (
        when(col("fields").isNull(), "bad_shape")
        .when(col("exchange").isNull(), "no_exchange")
        .when(
            col("price").isNull() & (raw_cols["price"] != _MISSING_PRICE), "bad_price"
        )
        .when(
            col("timestamp").isNull() & raw_cols["timestamp"].isNotNull(),
            "bad_timestamp",
        )
        .otherwise("ok")
    )
    validated_df = fields_df.withColumns(typed_cols).withColumn("status", status)
    return validated_df.select(
        *lines.columns,
        "status",
        *[when(col("status") == "ok", col(name)).alias(name) for name in TICK_FIELDS],
    )


def extract_capture_ticks(parsed_df: DataFrame) -> DataFrame:
    """Return the valid ticks for each ``file_id``, using the line number as ``seq``."""
    return parsed_df.filter(col("status") == "ok").select(
        "file_id", col("line_no").alias("seq"), *TICK_FIELDS
    )
