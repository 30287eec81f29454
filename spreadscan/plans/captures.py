"""Queries that write, read and analyse CSV captures."""

from pyspark.sql import DataFrame, SparkSession

from spreadscan.analytics import feeds
from spreadscan.jobs import captures
from spreadscan.sinks import csv
from spreadscan.sources import schemas
from spreadscan.sources.rate_service import current_rate
from spreadscan.sources.tables import read_table
from spreadscan.workspace import new_output_path


def capture_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the first minute of topic records as CSV, and read the files back."""
    records = read_table(spark, data_dir, "topic_records")
    capture = captures.capture_ticks(records, new_output_path(spark, "capture"))
    return csv.read_written_csv(spark, capture.path, schemas.TICK_SCHEMA)


def write_ticks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full tick history as one capture in arrival order, and read the files back."""
    path = new_output_path(spark, "ticks")
    csv.write_ticks_csv(read_table(spark, data_dir, "ticks"), path)
    return csv.read_written_csv(spark, path, schemas.TICK_SCHEMA)


def sample_tick_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the (symbol, minute) groups, write their ticks as a capture, and return them."""
    sample = feeds.sample_tick_minutes(read_table(spark, data_dir, "ticks"))
    csv.write_ticks_csv(sample, new_output_path(spark, "sample"))
    return sample


def read_ticks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse capture lines into ticks, assign each a status, and quarantine invalid lines."""
    return captures.import_captures(
        read_table(spark, data_dir, "capture_lines"), new_output_path(spark, "captures")
    )


def analyze_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse each capture at the latest fetched rate, write results and reports, and return the matches."""
    usd_krw = current_rate(read_table(spark, data_dir, "rate_responses"))
    lines = read_table(spark, data_dir, "capture_lines")
    analysis = captures.analyze_captures(
        lines, usd_krw, new_output_path(spark, "analysis")
    )
    return analysis.spreads.withColumnsRenamed(
        {"seq_left": "line_left", "seq_right": "line_right"}
    )
