"""Capture the live tick topics in fixed-length periods, and analyse each capture once it is saved."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, unix_micros, unix_seconds

from spreadscan.analytics.spreads import PAIR
from spreadscan.functions.time import MICROS_PER_SECOND, period_start
from spreadscan.jobs.captures import REPORTS, analyze_capture_ticks
from spreadscan.market import CAPTURE_SECONDS, THRESHOLD_PCT, TOLERANCE_SECONDS
from spreadscan.session import run_together
from spreadscan.sinks.csv import write_captures_csv, write_spreads_csv
from spreadscan.sources import schemas
from spreadscan.sources.captures import (
    extract_capture_ticks,
    parse_capture_lines,
    read_capture_files,
)
from spreadscan.sources.records import decode_records
from spreadscan.streaming.runtime import Stage, StreamJob, StreamSettings
from spreadscan.streaming.settling import WindowFinalizer, FinalizedWindow
from spreadscan.workspace import Folder, materialize

_CAPTURE_DIR = "live_captures"
_SORT_COLUMNS = ("appended_at", "record_id")
_CAPTURED_RECORD_SCHEMA = (
    f"appended_at timestamp, record_id bigint, topic string, {schemas.TICK_SCHEMA}"
)


def start_captures(
    records: DataFrame,
    usd_krw: float,
    output: str,
    period_seconds: int = CAPTURE_SECONDS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    duration_seconds: int | None = None,
    skip_records: DataFrame | None = None,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Save each period's ticks as CSV in arrival order, then write the spreads and reports for those files.

    A capture's ``file_id`` is its start time in epoch seconds. To start from the current end of the topics, pass
    their existing records as ``skip_records``. If ``duration_seconds`` is set, capturing ends that many seconds
    after the first record. A resumed job keeps its original start position.
    """
    spark = records.sparkSession
    stage = Stage(spark, output, "captures", settings)
    root = Folder(spark, output) / _CAPTURE_DIR
    stage.require_unchanged(period_seconds=period_seconds)
    appended_micros = unix_micros("appended_at")
    if skip_records is not None:
        max_micros = skip_records.agg(F.max(appended_micros)).first()[0]
        records = records.filter(
            appended_micros
            > stage.first_value(
                "skipped_until", -(1 << 62) if max_micros is None else max_micros
            )
        )

    def write_window(window: FinalizedWindow) -> None:
        window_df = window.rows
        if (
            duration_seconds is not None
            and (min_micros := window_df.agg(F.min(appended_micros)).first()[0])
            is not None
        ):
            window_df = window_df.filter(
                appended_micros
                < stage.first_value("began_at", min_micros)
                + duration_seconds * MICROS_PER_SECOND
            )
        if window_df.isEmpty():
            return
        ticks = window_df.distinct().withColumn(
            "file_id", unix_seconds(period_start("appended_at", period_seconds))
        )
        ticks_dir, spreads_dir = (
            root / name / f"{window.number:09}" for name in ("ticks", "spreads")
        )
        ticks_dir.fill_once(
            lambda staging_dir: write_captures_csv(
                ticks, (staging_dir / "csv").path, _SORT_COLUMNS
            )
        )

        lines = parse_capture_lines(read_capture_files(spark, (ticks_dir / "csv").path))
        saved_ticks = materialize(extract_capture_ticks(lines), "ticks")
        spreads, reports = analyze_capture_ticks(
            saved_ticks, usd_krw, tolerance_seconds, THRESHOLD_PCT
        )
        run_together(
            spark,
            lambda: spreads_dir.fill_once(
                lambda staging_dir: write_spreads_csv(
                    spreads, (staging_dir / "csv").path, ["file_id"]
                )
            ),
            *[
                partial(
                    REPORTS[name].at(spark, root.path).append_batch,
                    reports[name],
                    window.number,
                )
                for name in reports
            ],
        )

    decoded_df = (
        decode_records(records)
        .filter("decodable")
        .select(*_SORT_COLUMNS, "topic", *schemas.TICK_FIELDS)
    )
    return WindowFinalizer(
        stage,
        _CAPTURED_RECORD_SCHEMA,
        "appended_at",
        write_window,
        unit_seconds=period_seconds,
        feed="topic",
    ).start(decoded_df)


def capture_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the named report from ``REPORTS`` for all live captures written so far."""
    return REPORTS[name].at(spark, f"{output}/{_CAPTURE_DIR}").read()


def pair_report(spark: SparkSession, output: str) -> DataFrame:
    """Return metrics per live capture and exchange pair, with the capture's start time and USD/KRW rate."""
    rates = capture_report(spark, output, "summary").select("file_id", "usd_krw")
    pair_stats = capture_report(spark, output, "pair_stats").join(rates, "file_id")
    metric_columns = (
        "usd_krw",
        "ticks_left",
        "ticks_right",
        "matches",
        "opportunities",
        "avg_pct",
    )
    return pair_stats.select(
        timestamp_seconds("file_id").alias("capture_start"), *PAIR, *metric_columns
    )
