"""Write ticks to CSV captures and analyze those captures."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from spreadscan.analytics import reports
from spreadscan.analytics.spreads import (
    detect_spreads,
    get_exchange_currencies,
    build_exchange_pairs,
)
from spreadscan.functions.time import add_seconds
from spreadscan.market import CAPTURE_SECONDS, THRESHOLD_PCT, TOLERANCE_SECONDS
from spreadscan.session import run_together
from spreadscan.sinks.csv import write_spreads_csv, write_ticks_csv
from spreadscan.sinks.table import TableSpec
from spreadscan.sources.captures import extract_capture_ticks, parse_capture_lines
from spreadscan.sources.records import decode_records
from spreadscan.sources.schemas import SPREAD_FIELDS, TICK_FIELDS
from spreadscan.workspace import Folder, materialize, scratch_scope

log = logging.getLogger(__name__)

QUARANTINED_LINES = TableSpec(
    "quarantine/capture_lines",
    "file_id bigint, line_no bigint, status string, line string",
    ("file_id", "line_no"),
)

RECORD_COUNTS = TableSpec(
    "record_counts", "decodable boolean, exchange string, records bigint"
)
REPORTS = {
    name: TableSpec(f"reports/{name}", f"file_id bigint, {columns}")
    for name, columns in {
        "summary": "usd_krw double, tolerance_seconds int, total_ticks bigint, total_matches bigint, "
        "total_opportunities bigint",
        "tick_counts": "exchange string, currency string, first_seq bigint, appearance int, tick_count bigint, "
        "total_ticks bigint",
        "pair_stats": "exchange_left string, exchange_right string, pair_kind string, ticks_left bigint, "
        "ticks_right bigint, matches bigint, opportunities bigint, avg_pct double",
        "top_symbols": "place int, symbol string, avg_pct double, max_pct double, min_pct double, spread_count bigint",
        "top_opportunities": "place int, seq_left bigint, symbol string, buy_exchange string, sell_exchange string, "
        "abs_spread_pct double, abs_spread_krw double",
    }.items()
}

_CAPTURE_KEY = ("file_id",)


@dataclass(frozen=True)
class CaptureResult:
    """A capture's totals and ``RECORD_COUNTS`` rows. Nothing is written to ``path`` if there were no ticks."""

    path: str
    record_counts: DataFrame
    total_ticks: int
    undecodable_records: int


@dataclass(frozen=True)
class AnalysisResult:
    """The spreads of all captures and the report tables, keyed by name. Each report has rows per capture."""

    path: str
    spreads: DataFrame
    reports: dict[str, DataFrame]


@scratch_scope()
def capture_ticks(
    records: DataFrame,
    output: str,
    start: datetime | None = None,
    seconds: int = CAPTURE_SECONDS,
    order: Sequence[str] = ("record_id",),
) -> CaptureResult:
    """Write the ticks appended to the topics during ``[start, start + seconds)`` to CSV.

    ``start`` defaults to the time of the earliest record. Each capture is written to a new numbered folder
    in ``<output>/captures``, and its counts to one in ``<output>/capture_reports``. ``order`` sorts the lines;
    put ``appended_at`` first if ids don't increase in arrival order, e.g. across Kafka partitions.
    """
    if start is None:
        start_ts = timestamp_micros(
            lit(records.agg(unix_micros(F.min("appended_at"))).first()[0]).cast("long")
        )
    else:
        start_ts = lit(start)
    in_window = (col("appended_at") >= start_ts) & (
        col("appended_at") < add_seconds(start_ts, seconds)
    )
    columns = ("record_id", "appended_at", "decodable", *TICK_FIELDS)
    decoded = materialize(
        decode_records(records.filter(in_window)).select(*columns).distinct(), "records"
    )

    spark = records.sparkSession
    root = Folder(records.sparkSession, output)
    capture_id = max(
        (root / name).next_numbered().name for name in ("captures", "capture_reports")
    )
    path = f"{root.path}/captures/{capture_id}"
    counts = RECORD_COUNTS.at(spark, f"{root.path}/capture_reports/{capture_id}")
    totals, *_ = run_together(
        spark,
        decoded.agg(count_if("decodable"), count_if(~col("decodable"))).first,
        lambda: write_ticks_csv(decoded.filter("decodable"), path, order),
        lambda: counts.replace(
            decoded.groupBy("decodable", "exchange").agg(count("*").alias("records"))
        ),
    )
    log.info(
        "captured %d ticks and skipped %d undecodable records; see %s",
        *totals,
        counts.folder.path,
    )
    return CaptureResult(path, counts.read(), *totals)


def import_captures(lines: DataFrame, output: str) -> DataFrame:
    """Parse capture lines, quarantine invalid ones with their raw text, and return all rows with a status."""
    is_invalid = col("status") != "ok"
    parsed = materialize(
        parse_capture_lines(lines).withColumn("line", when(is_invalid, col("line"))),
        "lines",
    )
    QUARANTINED_LINES.at(lines.sparkSession, output).append_missing(
        parsed.filter(is_invalid)
    )
    return parsed.drop("line")


def analyze_captures(
    lines: DataFrame,
    usd_krw: float,
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
) -> AnalysisResult:
    """Detect spreads independently for each capture, processing all captures in a single pass.

    Results are written to a new numbered folder in ``<output>/analyses``: the matches as CSV under
    ``spreads``, and the report tables under ``reports``.
    """
    spark = lines.sparkSession
    ticks = extract_capture_ticks(import_captures(lines, output))
    spreads, report_dfs = analyze_capture_ticks(
        ticks, usd_krw, tolerance_seconds, threshold_pct
    )
    path = (Folder(spark, output) / "analyses").next_numbered().path
    tables = {name: spec.at(spark, path) for name, spec in REPORTS.items()}
    run_together(
        spark,
        partial(write_spreads_csv, spreads, f"{path}/spreads", _CAPTURE_KEY),
        *[partial(tables[name].replace, df) for name, df in report_dfs.items()],
    )
    return AnalysisResult(
        path, spreads, {name: table.read() for name, table in tables.items()}
    )


def analyze_capture_ticks(
    ticks: DataFrame, usd_krw: float, tolerance_seconds: int, threshold_pct: float
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the spreads within each ``file_id`` and a DataFrame for each table in ``REPORTS``."""
    exchanges = materialize(get_exchange_currencies(ticks, _CAPTURE_KEY), "exchanges")
    pairs = build_exchange_pairs(exchanges, _CAPTURE_KEY)
    detected = detect_spreads(ticks, tolerance_seconds, usd_krw, pairs, _CAPTURE_KEY)
    spreads = materialize(
        detected.select("file_id", "seq_left", "seq_right", "usd_krw", *SPREAD_FIELDS),
        "spreads",
    )
    return spreads, {
        "summary": reports.build_run_summary(
            exchanges, spreads, usd_krw, tolerance_seconds, threshold_pct, _CAPTURE_KEY
        ),
        "tick_counts": reports.tick_counts(exchanges, _CAPTURE_KEY),
        "pair_stats": reports.compute_pair_metrics(
            spreads, pairs, exchanges, threshold_pct, _CAPTURE_KEY
        ),
        "top_symbols": reports.top_symbols(spreads, scope=_CAPTURE_KEY),
        "top_opportunities": reports.top_opportunities(
            spreads, threshold_pct=threshold_pct, scope=_CAPTURE_KEY
        ),
    }
