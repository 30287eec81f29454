"""Streaming joins of ticks across exchanges."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spreadscan.analytics.rates import compute_spreads_at_cached_rate
from spreadscan.analytics.spreads import (
    interval_matches,
    is_opportunity,
    nearest_matches,
    filter_valid_ticks,
    with_spreads,
)
from spreadscan.functions.time import add_seconds
from spreadscan.jobs.opportunities import log_opportunities
from spreadscan.market import (
    EXCHANGES,
    FALLBACK_USD_KRW,
    STANDARD_PAIRS,
    THRESHOLD_PCT,
    TOLERANCE_SECONDS,
)
from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas
from spreadscan.sources.records import decode_records, extract_record_ticks
from spreadscan.streaming.runtime import BACKFILL, Stage, StreamJob, StreamSettings
from spreadscan.streaming.settling import WindowFinalizer, FinalizedWindow

INTERVAL_MATCHES = TableSpec(
    "interval_matches",
    "seq_left bigint, seq_right bigint, symbol string, exchange_left string, exchange_right string, "
    "timestamp_left timestamp, timestamp_right timestamp, spread_pct double",
)
LIVE_OPPORTUNITIES = TableSpec(
    "live_opportunities", f"seq_left bigint, seq_right bigint, {schemas.SPREAD_SCHEMA}"
)
UNDECODABLE_RECORDS = TableSpec(
    "quarantine/undecodable_records",
    schemas.INPUT_TABLES["topic_records"],
    ("record_id",),
)

# Spark's watermark starts at the Unix epoch, so event times are shifted forward by this many seconds while in state.
_WATERMARK_SHIFT = 2 * BACKFILL.lateness_seconds


def start_interval_join(
    ticks: DataFrame,
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    usd_krw: float = FALLBACK_USD_KRW,
    immediate: bool = False,
    settings: StreamSettings = StreamSettings(),
    may_repeat: bool = False,
) -> StreamJob:
    """Start a stream that appends every pair of same-symbol ticks within the tolerance, with its spread.

    Pairs are written once their event-time window is finalized. With ``immediate``, a stream-stream join
    emits each pair as soon as both ticks have arrived. That buffers ticks in Spark's state store for the
    allowed lateness, costs about ten times as much, and sends a symbol's concurrent ticks to a single task,
    so it only suits live input.
    Set ``may_repeat`` to deduplicate ticks if the source can redeliver one with the same ``seq``.
    """
    stage = Stage(ticks.sparkSession, output, "interval_join", settings)
    stage.require_unchanged(
        tolerance_seconds=tolerance_seconds, immediate=int(immediate)
    )
    if immediate:
        shifted = _filter_matchable_ticks(ticks).withColumn(
            "timestamp", add_seconds("timestamp", _WATERMARK_SHIFT)
        )
        watermarked = shifted.withWatermark(
            "timestamp", f"{settings.lateness_seconds} seconds"
        )
        watermarked = (
            watermarked.dropDuplicates(["seq", "timestamp"])
            if may_repeat
            else watermarked
        )
        original_timestamps = {
            name: add_seconds(name, -_WATERMARK_SHIFT)
            for name in ("timestamp_left", "timestamp_right")
        }
        matches = interval_matches(
            watermarked, STANDARD_PAIRS, tolerance_seconds
        ).withColumns(original_timestamps)
        return stage.append_to(
            with_spreads(matches, usd_krw),
            INTERVAL_MATCHES.at(ticks.sparkSession, output),
        )

    def write_matches(matches: DataFrame, window_id: int) -> None:
        INTERVAL_MATCHES.at(matches.sparkSession, output).append_batch(
            with_spreads(matches, usd_krw), window_id
        )

    # Each side of the join scans the buffered ticks but only needs its own exchanges, so store them separately.
    finalizer = _build_match_finalizer(
        stage,
        interval_matches,
        write_matches,
        tolerance_seconds,
        may_repeat,
        feeds_apart=True,
    )
    return finalizer.start(_filter_matchable_ticks(ticks))


def start_spreads(
    ticks: DataFrame,
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
    usd_krw: float = FALLBACK_USD_KRW,
    settings: StreamSettings = StreamSettings(),
    may_repeat: bool = False,
) -> StreamJob:
    """Start a stream that appends each opportunity once no nearer tick can arrive, so rows never need updating.

    Output latency is at most one time slice plus the tolerance plus the allowed lateness. Set
    ``may_repeat`` to deduplicate ticks if the source can redeliver one with the same ``seq``.
    """

    def write_opportunities(matches: DataFrame, window_id: int) -> None:
        opportunities = with_spreads(matches, usd_krw).filter(
            is_opportunity(threshold_pct)
        )
        LIVE_OPPORTUNITIES.at(matches.sparkSession, output).append_batch(
            opportunities, window_id
        )

    stage = Stage(ticks.sparkSession, output, "spreads", settings)
    return _build_match_finalizer(
        stage, nearest_matches, write_opportunities, tolerance_seconds, may_repeat
    ).start(_filter_matchable_ticks(ticks))


def start_opportunities(
    records: DataFrame,
    read_rates: Callable[[SparkSession], DataFrame],
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
    settings: StreamSettings = StreamSettings(),
    may_repeat: bool = True,
) -> StreamJob:
    """Start a stream that writes the opportunity table and its log from tick topic records, using finalized matches only.

    ``read_rates`` loads the rate cache and is called on every write, so new rates take effect immediately.
    Undecodable records are quarantined. Disable ``may_repeat`` if the source never redelivers a record.
    """

    def write_opportunities(matches: DataFrame, window_id: int) -> None:
        spreads = compute_spreads_at_cached_rate(
            matches, read_rates(matches.sparkSession)
        )
        log_opportunities(spreads, output, window_id, threshold_pct)

    stage = Stage(records.sparkSession, output, "opportunities", settings)
    finalizer = _build_match_finalizer(
        stage, nearest_matches, write_opportunities, tolerance_seconds, may_repeat
    )

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        quarantine = UNDECODABLE_RECORDS.at(decoded.sparkSession, output)
        undecodable = decoded.filter("NOT decodable").select(quarantine.columns)
        if not undecodable.isEmpty():
            quarantine.append_missing(undecodable.distinct())
        finalizer.take(_filter_matchable_ticks(extract_record_ticks(decoded)), batch_id)

    undecodable_value = when(~col("decodable"), col("record_value"))
    return finalizer.start(
        decode_records(records).withColumn("record_value", undecodable_value),
        process_batch,
    )


def _filter_matchable_ticks(ticks: DataFrame) -> DataFrame:
    return (
        filter_valid_ticks(ticks)
        .filter(col("exchange").isin(*EXCHANGES))
        .select(*schemas.TICK_COLUMNS)
    )


def _build_match_finalizer(
    stage: Stage,
    find_matches: Callable[..., DataFrame],
    write_matches: Callable[[DataFrame, int], None],
    tolerance_seconds: int,
    may_repeat: bool,
    feeds_apart: bool = False,
) -> WindowFinalizer:
    """Build a finalizer that runs the batch join on each finalized window and passes the matches and window ID to ``write_matches``."""
    stage.require_unchanged(tolerance_seconds=tolerance_seconds)

    def process_window(window: FinalizedWindow) -> None:
        ticks = window.rows.distinct() if may_repeat else window.rows
        matches = find_matches(ticks, STANDARD_PAIRS, tolerance_seconds)
        write_matches(matches.filter(window.covers("timestamp_left")), window.number)

    margin_seconds = tolerance_seconds
    return WindowFinalizer(
        stage,
        schemas.SEQUENCED_TICK_SCHEMA,
        "timestamp",
        process_window,
        margin_seconds,
        margin_seconds,
        feed="exchange",
        feeds_apart=feeds_apart,
    )
