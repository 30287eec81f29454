"""Multi-stage streaming pipelines in which each stage consumes the output of an upstream stage.

Each ``start_*`` function starts either all of its stages or none. The returned job stops them together, and
each stage resumes from its own checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spreadscan.functions.time import local_date
from spreadscan.market import CAPTURE_SECONDS, THRESHOLD_PCT, TOLERANCE_SECONDS
from spreadscan.sinks.catalog import OPPORTUNITY_LOG
from spreadscan.sinks.delivery import DeliveryPolicy, Destination
from spreadscan.sinks.table import BATCH_ID
from spreadscan.sinks.topics import TopicFolders
from spreadscan.streaming.alerts import ALERTS, start_alerts
from spreadscan.streaming.captures import start_captures
from spreadscan.streaming.dashboards import LOCAL_DAILY_STATS, start_daily_stats
from spreadscan.streaming.ingest import start_ingest
from spreadscan.streaming.relay import build_relay_report, start_relay
from spreadscan.streaming.runtime import StreamJob, StreamSettings, start_all
from spreadscan.streaming.spreads import start_opportunities


def start_feeds_to_gold(
    frames: DataFrame,
    subscriptions: DataFrame,
    read_rates: Callable[[SparkSession], DataFrame],
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Ingest raw frames into the tick topics and write detected opportunities to the opportunity table."""
    records = TopicFolders(frames.sparkSession, output).stream()
    return start_all(
        lambda: start_ingest(frames, subscriptions, output, settings=settings),
        lambda: start_opportunities(
            records,
            read_rates,
            output,
            tolerance_seconds,
            threshold_pct,
            settings,
            may_repeat=False,
        ),
    )


def start_feeds_to_relay(
    frames: DataFrame,
    subscriptions: DataFrame,
    destination: Destination,
    output: str,
    policy: DeliveryPolicy = DeliveryPolicy(),
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Ingest raw frames into the tick topics and relay the records to a downstream destination."""
    records = TopicFolders(frames.sparkSession, output).stream()
    return start_all(
        lambda: start_ingest(frames, subscriptions, output, settings=settings),
        lambda: start_relay(records, destination, output, policy, settings=settings),
    )


def collection_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the published, offered, sent and failed counts for ``start_feeds_to_relay``, once it has any records."""
    published_count = lit(TopicFolders(spark, output).read().count()).alias("published")
    return (
        build_relay_report(spark, output)
        .filter(col(BATCH_ID).isNull())
        .select(published_count, "offered", "sent", "failed")
    )


def start_feeds_to_report(
    frames: DataFrame,
    subscriptions: DataFrame,
    usd_krw: float,
    output: str,
    period_seconds: int = CAPTURE_SECONDS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    duration_seconds: int | None = None,
    from_end: bool = False,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Ingest raw frames into the tick topics and write CSV captures and their reports.

    If ``from_end`` is set, records already in the topics when the job first starts are skipped.
    """
    topics = TopicFolders(frames.sparkSession, output)
    skip_records = topics.read() if from_end else None
    return start_all(
        lambda: start_ingest(frames, subscriptions, output, settings=settings),
        lambda: start_captures(
            topics.stream(),
            usd_krw,
            output,
            period_seconds,
            tolerance_seconds,
            duration_seconds,
            skip_records,
            settings,
        ),
    )


def start_topics_to_daily(
    records: DataFrame,
    read_rates: Callable[[SparkSession], DataFrame],
    output: str,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    threshold_pct: float = THRESHOLD_PCT,
    zone: str = "UTC",
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Populate the opportunity table from the tick topics, and derive daily stats and alerts from its log."""
    opportunity_log = OPPORTUNITY_LOG.at(records.sparkSession, output)
    return start_all(
        lambda: start_opportunities(
            records, read_rates, output, tolerance_seconds, threshold_pct, settings
        ),
        lambda: start_daily_stats(
            opportunity_log.stream_batches(), output, zone, settings
        ),
        lambda: start_alerts(
            opportunity_log.stream_batches(),
            output,
            threshold_pct=threshold_pct,
            settings=settings,
        ),
    )


def daily_report(spark: SparkSession, output: str, zone: str = "UTC") -> DataFrame:
    """Return the daily stats written by ``start_topics_to_daily``, with the ``alerts`` count per symbol and date."""
    grouped_alerts = (
        ALERTS.at(spark, output)
        .read()
        .groupBy("symbol", local_date("detected_at", zone).alias("date"))
    )
    daily_stats = LOCAL_DAILY_STATS.at(spark, output).read()
    return daily_stats.join(
        grouped_alerts.agg(count("*").alias("alerts")), ["symbol", "date"], "left"
    ).fillna(0, "alerts")
