"""Run each streaming job to completion over a stored table and return the job's output table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadscan.analytics.topics import collect_attempt_error_codes
from spreadscan.analytics.universe import get_current_subscriptions, build_lookup_runs
from spreadscan.market import BINANCE, BITHUMB, EXCHANGES, UPBIT
from spreadscan.sinks.catalog import OPPORTUNITIES
from spreadscan.sinks.delivery import (
    DeliveryPolicy,
    FolderDestination,
    RejectionReplayDestination,
)
from spreadscan.sinks.topics import TopicFolders
from spreadscan.sources.listings import parse_listings
from spreadscan.sources.rate_service import current_rate
from spreadscan.sources.records import decode_records
from spreadscan.sources.schemas import TICK_FIELDS
from spreadscan.sources.tables import read_table, stream_backlog, stream_table
from spreadscan.streaming import (
    alerts,
    archive,
    captures,
    chains,
    conversion,
    dashboards,
    ingest,
    monitors,
    relay,
    spreads,
)
from spreadscan.streaming.runtime import BACKFILL
from spreadscan.workspace import Folder, materialize, new_output_path


def _load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_subscriptions(
        build_lookup_runs(
            parse_listings(read_table(spark, data_dir, "listing_snapshots"))
        )
    )


def _ingest_and_read_records(
    spark: SparkSession, data_dir: str, exchanges: Sequence[str]
) -> DataFrame:
    output = new_output_path(spark, "ingest")
    frames = stream_backlog(spark, data_dir, "feed_frames", order="seq")
    ingest.start_ingest(
        frames,
        _load_subscriptions(spark, data_dir),
        output,
        exchanges,
        settings=BACKFILL,
    ).finish()
    records = decode_records(TopicFolders(spark, output).read())
    return records.select(
        col("record_id").alias("seq"),
        "topic",
        col("record_key").cast("string"),
        *TICK_FIELDS
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish price changes for subscribed markets from all three feeds in a single job."""
    return _ingest_and_read_records(spark, data_dir, EXCHANGES)


def stream_ingest_binance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish price changes for subscribed Binance markets to the Binance topic."""
    return _ingest_and_read_records(spark, data_dir, [BINANCE])


def stream_ingest_upbit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish price changes for subscribed Upbit markets to the Upbit topic."""
    return _ingest_and_read_records(spark, data_dir, [UPBIT])


def stream_ingest_bithumb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish price changes for universe symbols listed on Bithumb to the Bithumb topic."""
    return _ingest_and_read_records(spark, data_dir, [BITHUMB])


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the ticks that change their market's price, along with the previous price."""
    output = new_output_path(spark, "price_changes")
    ingest.start_price_changes(
        stream_backlog(spark, data_dir, "ticks", order="seq"), output, BACKFILL
    ).finish()
    return ingest.PRICE_CHANGES.at(spark, output).read()


def stream_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the topics to a folder, replaying recorded rejections, and return each record's delivery outcome."""
    output = new_output_path(spark, "relay")
    # Responses are replayed from a recording, so retry backoff would not change the outcome.
    policy = DeliveryPolicy(first_wait_seconds=0)
    error_codes = materialize(
        collect_attempt_error_codes(
            read_table(spark, data_dir, "put_refusals"), policy.max_attempts
        ),
        "answers",
    )
    destination = RejectionReplayDestination(
        FolderDestination((Folder(spark, output) / "downstream").create().uri)
    )
    records = stream_table(spark, data_dir, "topic_records")
    relay.start_relay(
        records, destination, output, policy, error_codes, BACKFILL
    ).finish()
    outcomes = relay.OUTCOMES.at(spark, output).read()
    return outcomes.select(
        "record_id", "partition_key", "data", "status", "attempts", "error_code"
    )


def stream_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated topic records and summarize the archive by topic, symbol and day."""
    output = new_output_path(spark, "archive")
    archive.start_archive(
        stream_table(spark, data_dir, "topic_records"), output, BACKFILL
    ).finish()
    return archive.archive_summary(archive.ARCHIVE.at(spark, output).read())


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feeds on symbol within +/- 3 seconds and compute the spread for every matched pair."""
    output = new_output_path(spark, "interval_join")
    spreads.start_interval_join(
        stream_table(spark, data_dir, "ticks"), output, settings=BACKFILL
    ).finish()
    return spreads.INTERVAL_MATCHES.at(spark, output).read()


def stream_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tick to its nearest counterpart and keep spreads of at least 1%."""
    output = new_output_path(spark, "spreads")
    spreads.start_spreads(
        stream_table(spark, data_dir, "ticks"), output, settings=BACKFILL
    ).finish()
    return spreads.LIVE_OPPORTUNITIES.at(spark, output).read()


def stream_feeds_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw frames through the tick topics into the opportunity table, using cached exchange rates."""
    output = new_output_path(spark, "live")
    chains.start_feeds_to_gold(
        stream_backlog(spark, data_dir, "feed_frames", order="seq"),
        _load_subscriptions(spark, data_dir),
        lambda session: read_table(session, data_dir, "exchange_rates"),
        output,
        settings=BACKFILL,
    ).finish()
    return OPPORTUNITIES.at(spark, output).read().drop("date")


def stream_feeds_to_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw frames through the tick topics to a downstream folder and return the delivered records."""
    output = new_output_path(spark, "collection")
    frames = stream_backlog(spark, data_dir, "feed_frames", "seq")
    downstream = Folder(spark, output) / "downstream"
    destination = FolderDestination(downstream.create().uri)
    chains.start_feeds_to_relay(
        frames,
        _load_subscriptions(spark, data_dir),
        destination,
        output,
        settings=BACKFILL,
    ).finish()
    received = spark.read.schema(
        "record_id bigint, partition_key string, data string"
    ).parquet(downstream.path)
    decoded = decode_records(
        received.distinct().withColumnRenamed("data", "record_value")
    )
    record_metadata = (
        TopicFolders(spark, output).read().drop("record_key", "record_value")
    )
    return record_metadata.join(
        decoded.select("record_id", "partition_key", *TICK_FIELDS), "record_id"
    )


def stream_feeds_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw frames through the tick topics into per-minute CSV captures and return their pair report."""
    output = new_output_path(spark, "rehearsal")
    usd_krw = current_rate(read_table(spark, data_dir, "rate_responses"))
    frames = stream_backlog(spark, data_dir, "feed_frames", order="seq")
    chains.start_feeds_to_report(
        frames, _load_subscriptions(spark, data_dir), usd_krw, output, settings=BACKFILL
    ).finish()
    return captures.pair_report(spark, output)


def stream_topics_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect opportunities from the tick topics and maintain the resulting daily stats and alerts."""
    output = new_output_path(spark, "detection")
    load_rates = partial(read_table, data_dir=data_dir, name="exchange_rates")
    records = stream_table(spark, data_dir, "topic_records")
    chains.start_topics_to_daily(
        records, load_rates, output, settings=BACKFILL
    ).finish()
    return chains.daily_report(spark, output)


def stream_ticks_to_krw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a tick stream to KRW using an exchange rate stream, matched by event time."""
    output = new_output_path(spark, "conversion")
    ticks, rates = (
        stream_table(spark, data_dir, name) for name in ("ticks", "exchange_rates")
    )
    conversion.start_krw_conversion(ticks, rates, output, BACKFILL).finish()
    converted = conversion.KRW_TICKS.at(spark, output).read()
    return converted.select(
        "seq", "exchange", "symbol", "timestamp", "rate_id", "usd_krw", "price_krw"
    )


def stream_spread_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spreads into one-minute candles per symbol and exchange pair."""
    output = new_output_path(spark, "candles")
    dashboards.start_spread_candles(
        stream_table(spark, data_dir, "ticks"), output, settings=BACKFILL
    ).finish()
    return dashboards.SPREAD_CANDLES.at(spark, output).read().drop("hour")


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each market's latest price and premium."""
    output = new_output_path(spark, "board")
    dashboards.start_price_board(
        stream_table(spark, data_dir, "ticks"), output, settings=BACKFILL
    ).finish()
    return dashboards.PRICE_BOARD.at(spark, output).read().drop("shard")


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain opportunity stats per symbol and Korean calendar day."""
    output = new_output_path(spark, "daily")
    opportunities = stream_table(spark, data_dir, "stored_opportunities")
    dashboards.start_daily_stats(opportunities, output, settings=BACKFILL).finish()
    return dashboards.LOCAL_DAILY_STATS.at(spark, output).read()


def stream_opportunity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize opportunities per symbol and route with a one-minute inactivity gap."""
    output = new_output_path(spark, "sessions")
    opportunities = stream_table(spark, data_dir, "stored_opportunities")
    alerts.start_opportunity_sessions(opportunities, output, settings=BACKFILL).finish()
    return alerts.SESSIONS.at(spark, output).read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts with a five-minute cooldown per symbol and route."""
    output = new_output_path(spark, "alerts")
    opportunities = stream_backlog(spark, data_dir, "stored_opportunities", order="id")
    alerts.start_alerts(opportunities, output, settings=BACKFILL).finish()
    return alerts.ALERTS.at(spark, output).read()


def stream_feed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks, active symbols and invalid prices per feed in one-minute windows sliding every 15 seconds."""
    output = new_output_path(spark, "feed_rates")
    monitors.start_feed_rates(
        stream_table(spark, data_dir, "ticks"), output, settings=BACKFILL
    ).finish()
    return monitors.FEED_RATES.at(spark, output).read()


def stream_stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag markets with no ticks for over a minute and record when they resume."""
    output = new_output_path(spark, "stale_symbols")
    monitors.start_stale_symbols(
        stream_table(spark, data_dir, "ticks"), output, settings=BACKFILL
    ).finish()
    return monitors.get_stale_warnings(
        monitors.MARKET_ACTIVITY.at(spark, output).read()
    )
