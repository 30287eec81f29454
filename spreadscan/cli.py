"""Command-line interface: ``python -m spreadscan COMMAND --data DIR --output DIR``."""

import argparse
import logging
import signal
import threading
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spreadscan import market
from spreadscan.analytics.spreads import detect_spreads
from spreadscan.analytics.universe import get_current_subscriptions, build_lookup_runs
from spreadscan.jobs import (
    backfill,
    captures,
    daily,
    index,
    listings,
    opportunities,
    quality,
    rate_cache,
    warehouse,
)
from spreadscan.plans import named_queries
from spreadscan.session import get_session
from spreadscan.sinks.catalog import OPPORTUNITIES, OPPORTUNITY_LOG
from spreadscan.sinks.csv import write_spreads_csv
from spreadscan.sinks.delivery import (
    DeliveryPolicy,
    Destination,
    FolderDestination,
    KinesisDestination,
)
from spreadscan.sinks.topics import KafkaTopics, TopicFolders
from spreadscan.sources.captures import read_capture_files
from spreadscan.sources.kafka import read_kafka_records, stream_kafka_records
from spreadscan.sources.listings import parse_listings
from spreadscan.sources.rate_service import current_rate
from spreadscan.sources.records import decode_records, extract_record_ticks
from spreadscan.sources.tables import read_table, stream_backlog, stream_table
from spreadscan.streaming import (
    alerts,
    archive,
    chains,
    conversion,
    dashboards,
    ingest,
    monitors,
    relay,
    spreads,
)
from spreadscan.streaming.runtime import (
    BACKFILL,
    EVERY_MINUTE,
    StreamJob,
    StreamSettings,
)
from spreadscan.streaming.settling import count_late_rows
from spreadscan.workspace import Folder, materialize, scratch_scope


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_pair(text: str) -> tuple[str, str]:
    left, right = text.split("/")
    return left, right


_OPTIONS = {
    "data": dict(required=True, metavar="DIR", help="folder of the input tables"),
    "output": dict(
        required=True, metavar="DIR", help="folder for the job's tables and checkpoints"
    ),
    "tolerance": dict(
        type=int,
        default=market.TOLERANCE_SECONDS,
        help="most seconds between matched ticks",
    ),
    "threshold": dict(
        type=float,
        default=market.THRESHOLD_PCT,
        help="least spread of an opportunity, in percent",
    ),
    "rate": dict(type=float, default=market.FALLBACK_USD_KRW, help="KRW per dollar"),
    "fixed-rate": dict(
        type=float, help="KRW per dollar, instead of the newest fetched rate"
    ),
    "pairs": dict(
        type=_parse_pair,
        nargs="+",
        metavar="LEFT/RIGHT",
        help="exchange pairs, instead of those found",
    ),
    "limit": dict(
        type=int, default=market.UNIVERSE_LIMIT, help="size of the symbol universe"
    ),
    "input": dict(
        metavar="PATH", help="CSV files to read instead of the table capture_lines"
    ),
    "per-folder": dict(
        action="store_true",
        help="take the CSV files of a folder as the parts of one capture",
    ),
    "start": dict(
        type=_parse_datetime,
        help="first instant, in UTC if it names no zone; else the earliest record's, or now",
    ),
    "symbol": dict(required=True, help="the symbol, exactly as stored"),
    "between": dict(
        type=_parse_datetime,
        nargs=2,
        required=True,
        metavar=("START", "END"),
        help="the end is excluded",
    ),
    "duration": dict(
        type=int,
        help="seconds after the first record from which on nothing is captured",
    ),
    "from-end": dict(
        action="store_true", help="leave out what the topics hold already"
    ),
    "seconds": dict(
        type=int, default=market.CAPTURE_SECONDS, help="length of the capture"
    ),
    "first-date": dict(type=date.fromisoformat, help="first day to recompute"),
    "last-date": dict(type=date.fromisoformat, help="last day to recompute"),
    "zone": dict(default="UTC", help="time zone of the days"),
    "from-scratch": dict(
        action="store_true", help="don't continue a run that stopped half-way"
    ),
    "kafka": dict(metavar="HOST:PORT", help="use the topics of these brokers"),
    "topics": dict(
        metavar="DIR",
        help="read the topic folders in this output folder of an ingest job",
    ),
    "opportunities": dict(
        metavar="DIR",
        help="read the opportunities in this output folder of a detecting job",
    ),
    "exchanges": dict(
        nargs="+",
        choices=market.EXCHANGES,
        default=market.EXCHANGES,
        help="feeds to ingest",
    ),
    "destination": dict(required=True, help="a folder, or kinesis://STREAM"),
    "retry-wait": dict(
        type=float,
        default=DeliveryPolicy.first_wait_seconds,
        help="seconds before the first resend",
    ),
    "immediate": dict(
        action="store_true", help="write each pair at once, at a higher cost"
    ),
    "until": dict(
        choices=("stopped", "caught-up", "end"),
        default="stopped",
        help="run until a signal, until the input so far is done, or to the end of an input that is complete",
    ),
    "lateness": dict(
        type=int, help="seconds to wait for late rows; unlimited with --until end"
    ),
    "trigger": dict(
        type=float,
        help="seconds between micro-batches, instead of the job's usual 1 or 60",
    ),
    "batch-bytes": dict(
        type=int, help="most input bytes per micro-batch; by default 64 MiB per core"
    ),
    "name": dict(required=True, help="the query; see the command 'queries'"),
    "save": dict(
        metavar="DIR",
        help="write the result to this new folder as Parquet, instead of showing it",
    ),
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], StreamJob | None], Sequence[str]]
] = {}


def _register_command(name: str, *options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _register_batch_command(name: str, *options: str) -> Callable:
    return _register_command(name, "data", "output", *options)


def _stream(name: str, *options: str) -> Callable:
    return _register_batch_command(
        name, *options, "until", "lateness", "trigger", "batch-bytes"
    )


def _build_stream_settings(
    args: Namespace, defaults: StreamSettings = StreamSettings()
) -> StreamSettings:
    settings = {
        "stopped": defaults,
        "caught-up": replace(defaults, trigger_seconds=0),
        "end": BACKFILL,
    }[args.until]
    overrides = {"trigger_seconds": args.trigger, "lateness_seconds": args.lateness}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _read_stream(
    spark: SparkSession, args: Namespace, table: str, order_by: str | None = None
) -> DataFrame:
    """Read a table as a stream. Bounded input is ordered by ``order_by``, unless the job first read it as unbounded."""
    if order_by is not None:
        job_name = "-".join([args.command, *sorted(getattr(args, "exchanges", ()))])
        checkpoint_dir = Folder(spark, args.output) / "checkpoints" / "input" / job_name
        if not checkpoint_dir.exists():
            (
                checkpoint_dir / ("complete" if args.until == "end" else "growing")
            ).create()
        if (checkpoint_dir / "complete").exists():
            return stream_backlog(
                spark, args.data, table, order_by, args.batch_bytes, checkpoint_dir.path
            )
    return stream_table(spark, args.data, table, args.batch_bytes)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.topics:
        return TopicFolders(spark, args.topics).stream(args.batch_bytes)
    return (
        stream_kafka_records(spark, args.kafka)
        if args.kafka
        else _read_stream(spark, args, "topic_records")
    )


def _read_tick_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka or args.topics:
        return extract_record_ticks(decode_records(_read_topic_stream(spark, args)))
    return _read_stream(spark, args, "ticks")


def _read_opportunity_stream(
    spark: SparkSession, args: Namespace, order_by: str | None = None
) -> DataFrame:
    if args.opportunities:
        return OPPORTUNITY_LOG.at(spark, args.opportunities).stream_batches(
            args.batch_bytes
        )
    return _read_stream(spark, args, "stored_opportunities", order_by)


def _build_destination(spark: SparkSession, args: Namespace) -> Destination:
    scheme, _, stream_name = args.destination.partition("://")
    if scheme == "kinesis":
        return KinesisDestination(stream_name)
    return FolderDestination(Folder(spark, args.destination).create().uri)


def _resolve_usd_krw(spark: SparkSession, args: Namespace) -> float:
    return args.fixed_rate or current_rate(
        read_table(spark, args.data, "rate_responses")
    )


def _print_rows(rows: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def _load_subscriptions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the subscriptions that ``subscribe`` published for all feeds, or derive them from the listings."""
    published = listings.read_latest_subscriptions(spark, args.output)
    if published is not None:
        return published
    snapshots = read_table(spark, args.data, "listing_snapshots")
    return get_current_subscriptions(
        build_lookup_runs(parse_listings(snapshots), args.limit)
    )


@_register_command("query", "name", "data", "save")
def _query(spark, args):
    """Run a named query."""
    result = named_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


@_register_batch_command("subscribe", "limit")
def _subscribe(spark, args):
    """Write the feeds' subscriptions and update the listing history."""
    snapshots = read_table(spark, args.data, "listing_snapshots")
    listings.publish_subscriptions(snapshots, args.output, args.limit)
    listings.update_listing_history(snapshots, args.output)


@_register_batch_command("capture", "start", "seconds", "kafka", "topics")
def _capture(spark, args):
    """Save a time window of the tick topics as CSV. With Kafka, the window starts now by default."""
    start = args.start
    order_by = ("appended_at", "record_id")
    if args.kafka:
        start = start or datetime.now(UTC)
        time.sleep(max(start.timestamp() + args.seconds - time.time(), 0))
        records = read_kafka_records(spark, args.kafka, start, args.seconds)
    elif args.topics:
        records = TopicFolders(spark, args.topics).read()
    else:
        records = read_table(spark, args.data, "topic_records")
        order_by = ("record_id",)
    captures.capture_ticks(records, args.output, start, args.seconds, order_by)


@_register_batch_command(
    "analyze", "input", "per-folder", "tolerance", "threshold", "fixed-rate"
)
def _analyze(spark, args):
    """Find the spreads in CSV captures, write them and print the report."""
    if args.input:
        lines = read_capture_files(spark, args.input, per_file=not args.per_folder)
    else:
        lines = read_table(spark, args.data, "capture_lines")
    analysis = captures.analyze_captures(
        lines,
        _resolve_usd_krw(spark, args),
        args.output,
        args.tolerance,
        args.threshold,
    )
    for name, report in analysis.reports.items():
        print(f"\n{name}")
        _print_rows(report.orderBy(report.columns[:3]))


@_register_batch_command("detect", "tolerance", "rate", "pairs", "threshold")
def _detect(spark, args):
    """Match historical ticks, export all spreads as CSV and overwrite the opportunities for those dates."""
    ticks = read_table(spark, args.data, "ticks")
    with scratch_scope():
        spreads_df = materialize(
            detect_spreads(ticks, args.tolerance, args.rate, args.pairs), "spreads"
        )
        write_spreads_csv(
            spreads_df, (Folder(spark, args.output) / "spreads").next_numbered().path
        )
        opportunities.replace_opportunities(
            spreads_df,
            opportunities.collect_tick_dates(ticks),
            args.output,
            args.threshold,
        )


@_register_batch_command("index")
def _index(spark, args):
    """Refresh the lookup index of the stored opportunities."""
    index.index_opportunities(
        read_table(spark, args.data, "stored_opportunities"), args.output
    )


@_register_command("lookup", "output", "symbol", "between")
def _lookup(spark, args):
    """Print a symbol's opportunities in a time range."""
    _print_rows(
        index.lookup_opportunities(spark, args.output, args.symbol, *args.between)
    )


@_register_command("late", "output")
def _late(spark, args):
    """Print the number of late rows each stream has quarantined."""
    _print_rows(count_late_rows(spark, args.output))


@_register_batch_command("daily", "first-date", "last-date", "zone", "opportunities")
def _daily(spark, args):
    """Upsert the stored opportunities' statistics into the daily table."""
    if args.opportunities:
        opportunities_df = OPPORTUNITIES.at(spark, args.opportunities).read()
    else:
        opportunities_df = read_table(spark, args.data, "stored_opportunities")
    stored_stats = read_table(spark, args.data, "stored_daily_stats")
    daily.upsert_daily_stats(
        opportunities_df,
        stored_stats,
        args.output,
        args.first_date,
        args.last_date,
        args.zone,
    )


@_register_batch_command("refresh-rates")
def _refresh_rates(spark, args):
    """Add newly fetched rates to the rate cache."""
    tables = [
        read_table(spark, args.data, name)
        for name in ("rate_responses", "exchange_rates")
    ]
    rate_cache.refresh_rate_cache(*tables, args.output)


@_register_batch_command("write-tables")
def _write_tables(spark, args):
    """Update the rate cache, the opportunity table and the daily table in one run."""
    table_names = ("ticks", "rate_responses", "exchange_rates", "stored_daily_stats")
    warehouse.write_tables(
        *[read_table(spark, args.data, name) for name in table_names], args.output
    )


@_register_batch_command("backfill", "from-scratch")
def _backfill(spark, args):
    """Rebuild the tick, opportunity and daily tables from raw frames."""
    backfill.backfill(
        read_table(spark, args.data, "feed_frames"),
        args.output,
        resume=not args.from_scratch,
    )


@_register_batch_command("validate")
def _validate(spark, args):
    """Split the ticks into a clean table and a quarantine table."""
    quality.validate_ticks(read_table(spark, args.data, "ticks"), args.output)


@_register_batch_command("restate", "threshold")
def _restate(spark, args):
    """Reprice stored opportunities that used the fallback rate."""
    tables = [
        read_table(spark, args.data, name)
        for name in ("stored_opportunities", "exchange_rates")
    ]
    opportunities.restate_fallback_rows(*tables, args.output, args.threshold).groupBy(
        "action"
    ).count().show()


@_stream("live", "limit", "tolerance", "threshold")
def _live(spark, args):
    """Run the end-to-end streaming pipeline, from frames through the topics to the opportunity table."""
    frames = _read_stream(spark, args, "feed_frames", "seq")
    subscriptions = _load_subscriptions(spark, args)
    load_rates = partial(read_table, data_dir=args.data, name="exchange_rates")
    return chains.start_feeds_to_gold(
        frames,
        subscriptions,
        load_rates,
        args.output,
        args.tolerance,
        args.threshold,
        settings=_build_stream_settings(args),
    )


@_stream("collect", "limit", "destination", "retry-wait")
def _collect(spark, args):
    """Run the collection pipeline, from frames through the topics to a downstream stream or folder."""
    frames = _read_stream(spark, args, "feed_frames", "seq")
    policy = DeliveryPolicy(first_wait_seconds=args.retry_wait)
    return chains.start_feeds_to_relay(
        frames,
        _load_subscriptions(spark, args),
        _build_destination(spark, args),
        args.output,
        policy,
        _build_stream_settings(args),
    )


@_stream(
    "rehearse", "limit", "seconds", "tolerance", "duration", "from-end", "fixed-rate"
)
def _capture_and_analyze(spark, args):
    """Publish live frames, capture the topics in consecutive time windows, and report on each capture."""
    frames = _read_stream(spark, args, "feed_frames", "seq")
    subscriptions = _load_subscriptions(spark, args)
    options = args.seconds, args.tolerance, args.duration, args.from_end
    return chains.start_feeds_to_report(
        frames,
        subscriptions,
        _resolve_usd_krw(spark, args),
        args.output,
        *options,
        _build_stream_settings(args),
    )


@_stream("live-detect", "kafka", "topics", "tolerance", "threshold", "zone")
def _live_detect(spark, args):
    """Detect opportunities on the tick topics, update the daily statistics and raise alerts."""
    load_rates = partial(read_table, data_dir=args.data, name="exchange_rates")
    return chains.start_topics_to_daily(
        _read_topic_stream(spark, args),
        load_rates,
        args.output,
        args.tolerance,
        args.threshold,
        args.zone,
        _build_stream_settings(args),
    )


@_stream("ingest", "exchanges", "limit", "kafka")
def _ingest(spark, args):
    """Publish price changes from live frames to the tick topics."""
    frames = _read_stream(spark, args, "feed_frames", "seq")
    broker = KafkaTopics(args.kafka) if args.kafka else None
    return ingest.start_ingest(
        frames,
        _load_subscriptions(spark, args),
        args.output,
        args.exchanges,
        broker,
        _build_stream_settings(args),
    )


@_stream("relay", "destination", "retry-wait", "kafka", "topics")
def _relay(spark, args):
    """Forward the tick topics to a downstream stream or folder, keyed by symbol."""
    records = _read_topic_stream(spark, args)
    policy = DeliveryPolicy(first_wait_seconds=args.retry_wait)
    return relay.start_relay(
        records,
        _build_destination(spark, args),
        args.output,
        policy,
        settings=_build_stream_settings(args),
    )


@_stream("archive", "kafka", "topics")
def _archive(spark, args):
    """Write the tick topics to a date-partitioned archive."""
    return archive.start_archive(
        _read_topic_stream(spark, args),
        args.output,
        _build_stream_settings(args, EVERY_MINUTE),
    )


@_stream("live-spreads", "tolerance", "threshold", "rate", "kafka", "topics")
def _live_spreads(spark, args):
    """Match live ticks to their nearest counterpart and append the opportunities."""
    options = args.tolerance, args.threshold, args.rate, _build_stream_settings(args)
    return spreads.start_spreads(
        _read_tick_stream(spark, args),
        args.output,
        *options,
        may_repeat=bool(args.kafka),
    )


@_stream("live-join", "tolerance", "rate", "immediate", "kafka", "topics")
def _live_join(spark, args):
    """Join live ticks within the tolerance and compute the spread of every pair."""
    options = args.tolerance, args.rate, args.immediate, _build_stream_settings(args)
    return spreads.start_interval_join(
        _read_tick_stream(spark, args),
        args.output,
        *options,
        may_repeat=bool(args.kafka),
    )


@_stream("live-changes")
def _live_changes(spark, args):
    """Emit only the live ticks that change a price."""
    return ingest.start_price_changes(
        _read_stream(spark, args, "ticks", "seq"),
        args.output,
        _build_stream_settings(args),
    )


@_stream("live-krw")
def _live_krw(spark, args):
    """Convert live ticks to KRW using live rates."""
    ticks = _read_stream(spark, args, "ticks")
    rates = _read_stream(spark, args, "exchange_rates")
    return conversion.start_krw_conversion(
        ticks, rates, args.output, _build_stream_settings(args, EVERY_MINUTE)
    )


@_stream("live-candles", "tolerance", "threshold", "rate")
def _live_candles(spark, args):
    """Maintain one-minute spread candles."""
    ticks = _read_stream(spark, args, "ticks")
    return dashboards.start_spread_candles(
        ticks,
        args.output,
        args.tolerance,
        args.threshold,
        args.rate,
        _build_stream_settings(args, EVERY_MINUTE),
    )


@_stream("live-board", "rate")
def _live_board(spark, args):
    """Maintain the board of latest prices."""
    return dashboards.start_price_board(
        _read_stream(spark, args, "ticks"),
        args.output,
        args.rate,
        _build_stream_settings(args),
    )


@_stream("live-daily", "opportunities")
def _live_daily(spark, args):
    """Maintain opportunity statistics per Korean calendar day."""
    opportunity_stream = _read_opportunity_stream(spark, args)
    return dashboards.start_daily_stats(
        opportunity_stream, args.output, settings=_build_stream_settings(args)
    )


@_stream("live-alerts", "threshold", "opportunities")
def _live_alerts(spark, args):
    """Raise alerts with a cooldown."""
    opportunity_stream = _read_opportunity_stream(spark, args, "id")
    return alerts.start_alerts(
        opportunity_stream,
        args.output,
        threshold_pct=args.threshold,
        settings=_build_stream_settings(args),
    )


@_stream("live-sessions", "opportunities")
def _live_sessions(spark, args):
    """Group opportunities into sessions."""
    opportunity_stream = _read_opportunity_stream(spark, args)
    return alerts.start_opportunity_sessions(
        opportunity_stream, args.output, settings=_build_stream_settings(args)
    )


@_stream("live-feed-rates")
def _live_feed_rates(spark, args):
    """Count each feed's ticks over a one-minute sliding window."""
    return monitors.start_feed_rates(
        _read_stream(spark, args, "ticks"),
        args.output,
        settings=_build_stream_settings(args),
    )


@_stream("live-stale")
def _live_stale(spark, args):
    """Warn about stale markets that have stopped sending ticks."""
    return monitors.start_stale_symbols(
        _read_stream(spark, args, "ticks"),
        args.output,
        settings=_build_stream_settings(args),
    )


def _run_stream_job(job: StreamJob, until: str) -> None:
    with job:
        if until == "end":
            job.finish()
        elif until == "caught-up":
            job.catch_up()
        else:
            stop_requested = threading.Event()
            for signal_number in (signal.SIGINT, signal.SIGTERM):
                signal.signal(signal_number, lambda *_: stop_requested.set())
            job.run_until(stop_requested.is_set)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="spreadscan", description="Find price gaps between crypto exchanges."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "queries":
        for name, query in sorted(named_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return
    if args.command == "query" and args.name not in named_queries():
        parser.error(f"there is no query named {args.name!r}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spreadscan").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    job = handler(spark or get_session(), args)
    if job is not None:
        _run_stream_job(job, args.until)
