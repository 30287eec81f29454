"""Tests for streaming jobs across multiple micro-batches, including restarts and batch replays."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spreadscan.analytics.topics import collect_attempt_error_codes
from spreadscan.plans import named_queries
from spreadscan.plans.steps import market_codes
from spreadscan.plans.streams import stream_feeds_to_relay
from spreadscan.sinks.catalog import OPPORTUNITIES
from spreadscan.sinks.delivery import (
    DeliveryPolicy,
    FolderDestination,
    RejectionReplayDestination,
)
from spreadscan.sinks.table import Table
from spreadscan.sinks.topics import TopicFolders
from spreadscan.sources.rate_service import current_rate
from spreadscan.sources.tables import read_table, stream_backlog, stream_table
from spreadscan.streaming import (
    archive,
    captures,
    chains,
    ingest,
    monitors,
    relay,
    spreads,
)
from spreadscan.streaming.runtime import BACKFILL, StateTable, StreamJob, StreamSettings
from spreadscan.streaming.settling import count_late_rows
from spreadscan.workspace import Folder
from tests.support import (
    assert_same_rows,
    at,
    with_read_counter,
    list_data_files,
    frame,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
    tick,
    ticker_frame,
    write_table,
)

LIVE = StreamSettings(trigger_seconds=0)
EPOCH_OFFSET_SECONDS = -at(0).timestamp()


class StreamHarness:
    """Manages an output directory and a landing directory that tests populate incrementally."""

    def __init__(self, spark, static_data: Path, base_dir: Path):
        self.spark = spark
        self.static_data = static_data
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")

    def land(self, table_name: str, rows) -> None:
        write_table(self.landing, table_name, rows)

    def follow(self, table_name: str) -> DataFrame:
        return stream_table(self.spark, str(self.landing), table_name)

    def static(self, table_name: str) -> DataFrame:
        return read_table(self.spark, str(self.static_data), table_name)

    def read(self, spec) -> DataFrame:
        return spec.at(self.spark, self.output).read()

    def forget_last_commits(self) -> None:
        """Delete each stage's latest checkpoint commit to simulate a crash between writing and committing a batch."""
        for commits_dir in Path(self.output, "checkpoints").rglob("commits"):
            last_batch_id = max(
                (int(file.name) for file in commits_dir.glob("[0-9]*")), default=0
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def site(spark, awkward_data, tmp_path):
    return StreamHarness(spark, awkward_data, tmp_path)


@dataclass
class StreamCase:
    tables: tuple[str, ...]
    start: Callable[[StreamHarness], StreamJob]
    result: Callable[[StreamHarness], DataFrame]


def multi_window_settings(site, table_name: str) -> StreamSettings:
    """Return settings that make a job emitting only final results process the table in two or three windows."""
    return replace(
        BACKFILL,
        stretch_rows=pq.read_table(site.static_data / f"{table_name}.parquet").num_rows
        // 3
        + 1,
    )


def make_simple_case(start_job, spec, *tables, view=lambda rows: rows) -> StreamCase:
    return StreamCase(
        tables,
        lambda site: start_job(
            *map(site.follow, tables),
            site.output,
            settings=multi_window_settings(site, tables[0]),
        ),
        lambda site: view(site.read(spec)),
    )


def start_ingest(site):
    markets_df = market_codes(site.spark, str(site.static_data))
    return ingest.start_ingest(
        site.follow("feed_frames"), markets_df, site.output, settings=BACKFILL
    )


def start_feeds_to_gold(site):
    markets_df = market_codes(site.spark, str(site.static_data))
    load_rates = partial(
        read_table, data_dir=str(site.static_data), name="exchange_rates"
    )
    return chains.start_feeds_to_gold(
        site.follow("feed_frames"),
        markets_df,
        load_rates,
        site.output,
        settings=BACKFILL,
    )


def start_feeds_to_report(site):
    markets_df = market_codes(site.spark, str(site.static_data))
    usd_krw = current_rate(site.static("rate_responses"))
    return chains.start_feeds_to_report(
        site.follow("feed_frames"), markets_df, usd_krw, site.output, settings=BACKFILL
    )


def start_topics_to_daily(site):
    load_rates = partial(
        read_table, data_dir=str(site.static_data), name="exchange_rates"
    )
    settings = multi_window_settings(site, "topic_records")
    return chains.start_topics_to_daily(
        site.follow("topic_records"), load_rates, site.output, settings=settings
    )


def start_relay(site):
    destination = RejectionReplayDestination(
        FolderDestination((Folder(site.spark, site.output) / "downstream").create().uri)
    )
    error_codes = collect_attempt_error_codes(
        site.static("put_refusals"), max_attempts=3
    )
    policy = DeliveryPolicy(first_wait_seconds=0)
    return relay.start_relay(
        site.follow("topic_records"),
        destination,
        site.output,
        policy,
        error_codes,
        BACKFILL,
    )


def read_relay_outcomes(site):
    outcomes_df = site.read(relay.OUTCOMES)
    columns = ("record_id", "partition_key", "data")
    received = collect_sorted_rows(
        site.spark.read.parquet(f"{site.output}/downstream"), *columns
    )
    assert received == collect_sorted_rows(
        outcomes_df.filter("status = 'delivered'"), *columns
    )
    sent_by_batch = dict(
        collect_sorted_rows(
            relay.build_relay_report(site.spark, site.output), "batch_id", "sent"
        )
    )
    assert (
        sent_by_batch.pop(None) == sum(sent_by_batch.values()) == len(received)
        and len(sent_by_batch) == 3
    )
    return outcomes_df


@pytest.mark.parametrize(
    "ages, files",
    [((1, 2, 3), "in turn"), ((2, 1, 3), "in turn"), ((1, 1, 1), "mixed")],
)
def test_backlog_is_split_into_ordered_batches_regardless_of_file_order(
    site, ages, files
):
    ticks = [tick(seq, "upbit", float(seq // 2 + 1), 0) for seq in range(3_000)]
    for part in range(3):
        site.land(
            "ticks",
            (
                ticks[part::3]
                if files == "mixed"
                else ticks[1_000 * part : 1_000 * (part + 1)]
            ),
        )
    paths = sorted(site.landing.glob("*/*.parquet"))
    for file, mtime in zip(paths, ages, strict=True):
        os.utime(file, (mtime, mtime))
    max_batch_bytes = max(file.stat().st_size for file in paths)
    for _ in range(2):
        backlog_df = stream_backlog(
            site.spark,
            str(site.landing),
            "ticks",
            "seq",
            max_batch_bytes,
            f"{site.output}/sorted",
        )
        ingest.start_price_changes(backlog_df, site.output, BACKFILL).finish()
    expected = [(seq, seq // 2 or None) for seq in range(0, 3_000, 2)]
    assert (
        collect_sorted_rows(site.read(ingest.PRICE_CHANGES), "seq", "previous_price")
        == expected
    )
    batch_sizes = get_batch_sizes(site, ingest.PRICE_CHANGES)
    assert len(batch_sizes) >= 3 and max(batch_sizes) <= len(expected) / 2


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_alerts", "stored_opportunities"),
        pytest.param("stream_price_changes", "ticks", marks=pytest.mark.thorough),
        *[
            pytest.param(f"stream_{name}", "feed_frames", marks=pytest.mark.thorough)
            for name in (
                "ingest",
                "ingest_binance",
                "ingest_upbit",
                "ingest_bithumb",
                "feeds_to_gold",
            )
        ],
    ],
)
def test_order_dependent_queries_split_unsorted_files_into_batches(
    spark, awkward_data, monkeypatch, name, table
):
    table_bytes = Folder(spark, f"{awkward_data}/{table}.parquet").total_bytes()
    original_write = StateTable.write
    state_writes = []
    monkeypatch.setattr("spreadscan.sources.tables._limit", lambda *_: table_bytes // 5)
    monkeypatch.setattr(
        StateTable, "write", lambda *args: state_writes.append(original_write(*args))
    )
    assert_same_rows(
        named_queries()[name](spark, str(awkward_data)), run_sql(name, awkward_data)
    )
    assert len(state_writes) >= 3


def test_skewed_single_market_batch_is_split_into_bounded_tasks(site, monkeypatch):
    monkeypatch.setattr(
        "spreadscan.operators.ordered._ROWS_PER_TASK", 1_000, raising=False
    )
    monkeypatch.setattr("spreadscan.operators.ordered._ROWS_WORTH_A_RANGE", 20)
    site.land("ticks", [tick(seq, "upbit", 1.0 + seq, 0) for seq in range(40_000)])
    ingest.start_price_changes(site.follow("ticks"), site.output, LIVE).finish()
    expected = [(seq, seq or None) for seq in range(40_000)]
    assert (
        collect_sorted_rows(site.read(ingest.PRICE_CHANGES), "seq", "previous_price")
        == expected
    )
    files = list_data_files(
        ingest.PRICE_CHANGES.at(site.spark, site.output).folder.path
    )
    assert max(pq.read_metadata(file).num_rows for file in files) <= 3_000


def test_feed_frames_are_read_once_before_concurrent_writes(site, monkeypatch):
    read_counter = site.spark.sparkContext.accumulator(0)
    original_run_together = ingest.run_together
    reads_before_writes = []

    def record_read_count(*args):
        reads_before_writes.append(read_counter.value)
        return original_run_together(*args)

    monkeypatch.setattr(ingest, "run_together", record_read_count)
    site.land(
        "feed_frames", [ticker_frame(seq, "upbit", 1.0 + seq, seq) for seq in range(5)]
    )
    markets_df = frame(site.spark, "exchange string, symbol string", [("upbit", "AAA")])
    ingest.start_ingest(
        with_read_counter(site.follow("feed_frames"), read_counter),
        markets_df,
        site.output,
        settings=LIVE,
    ).finish()
    assert TopicFolders(site.spark, site.output).read().count() == 5
    assert reads_before_writes == [5] and read_counter.value == 5


def test_new_file_with_old_modification_time_is_read(site):
    for seq in range(2):
        site.land("ticks", [tick(seq, "upbit", 1.0 + seq, 0)])
        if seq:
            os.utime(max(site.landing.glob("*/*.parquet")), (1, 1))
        ingest.start_price_changes(site.follow("ticks"), site.output, LIVE).finish()
    assert collect_sorted_rows(site.read(ingest.PRICE_CHANGES), "seq") == [(0,), (1,)]


def get_batch_sizes(site, spec) -> list[int]:
    batch_counts_df = (
        site.spark.read.parquet(spec.at(site.spark, site.output).folder.path)
        .groupBy("batch_id")
        .count()
    )
    return [size for _, size in collect_sorted_rows(batch_counts_df)]


def make_dense_ticks(minutes: range) -> list[tuple]:
    """Return ticks with consecutive sequence numbers that produce one opportunity per second."""
    seconds = range(60 * minutes.start, 60 * minutes.stop)
    sides = list(enumerate([("upbit", 1500.0), ("binance", 1.0)]))
    return [
        tick(2 * second + side, *quote, second)
        for second in seconds
        for side, quote in sides
    ]


def test_backlog_is_matched_in_bounded_windows_and_resumes_after_failure(
    site, monkeypatch
):
    for start_minute in (30, 0, 50, 10, 40, 20):
        site.land("ticks", make_dense_ticks(range(start_minute, start_minute + 10)))
    original_append_batch = Table.append_batch
    attempted_batch_ids = []

    def fail_on_third_batch(table, rows, batch_id):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1, 2]:
            raise RuntimeError("failure injected by the test")
        return original_append_batch(table, rows, batch_id)

    def run_job():
        ticks_df = stream_table(site.spark, str(site.landing), "ticks", batch_bytes=1)
        spreads.start_spreads(
            ticks_df, site.output, settings=replace(BACKFILL, stretch_rows=1_500)
        ).finish()

    monkeypatch.setattr(Table, "append_batch", fail_on_third_batch)
    with pytest.raises(RuntimeError):
        run_job()
    run_job()
    assert attempted_batch_ids == [0, 1, 2, 2, 3, 4]
    assert collect_sorted_rows(
        site.read(spreads.LIVE_OPPORTUNITIES), "seq_left", "seq_right"
    ) == [(seq, seq + 1) for seq in range(0, 7_200, 2)]
    assert 2 * max(get_batch_sizes(site, spreads.LIVE_OPPORTUNITIES)) <= 1_500


def test_interval_join_prunes_other_exchanges_from_each_scan(site, monkeypatch):
    ticks = [
        tick(seq, "upbit" if seq % 2 else "binance", 1.0, seq // 200, f"S{seq // 2}")
        for seq in range(120_000)
    ]
    ticks += [
        tick(-1, "bithumb", 1500.0, 3, "S0"),
        tick(-1, "bithumb", 1500.0, 3, "S0"),
        tick(-2, "other", 1.0, 0),
    ]
    ticks += [
        tick(-3, "upbit", 1.0, 0, None),
        tick(-4, "binance", 1.0, 0, None),
        tick(-5, "binance", 1.0, -1, "S0"),
    ]
    ticks += [tick(-6, "binance", None, 0, "S0"), tick(-7, "binance", 1.0, None, "S0")]
    site.land("ticks", [])
    site.land("ticks", ticks)
    original_append_batch = Table.append_batch
    scanned_row_counts = []

    def record_scanned_rows(table, rows, batch_id):
        scanned_row_counts.append(count_scanned_rows(rows))
        return original_append_batch(table, rows, batch_id)

    monkeypatch.setattr(Table, "append_batch", record_scanned_rows)
    spreads.start_interval_join(
        site.follow("ticks"), site.output, settings=BACKFILL
    ).finish()
    assert_same_rows(
        site.read(spreads.INTERVAL_MATCHES),
        run_sql("stream_interval_join", site.landing),
    )
    assert 120_000 <= sum(scanned_row_counts) < 1.5 * len(ticks)


def test_live_matcher_retains_only_pending_rows(site):
    site.land("ticks", [])
    with spreads.start_spreads(site.follow("ticks"), site.output, settings=LIVE) as job:
        for minute in range(4):
            site.land("ticks", make_dense_ticks(range(minute, minute + 1)))
            job.catch_up()
            stage_dir = Path(job.stages[0].folder.path)
            (progress_file,) = stage_dir.glob("progress/*/value.json")
            assert (
                len(list_data_files(stage_dir / "waiting")) == 1
                and len(json.loads(progress_file.read_text())["pieces"]) == 2
            )
            assert not (stage_dir / "query" / "state").exists()


def test_feed_lagging_by_one_batch_holds_back_watermark(site):
    site.land("ticks", [tick(1, "upbit", 1500.0, 0), tick(2, "binance", 1.0, 0)])
    with spreads.start_spreads(site.follow("ticks"), site.output, settings=LIVE) as job:
        for ticks in (
            [tick(3, "upbit", 1500.0, 100), tick(4, "upbit", 1500.0, 900)],
            [tick(5, "binance", 1.0, 100)],
        ):
            job.catch_up()
            site.land("ticks", ticks)
        job.finish()
    assert collect_sorted_rows(
        site.read(spreads.LIVE_OPPORTUNITIES), "seq_left", "seq_right"
    ) == [(1, 2), (3, 5)]
    assert count_late_rows(site.spark, site.output).isEmpty()


def test_gold_and_relay_pipelines_process_frames_at_or_before_unix_epoch(
    site, tmp_path
):
    for index, second in enumerate(
        [EPOCH_OFFSET_SECONDS - 86_400, EPOCH_OFFSET_SECONDS, 0]
    ):
        updates = [
            (2 * index, "upbit", 9000 + index, second),
            (2 * index + 1, "binance", 1 + index, second),
        ]
        site.land("feed_frames", [ticker_frame(*update) for update in updates])
    markets_df = frame(
        site.spark,
        "exchange string, symbol string",
        [("upbit", "AAA"), ("binance", "AAA")],
    )
    load_empty_rates = partial(frame, schema="exchange_rates", rows=[])
    chains.start_feeds_to_gold(
        site.follow("feed_frames"),
        markets_df,
        load_empty_rates,
        site.output,
        settings=BACKFILL,
    ).finish()
    assert collect_sorted_rows(site.read(OPPORTUNITIES), "seq_left", "seq_right") == [
        (0, 1),
        (2, 3),
        (4, 5),
    ]

    destination = FolderDestination(
        Folder(site.spark, str(tmp_path / "downstream")).create().uri
    )
    chains.start_feeds_to_relay(
        site.follow("feed_frames"), markets_df, destination, site.output, settings=LIVE
    ).finish()
    assert collect_sorted_rows(chains.collection_report(site.spark, site.output)) == [
        (6, 6, 6, 0)
    ]


def test_feeds_to_relay_delivers_each_published_record_with_metadata(
    spark, awkward_data
):
    actual = stream_feeds_to_relay(spark, str(awkward_data)).toArrow()
    tick_columns = ["topic", "exchange", "symbol", "price", "currency", "timestamp"]
    expected = run_sql("stream_ingest", awkward_data)
    assert_same_rows(
        actual.select(["record_id", *tick_columns]),
        expected.select(["seq", *tick_columns]),
    )
    received_at_by_seq = dict(
        collect_sorted_rows(
            read_table(spark, str(awkward_data), "feed_frames"), "seq", "received_at"
        )
    )
    for row in actual.to_pylist():
        assert (row["appended_at"], row["partition_key"]) == (
            received_at_by_seq[row["record_id"]],
            row["symbol"],
        )
    assignments = set(collect_sorted_rows(actual, "topic", "symbol", "partition_no"))
    assert len(assignments) == len({entry[:2] for entry in assignments}) and {
        entry[2] for entry in assignments
    } <= {0, 1, 2}
    offsets = [
        offset for _, offset in collect_sorted_rows(actual, "record_id", "offset_no")
    ]
    assert offsets == sorted(set(offsets))


def test_live_captures_can_start_from_latest_offset_with_limited_duration(site):
    topics = TopicFolders(site.spark, site.output)

    def publish_ticks(batch_id, seconds):
        ticks_df = frame(
            site.spark,
            "ticks",
            [tick(second, "upbit", 1.0, second) for second in seconds],
        )
        topics.publish(ticks_df.withColumn("received_at", col("timestamp")), batch_id)

    publish_ticks(0, [1, 2])
    job = captures.start_captures(
        topics.stream(), 1400, site.output, 10, 3, 20, topics.read(), BACKFILL
    )
    publish_ticks(1, [5, 9, 10, 24, 25, 40])
    job.finish()
    counts = collect_sorted_rows(
        captures.capture_report(site.spark, site.output, "summary"),
        "file_id",
        "total_ticks",
    )
    assert counts == [
        (-EPOCH_OFFSET_SECONDS, 2),
        (10 - EPOCH_OFFSET_SECONDS, 1),
        (20 - EPOCH_OFFSET_SECONDS, 1),
    ]


def test_last_prices_are_recovered_after_failure_between_state_and_output_writes(
    site, fail_once
):
    site.land("ticks", [tick(1, "upbit", 1.0, 0)])
    with ingest.start_price_changes(site.follow("ticks"), site.output, LIVE) as job:
        job.catch_up()
        fail_once(Table, "append_batch")
        site.land("ticks", [tick(2, "upbit", 1.0, 0), tick(3, "upbit", 2.0, 0)])
        with pytest.raises(StreamingQueryException):
            job.run_until(lambda: False)
    site.land("ticks", [tick(4, "upbit", 2.0, 0), tick(5, "upbit", 1.0, 0)])
    ingest.start_price_changes(site.follow("ticks"), site.output, LIVE).finish()
    assert collect_sorted_rows(
        site.read(ingest.PRICE_CHANGES), "seq", "previous_price"
    ) == [(1, None), (3, 1.0), (5, 2.0)]


def test_match_is_written_only_when_final(site):
    def read_matches():
        return collect_sorted_rows(
            site.read(spreads.LIVE_OPPORTUNITIES), "seq_left", "seq_right"
        )

    site.land("ticks", [tick(1, "upbit", 1500.0, 5), tick(2, "binance", 1.0, 8)])
    with spreads.start_spreads(site.follow("ticks"), site.output, settings=LIVE) as job:
        job.catch_up()
        assert read_matches() == []

        site.land(
            "ticks",
            [
                tick(3, "binance", 1.0, 4),
                tick(4, "upbit", 1500.0, 60),
                tick(5, "binance", 1.0, 60),
            ],
        )
        job.catch_up()
        assert read_matches() == [(1, 3)]

        tick_behind_watermark = tick(6, "binance", 1.0, 5)
        site.land("ticks", [tick_behind_watermark])
        job.finish()
    assert read_matches() == [(1, 3), (4, 5)]
    assert collect_sorted_rows(count_late_rows(site.spark, site.output)) == [
        ("spreads", 1)
    ]


def test_restart_allows_changed_slice_settings_but_rejects_changed_tolerance(site):
    site.land(
        "ticks",
        [
            tick(1, "upbit", 1500.0, 14),
            tick(2, "binance", 1.0, 14),
            tick(3, "upbit", 1500.0, 20),
        ],
    )
    with spreads.start_spreads(site.follow("ticks"), site.output, settings=LIVE) as job:
        job.catch_up()
    with pytest.raises(ValueError, match="tolerance"):
        spreads.start_spreads(site.follow("ticks"), site.output, tolerance_seconds=5)
    site.land("ticks", [tick(4, "binance", 1.0, 21)])
    spreads.start_spreads(site.follow("ticks"), site.output, settings=BACKFILL).finish()
    assert collect_sorted_rows(
        site.read(spreads.LIVE_OPPORTUNITIES), "seq_left", "seq_right"
    ) == [(1, 2), (3, 4)]


def test_stale_warnings_follow_event_time_and_are_split_or_retracted_by_late_ticks(
    site,
):
    def get_warnings_after(*ticks):
        site.land("ticks", ticks)
        job.catch_up()
        warnings_df = monitors.get_stale_warnings(
            site.read(monitors.MARKET_ACTIVITY)
        ).filter("exchange = 'upbit'")
        return collect_sorted_rows(warnings_df, "last_seen", "resumed_at")

    site.land("ticks", [tick(1, "upbit", 1.0, -100)])
    with monitors.start_stale_symbols(
        site.follow("ticks"), site.output, settings=LIVE
    ) as job:
        assert get_warnings_after(tick(2, "binance", 1.0, -40)) == []
        assert get_warnings_after(tick(3, "binance", 1.0, -39)) == [(at(-100), None)]
        assert get_warnings_after(tick(4, "upbit", 1.0, 100)) == [(at(-100), at(100))]
        assert get_warnings_after(tick(5, "upbit", 1.0, -5)) == [
            (at(-100), at(-5)),
            (at(-5), at(100)),
        ]
        assert get_warnings_after(tick(6, "upbit", 1.0, -40)) == [(at(-5), at(100))]


def test_relay_flushes_on_shutdown_and_skips_duplicate_records(site):
    def make_record(record_id, value):
        return (
            record_id,
            "crypto-prices-upbit",
            0,
            record_id,
            at(record_id),
            None,
            value,
        )

    folder = (Folder(site.spark, site.output) / "downstream").create()
    site.land("topic_records", [make_record(1, b'{"symbol":""}')])
    settings = StreamSettings(trigger_seconds=0.5)
    with relay.start_relay(
        site.follow("topic_records"),
        FolderDestination(folder.uri),
        site.output,
        settings=settings,
    ) as job:
        job.catch_up()
        site.land(
            "topic_records",
            [
                make_record(1, b'{"symbol":""}'),
                make_record(2, b'{"symbol":7}'),
                make_record(3, b"\xff"),
            ],
        )
        job.run_until(lambda: True)
    assert collect_sorted_rows(
        site.spark.read.parquet(folder.path), "record_id", "partition_key"
    ) == [(1, ""), (2, "unknown")]
    assert collect_sorted_rows(
        site.read(relay.OUTCOMES).filter("attempts = 0"),
        "record_id",
        "undecodable_value",
    ) == [(3, b"\xff")]


def test_archive_deduplicates_records_across_batches(site):
    message = b'{"symbol":"A","price":1,"timestamp":"2026-02-02T00:00:00Z"}'
    records = [
        (record_id, "t", 0, record_id, at(0), None, value)
        for record_id, value in enumerate([message, message, b"{}"])
    ]
    for _ in range(2):
        site.land("topic_records", records * 2)
        archive.start_archive(site.follow("topic_records"), site.output, LIVE).finish()
    assert collect_sorted_rows(site.read(archive.ARCHIVE), "record_id") == [(0,), (1,)]
    assert collect_sorted_rows(
        site.read(archive.QUARANTINED_RECORDS), "record_id", "record_value", "reason"
    ) == [(2, b"{}", "no_symbol")]
    assert Path(site.output, "tick_archive", "date=2026-02-02", "topic=t").is_dir()
