"""Tests for the batch jobs: side outputs, reports, idempotent reruns and recovery."""

from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from spreadscan.analytics.spreads import detect_spreads
from spreadscan.jobs import (
    backfill,
    captures,
    daily,
    index,
    late_ticks,
    listings,
    opportunities,
    rate_cache,
)
from spreadscan.jobs.warehouse import write_tables
from spreadscan.operators.nearest import SKEW_THRESHOLD_CONF
from spreadscan.session import temporary_settings
from spreadscan.sinks import catalog
from spreadscan.sinks.csv import read_written_csv
from spreadscan.sources import schemas
from spreadscan.sources.captures import HEADER
from spreadscan.sources.tables import read_table
from spreadscan.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    with_read_counter,
    list_data_files,
    frame,
    collect_sorted_rows,
    run_sql,
    tick,
    ticker_frame,
)


@pytest.fixture
def given(spark, awkward_data):
    return partial(read_table, spark, str(awkward_data))


def make_opportunity_row(
    id_,
    second,
    spread_pct="2",
    buy=("binance", "1370"),
    sell=("upbit", "1400"),
    rate="1370",
):
    buy_price = Decimal(buy[1])
    sell_price = Decimal(sell[1])
    return (
        id_,
        "A",
        buy[0],
        buy_price,
        sell[0],
        sell_price,
        sell_price - buy_price,
        Decimal(spread_pct),
        Decimal(rate),
        at(second),
    )


def test_every_opportunity_is_stored_or_quarantined_exactly_once(
    spark, given, awkward_data, output
):
    for _ in range(2):
        opportunities.replace_opportunities(detect_spreads(given("ticks")), (), output)
    valid_table, quarantine_table = (
        spec.at(spark, output)
        for spec in (catalog.OPPORTUNITIES, catalog.UNSTORABLE_OPPORTUNITIES)
    )
    key_columns = valid_table.spec.key
    assert sorted(
        collect_sorted_rows(valid_table.read(), *key_columns)
        + collect_sorted_rows(quarantine_table.read(), *key_columns)
    ) == collect_sorted_rows(run_sql("opportunities", awkward_data), *key_columns)
    assert set(collect_sorted_rows(quarantine_table.read(), "reason")) == {
        ("symbol_too_long",),
        ("spread_pct_overflow",),
    }
    assert "date=2026-02-01" in valid_table.folder.children()


def test_failed_and_missing_lookups_are_reported(spark, output):
    snapshots = [(1, "upbit", at(0), 200, "[]"), (1, "binance", at(0), 503, "{}")]
    assert listings.publish_subscriptions(
        frame(spark, "listing_snapshots", snapshots), output
    ).isEmpty()
    assert collect_sorted_rows(listings.FAILED_LOOKUPS.at(spark, output).read()) == [
        (1, "binance"),
        (1, "bithumb"),
    ]


def test_incremental_listing_history_matches_full_rebuild(given, awkward_data, output):
    for max_run_id in (12, 15, 99, 99):
        history = listings.update_listing_history(
            given("listing_snapshots").filter(col("run_id") <= max_run_id), output
        )
    assert_same_rows(
        history.drop("last_run_id"), run_sql("listing_history", awkward_data)
    )


def test_capture_writes_ticks_within_time_window_in_record_order(spark, output):
    def make_record(id_, second, value):
        return id_, "crypto-prices-upbit", 0, id_, at(second), None, value

    message = b'{"exchange":"upbit","symbol":"A","price":%d,"timestamp":"2026-02-02T09:00:00.9+09:00"}'
    rows = [
        make_record(4, 10, message % 4),
        make_record(2, 14.9, message % 2),
        make_record(2, 14.9, message % 2),
        make_record(3, 11, b"{"),
    ]
    records = frame(
        spark,
        "topic_records",
        [*rows, make_record(1, 9.9, message % 1), make_record(5, 15, message % 5)],
    )

    empty_capture = captures.capture_ticks(records, output, start=at(100))
    assert empty_capture.total_ticks == 0 and not Path(empty_capture.path).exists()

    capture = captures.capture_ticks(records, output, start=at(10), seconds=5)
    assert (capture.total_ticks, capture.undecodable_records) == (2, 1)
    assert collect_sorted_rows(capture.record_counts) == [
        (False, None, 1),
        (True, "upbit", 2),
    ]
    capture_by_arrival = captures.capture_ticks(
        records, output, start=at(10), seconds=5, order=["appended_at", "record_id"]
    )
    assert [
        row.price
        for row in read_written_csv(
            spark, capture_by_arrival.path, schemas.TICK_SCHEMA
        ).collect()
    ] == [4, 2]
    (file,) = list_data_files(capture.path)
    assert file.read_text().splitlines() == [
        HEADER,
        "upbit,A,2.0,,2026-02-02T00:00:00Z",
        "upbit,A,4.0,,2026-02-02T00:00:00Z",
    ]


def test_pairs_and_reports_are_computed_per_capture(spark, output):
    def make_capture_lines(file_id, *ticks):
        lines = [
            HEADER,
            *(
                f"{exchange},A,{price},KRW,2026-02-02T00:00:00Z"
                for exchange, price in ticks
            ),
        ]
        return [
            (file_id, line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]

    single_exchange_lines = make_capture_lines(3, ("upbit", 1), ("upbit", "oops"))
    empty_analysis = captures.analyze_captures(
        frame(spark, "capture_lines", single_exchange_lines), 1400.0, output
    )
    assert (
        empty_analysis.spreads.isEmpty()
        and not Path(empty_analysis.path, "spreads").exists()
    )

    rows = (
        make_capture_lines(1, ("upbit", 125), ("bithumb", 100))
        + make_capture_lines(2, ("bithumb", 100), ("upbit", 125))
        + single_exchange_lines
    )
    analysis = captures.analyze_captures(
        frame(spark, "capture_lines", rows), 1400.0, output
    )
    reports = analysis.reports
    assert collect_sorted_rows(reports["summary"]) == [
        (1, 1400, 3, 2, 1, 1),
        (2, 1400, 3, 2, 1, 1),
        (3, 1400, 3, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        reports["pair_stats"], "file_id", "exchange_left", "avg_pct"
    ) == [
        (1, "upbit", 25),
        (2, "bithumb", -20),
    ]
    assert collect_sorted_rows(
        reports["top_symbols"], "file_id", "place", "symbol"
    ) == [(1, 1, "A"), (2, 1, "A")]
    assert collect_sorted_rows(
        reports["top_opportunities"], "file_id", "place", "buy_exchange"
    ) == [
        (1, 1, "bithumb"),
        (2, 1, "bithumb"),
    ]
    assert reports["tick_counts"].count() == 5
    exported_df = read_written_csv(
        spark, f"{analysis.path}/spreads", f"file_id bigint, {schemas.SPREAD_SCHEMA}"
    )
    assert collect_sorted_rows(exported_df, "file_id", "spread_krw", "timestamp") == [
        (1, 25, at(0)),
        (2, -25, at(0)),
    ]
    assert collect_sorted_rows(captures.QUARANTINED_LINES.at(spark, output).read()) == [
        (3, 3, "bad_price", single_exchange_lines[2][2])
    ]


def test_daily_upsert_is_idempotent_and_preserves_other_partitions(
    spark, given, awkward_data, output
):
    run_upsert = partial(
        daily.upsert_daily_stats,
        given("stored_opportunities"),
        given("stored_daily_stats"),
        output,
    )
    run_upsert()
    old_partition_files = list_data_files(f"{output}/daily_stats/date=2026-01-24")
    merged_df = run_upsert().select(
        "symbol",
        "date",
        "avg_spread_pct",
        "max_spread_pct",
        "min_spread_pct",
        "opportunity_count",
        "action",
        "id",
    )
    assert_same_rows(merged_df, run_sql("upsert_daily_stats", awkward_data))
    assert (
        old_partition_files
        and list_data_files(f"{output}/daily_stats/date=2026-01-24")
        == old_partition_files
    )


def test_daily_upsert_for_single_local_date(spark, output):
    seoul_midnight = 15 * 3_600
    rows = [
        make_opportunity_row(1, seoul_midnight - 1),
        make_opportunity_row(2, seoul_midnight, "-1.0001"),
        make_opportunity_row(3, seoul_midnight + 86_399, "-1"),
        make_opportunity_row(4, seoul_midnight + 86_400),
    ]
    day = at(86_400).date()
    merged_df = daily.upsert_daily_stats(
        frame(spark, "stored_opportunities", rows),
        frame(spark, "stored_daily_stats", []),
        output,
        day,
        day,
        "Asia/Seoul",
    )
    assert collect_sorted_rows(
        merged_df, "date", "avg_spread_pct", "opportunity_count", "action"
    ) == [(day, Decimal("-1.0001"), 2, "inserted")]


def test_rate_cache_refresh_is_idempotent(spark, given, awkward_data, output):
    for _ in range(2):
        cache = rate_cache.refresh_rate_cache(
            given("rate_responses"), given("exchange_rates"), output
        )
    assert_same_rows(cache, run_sql("refresh_rate_cache", awkward_data))
    quarantined_rows = collect_sorted_rows(
        rate_cache.QUARANTINED_RESPONSES.at(spark, output).read(),
        "response_id",
        "reason",
    )
    assert len(dict(quarantined_rows)) == len(quarantined_rows)
    assert {
        "bad_status",
        "bad_json",
        "missing_rate",
        "bad_rate",
        "out_of_range",
    } == set(dict(quarantined_rows).values())


def test_restatement_updates_reverses_or_deletes_only_affected_rows(spark, output):
    unchanged_rows = [
        make_opportunity_row(1, -1),
        make_opportunity_row(2, 5, rate="1371"),
        make_opportunity_row(3, 5, buy=("bithumb", "1370")),
    ]
    repriced_rows = [
        make_opportunity_row(4, 5, sell=("upbit", "1500")),
        make_opportunity_row(5, 5, sell=("upbit", "1385")),
        make_opportunity_row(6, 86_400),
    ]
    stored_df = frame(spark, "stored_opportunities", unchanged_rows + repriced_rows)
    rates_df = frame(spark, "exchange_rates", [(1, "USD", "KRW", Decimal(1400), at(0))])

    restated_df = opportunities.restate_fallback_rows(stored_df, rates_df, output)
    assert collect_sorted_rows(restated_df, "id", "action") == [
        (4, "updated"),
        (5, "updated"),
        (6, "deleted"),
    ]
    assert opportunities.restate_fallback_rows(stored_df, rates_df, output).isEmpty()
    assert collect_sorted_rows(
        opportunities.OPPORTUNITY_HISTORY.at(spark, output).read().drop("date")
    ) == [
        *unchanged_rows,
        make_opportunity_row(
            4, 5, "7.1429", buy=("binance", "1400"), sell=("upbit", "1500"), rate="1400"
        ),
        make_opportunity_row(
            5, 5, "1.0714", buy=("upbit", "1385"), sell=("binance", "1400"), rate="1400"
        ),
    ]


def test_merge_late_ticks_matches_full_recomputation(
    spark, given, awkward_data, output
):
    ticks = materialize(late_ticks.with_late_flag(given("ticks")), "ticks")
    in_late_batch = col("is_late") & (col("timestamp") < at(3 * 86_400))
    late_ticks.write_spread_history(ticks.filter(~in_late_batch), output)
    table = late_ticks.SPREADS.at(spark, output)
    last_partition_files = list_data_files(f"{table.folder.path}/date=2026-02-09")

    corrections = late_ticks.merge_late_ticks(
        ticks, ticks.filter(in_late_batch), output
    )
    assert set(collect_sorted_rows(corrections, "action")) == {
        ("inserted",),
        ("updated",),
    }
    merged_df = table.read().drop("date")
    assert_same_rows(
        merged_df, run_sql("standard_spreads", awkward_data).select(merged_df.columns)
    )
    assert (
        last_partition_files
        and list_data_files(f"{table.folder.path}/date=2026-02-09")
        == last_partition_files
    )

    files_before_rerun = list_data_files(table.folder.path)
    assert late_ticks.merge_late_ticks(
        ticks, ticks.filter(in_late_batch), output
    ).isEmpty()
    assert list_data_files(table.folder.path) == files_before_rerun


@pytest.mark.parametrize(
    "settings", [{}, {SKEW_THRESHOLD_CONF: "0"}], ids=["sparse", "crowded"]
)
def test_merge_late_ticks_scans_history_once(spark, output, settings):
    on_time_rows = [
        tick(1, "upbit", 1500.0, 14),
        tick(2, "binance", 1.0, 12),
        tick(3, "upbit", 1500.0, 100),
    ]
    on_time_rows += [tick(4, "upbit", 1500.0, 15, None), tick(5, "binance", None, 14)]
    late_rows = [
        tick(6, "binance", 1.0, 15),
        tick(7, "bithumb", 1500.0, 18),
        tick(7, "bithumb", 1500.0, 18),
    ]
    late_rows += [tick(8, "binance", 1.0, None), tick(9, "binance", 1.0, 15, None)]
    late_ticks.write_spread_history(frame(spark, "ticks", on_time_rows), output)
    ticks = frame(spark, "ticks", on_time_rows + late_rows)
    read_counter = spark.sparkContext.accumulator(0)

    with temporary_settings(spark, settings):
        assert late_ticks.merge_late_ticks(
            ticks, frame(spark, "ticks", []), output
        ).isEmpty()
        corrections = late_ticks.merge_late_ticks(
            with_read_counter(ticks, read_counter),
            frame(spark, "ticks", late_rows),
            output,
        )
    assert collect_sorted_rows(
        corrections, "seq_left", "action", "old_seq_right", "seq_right"
    ) == [
        (1, "updated", 2, 6),
        (7, "inserted", None, 6),
        (7, "inserted", None, 6),
    ]
    assert read_counter.value == len(on_time_rows + late_rows)


def test_backfilling_single_dates_in_any_order_matches_full_run(spark, tmp_path):
    updates_by_day = [
        [
            ("upbit", 1500, -100),
            ("bithumb", 1400, -100),
            ("binance", 1, -1),
            ("bithumb", 1600, -1),
        ],
        # Bithumb's tick arrives first, two matches cross midnight, and Binance repeats the previous day's price.
        [
            ("bithumb", 1450, 1),
            ("upbit", 1550, 2),
            ("binance", 1, 30),
            ("bithumb", 1700, 86_399),
        ],
        [("binance", 1.1, 86_401)],
    ]
    seq_numbers = iter(range(99))
    frames_by_day = [
        [ticker_frame(next(seq_numbers), *update) for update in day]
        for day in updates_by_day
    ]

    def run_backfill(name, *day_indexes):
        output = str(tmp_path / name)
        backfill.backfill(
            frame(
                spark,
                "feed_frames",
                [row for day in day_indexes for row in frames_by_day[day]],
            ),
            output,
        )
        specs = catalog.TICKS, catalog.OPPORTUNITIES, catalog.DAILY_STATS
        return [collect_sorted_rows(spec.at(spark, output).read()) for spec in specs]

    full_result = run_backfill("whole", 0, 1, 2)
    assert len(full_result[0]) == 8 and {(5, 2), (4, 2), (7, 8), (5, 4)} <= {
        row[:2] for row in full_result[1]
    }
    assert run_backfill("whole", 1) == full_result
    for day in (1, 2, 0):
        run_backfill("pieces", day)
    assert run_backfill("pieces", 1) == full_result


def test_write_tables_rerun_replaces_stale_matches_and_rates(spark, output):
    day = at(0).date()
    existing_stats_row = (7, "OLD", at(0).date(), None, None, None, 4)
    ticks = [tick(1, "upbit", 1400.0, 10), tick(2, "binance", 1.0, 13)]
    responses = []

    def run_job():
        inputs = {
            "ticks": ticks,
            "rate_responses": responses,
            "exchange_rates": [],
            "stored_daily_stats": [existing_stats_row],
        }
        daily_stats = write_tables(
            *[frame(spark, name, rows) for name, rows in inputs.items()], output
        )
        *computed_rows, preserved_row = collect_sorted_rows(
            daily_stats, "symbol", "date", "avg_spread_pct", "opportunity_count"
        )
        assert preserved_row == ("OLD", day, None, 4)
        return (
            collect_sorted_rows(
                catalog.OPPORTUNITIES.at(spark, output).read(),
                "seq_right",
                "exchange_rate",
            ),
            computed_rows,
        )

    # The spread is 30 / 1370, then 167 / 1233, then below the threshold once 0.9 USD converts to 1399.5 KRW.
    assert run_job() == ([(2, 1370)], [("AAA", day, Decimal("2.1898"), 1)])
    ticks.append(tick(3, "binance", 0.9, 11))
    assert run_job() == ([(3, 1370)], [("AAA", day, Decimal("13.5442"), 1)])
    responses.append((1, at(0), 200, '{"rates":{"KRW":1555}}'))
    assert run_job() == ([], [])


def test_index_keeps_late_rows_sorted_and_lookups_prune_partitions(spark, output):
    rows = [
        make_opportunity_row(1, 50),
        make_opportunity_row(2, 10),
        make_opportunity_row(3, 86_400),
        make_opportunity_row(4, -1),
    ]
    index.index_opportunities(frame(spark, "stored_opportunities", rows), output)
    index_path = index.OPPORTUNITY_INDEX.at(spark, output).folder.path
    next_day_files = list_data_files(f"{index_path}/date=2026-02-03")

    for _ in range(2):
        index.index_opportunities(
            frame(spark, "stored_opportunities", [*rows, make_opportunity_row(5, 20)]),
            output,
        )
    assert [
        row.id for row in spark.read.parquet(f"{index_path}/date=2026-02-02").collect()
    ] == [2, 5, 1]
    assert (
        next_day_files
        and list_data_files(f"{index_path}/date=2026-02-03") == next_day_files
    )

    result = index.lookup_opportunities(spark, output, "A", at(20), at(86_400))
    assert [row.id for row in result.collect()] == [5, 1] and all(
        "02-02" in file for file in result.inputFiles()
    )
    assert index.lookup_opportunities(spark, output, "a", at(-99), at(99)).isEmpty()
