"""Test the parsers on hand-written input. All payloads, including the corrupted ones, are synthetic."""

import csv
import io
import json
import math
from decimal import Decimal
from pathlib import Path
from time import monotonic, sleep

from spreadscan.analytics.universe import build_lookup_runs, subscriptions
from spreadscan.plans.topics import write_tick_records
from spreadscan.session import temporary_settings
from spreadscan.sinks.csv import read_written_csv, write_ticks_csv
from spreadscan.sinks.topics import TopicFolders, encode_ticks, to_kafka_messages
from spreadscan.sources import schemas
from spreadscan.sources.captures import (
    HEADER,
    extract_capture_ticks,
    parse_capture_lines,
    read_capture_files,
)
from spreadscan.sources.frames import (
    extract_rejected_frames,
    extract_frame_ticks,
    parse_frames,
)
from spreadscan.sources.kafka import TICK_TOPICS, as_topic_records, time_range_options
from spreadscan.sources.listings import parse_listings
from spreadscan.sources.rate_service import current_rate, parse_rate_responses
from spreadscan.sources.records import decode_records, extract_record_ticks
from spreadscan.sources.tables import read_table
from tests.support import assert_same_rows, at, frame, collect_sorted_rows, tick

EDGE_CASE_TICKS = [
    (1, "upbit", "뉴솔랑", 115_813_000.0, "KRW", at(0)),
    (2, "binance", ' a,"b"\\ ', 0.1 + 0.2, "USDT", at(1)),
    (3, "binance", "#7", 5e-324, None, None),
    (4, "bithumb", None, None, "KRW", at(-1)),
]


def test_frames_are_parsed_rejected_or_ignored(spark):
    ticker = b'"e":"24hrMiniTicker"'
    cases = [
        ("binance", b'{%s,"s":"BTCUSDT","c":"2.5"}' % ticker, ("BTC", 2.5, "USDT")),
        (
            "binance",
            b'{%s,"s":"USDTUSDT","c":0,"meta":{"id":1}}' % ticker,
            ("", 0.0, "USDT"),
        ),
        (
            "upbit",
            b'{"type":"ticker","code":"KRW-KRW-X","trade_price":-1e2,"id":1}',
            ("X", -100.0, "KRW"),
        ),
        ("binance", b'{%s,"s":"BTCUSDT","c":"1","result":null}' % ticker, None),
        ("binance", b'{%s,"s":"ETHBTC"}' % ticker, None),
        ("bithumb", b'{"type":"ticker","trade_price":1}', None),
        ("bithumb", b'{"type":"ticker","code":"krw-x","trade_price":1}', None),
        ("elsewhere", b"\xff", None),
        ("upbit", b'{"type":"ticker","code":"KRW-X\xff"}', "bad_encoding"),
        ("upbit", None, "bad_json"),
        ("upbit", b'[{"type":"ticker"}]', "bad_json"),
        ("binance", b'{%s,"s":7,"c":"1"}' % ticker, "missing_symbol"),
        ("binance", b'{%s,"s":"BTCUSDT","c":null}' % ticker, "missing_price"),
        ("binance", b'{%s,"s":"BTCUSDT","c":"nan"}' % ticker, "bad_price"),
        ("upbit", b'{"type":"ticker","code":"KRW-X","trade_price":true}', "bad_price"),
        ("upbit", b'{"type":"ticker","code":"KRW-X","trade_price":1e999}', "bad_price"),
    ]
    parsed_df = parse_frames(
        frame(
            spark,
            "feed_frames",
            [(seq, case[0], at(1.9), case[1]) for seq, case in enumerate(cases)],
        )
    )
    expected_outcomes = list(enumerate(case[2] for case in cases))
    assert collect_sorted_rows(
        extract_frame_ticks(parsed_df),
        "seq",
        "symbol",
        "price",
        "currency",
        "timestamp",
    ) == [
        (seq, *outcome, at(1))
        for seq, outcome in expected_outcomes
        if isinstance(outcome, tuple)
    ]
    assert collect_sorted_rows(
        extract_rejected_frames(parsed_df), "seq", "reason", "payload"
    ) == [
        (seq, outcome, cases[seq][1])
        for seq, outcome in expected_outcomes
        if isinstance(outcome, str)
    ]


def test_record_encoding_round_trip(spark):
    records_df = encode_ticks(frame(spark, "ticks", EDGE_CASE_TICKS))
    assert (
        collect_sorted_rows(decode_records(records_df), *schemas.TICK_COLUMNS)
        == EDGE_CASE_TICKS
    )


def test_record_values_include_null_fields_and_preserve_unicode(spark):
    ticks_df = frame(spark, "ticks", [(1, "upbit", "", float("nan"), "원", at(0.7))])
    expected_json = '{"exchange":"upbit","symbol":"","price":null,"currency":"원","timestamp":"2026-02-02T00:00:00Z"}'
    assert collect_sorted_rows(encode_ticks(ticks_df)) == [
        (1, "crypto-prices-upbit", None, expected_json.encode())
    ]


def test_replayed_ticks_deserialize_with_standard_json_parser(spark, awkward_data):
    ticks = collect_sorted_rows(read_table(spark, str(awkward_data), "ticks"))
    records = collect_sorted_rows(write_tick_records(spark, str(awkward_data)))
    for (seq, exchange, symbol, price, currency, time), (*envelope, value) in zip(
        ticks, records, strict=True
    ):
        price = price if price is not None and math.isfinite(price) else None
        fields = (
            exchange,
            symbol,
            price,
            currency,
            time and time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        )
        assert envelope == [seq, f"crypto-prices-{exchange}", symbol or None]
        assert (
            list(json.loads(value).items()) == list(zip(schemas.TICK_FIELDS, fields))
            and "\\u" not in value
        )


def test_task_writes_to_all_topics_before_input_is_exhausted(spark, output):
    def yield_then_wait_for_part_files(batches):
        yield from batches
        deadline = monotonic() + 30
        while len(list(Path(output).rglob("part-*"))) < 3:
            if monotonic() > deadline:
                raise TimeoutError("the task holds its records back")
            sleep(0.05)

    ticks_df = frame(
        spark, "ticks", [tick(seq, f"feed{seq % 3}", 1.0, 0) for seq in range(30_000)]
    ).repartition(1)
    sink = TopicFolders(spark, output)
    sink.publish(
        ticks_df.mapInArrow(yield_then_wait_for_part_files, ticks_df.schema), batch_id=0
    )
    assert sink.read().count() == 30_000


def test_publish_handles_more_topics_than_open_file_limit_and_preserves_conf(
    spark, output
):
    ticks_df = frame(
        spark, "ticks", [tick(seq, f"feed{seq % 40}", 1.0, 0) for seq in range(200)]
    ).coalesce(1)
    sink = TopicFolders(spark, output)
    original_conf = spark.conf.getAll
    sink.publish(ticks_df, batch_id=0)
    expected = [(seq, f"crypto-prices-feed{seq % 40}") for seq in range(200)]
    assert collect_sorted_rows(sink.read(), "offset_no", "topic") == expected
    assert spark.conf.getAll == original_conf


def test_kafka_messages_have_seq_header_and_are_ordered_per_key(spark):
    ticks_df = frame(
        spark, "ticks", [tick(seq, "upbit", 1.0, 0) for seq in (30, 4, 100)]
    )
    messages = to_kafka_messages(ticks_df).collect()
    assert [(row.topic, row.key, dict(row.headers)["seq"]) for row in messages] == [
        ("crypto-prices-upbit", b"AAA", seq) for seq in (b"4", b"30", b"100")
    ]


def test_kafka_record_ids_are_unique_and_increase_with_offset(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 2**40)
        for topic in TICK_TOPICS
        for partition in (0, 16_383)
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = as_topic_records(
        frame(
            spark, schema, [(b"k", b"{}", *position, at(0)) for position in positions]
        )
    )
    assert records_df.dtypes == frame(spark, "topic_records", []).dtypes
    sorted_rows = collect_sorted_rows(
        records_df, "record_id", "topic", "partition_no", "offset_no"
    )
    assert [row[1:] for row in sorted_rows] == positions and len(
        {row[0] for row in sorted_rows}
    ) == len(positions)


def test_kafka_round_trip_preserves_seq(spark):
    sent_df = to_kafka_messages(frame(spark, "ticks", EDGE_CASE_TICKS))
    received_df = sent_df.selectExpr(
        "*", "0 AS partition", "0L AS offset", "timestamp_seconds(0) AS timestamp"
    )
    assert (
        collect_sorted_rows(
            extract_record_ticks(decode_records(as_topic_records(received_df)))
        )
        == EDGE_CASE_TICKS
    )
    headerless_df = as_topic_records(
        received_df.selectExpr("* EXCEPT (headers)", "slice(headers, 1, 0) AS headers")
    )
    assert collect_sorted_rows(
        extract_record_ticks(decode_records(headerless_df)), "seq"
    ) == collect_sorted_rows(headerless_df, "record_id")


def test_kafka_options_limit_capture_to_time_range():
    options = time_range_options(at(0.5), 60)
    assert (options["startingTimestamp"], options["endingTimestamp"]) == (
        "1769990400500",
        "1769990460500",
    )


def test_capture_line_status_reports_first_validation_error(spark):
    time = "2026-02-02T00:00:00Z"
    cases = {
        f"upbit,A,1e3,KRW,{time}": "ok",
        "upbit,,nan,,": "ok",
        "upbit,A,1,KRW": "bad_shape",
        f"upbit,A,1,KRW,{time},": "bad_shape",
        f'upbit,A,1,KRW,"{time}': "bad_shape",
        " ": "bad_shape",
        '"",A,oops,KRW,oops': "no_exchange",
        "upbit,A,NaN,KRW,oops": "bad_price",
        f"upbit,A, 1,KRW,{time}": "bad_price",
        "upbit,A,1,KRW,2026-02-30T00:00:00Z": "bad_timestamp",
        "upbit,A,1,KRW,2026-02-02T09:00:00+09:00": "bad_timestamp",
    }
    lines_df = frame(
        spark,
        "capture_lines",
        [(1, line_no, line) for line_no, line in enumerate(["", HEADER, *cases])],
    )
    assert (
        dict(collect_sorted_rows(parse_capture_lines(lines_df), "line", "status"))
        == cases
    )


def test_capture_field_parsing_matches_python_csv_module(spark):
    fields = [
        "#a",
        " a ",
        '"a,b"',
        '"a""b"',
        '""""',
        '"""a"""',
        'a"b',
        "a\\",
        '"a\\"',
        "\ta",
        '" "',
        "null",
        "x" * 50_000,
    ]
    lines = [f"{field},{field},1,{field}," for field in fields]
    parsed_df = parse_capture_lines(
        frame(
            spark,
            "capture_lines",
            [(1, line_no, line) for line_no, line in enumerate(lines)],
        )
    )
    expected = [
        (line_no, row[0], row[1], row[3])
        for line_no, row in enumerate(csv.reader(io.StringIO("\n".join(lines))))
    ]
    assert (
        collect_sorted_rows(parsed_df, "line_no", "exchange", "symbol", "currency")
        == expected
    )


def test_capture_round_trip_preserves_order_across_files_and_splits(spark, output):
    ticks = EDGE_CASE_TICKS + [
        tick(seq, "upbit", float(seq), -seq) for seq in range(5, 400)
    ]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "900",
    }
    with temporary_settings(spark, small_partitions_conf):
        write_ticks_csv(frame(spark, "ticks", ticks[::-1]), output)
        lines_df = read_capture_files(spark, output, per_file=False)
        actual = collect_sorted_rows(
            extract_capture_ticks(parse_capture_lines(lines_df)), *schemas.TICK_COLUMNS
        )
        assert (
            read_capture_files(spark, output)
            .filter("line_no = 1")
            .select("file_id", "line")
            .distinct()
            .count()
            == 8
        )
    assert [row[1:] for row in actual] == [row[1:] for row in ticks]


def test_csv_writer_preserves_embedded_newlines_and_skips_empty_input(spark, tmp_path):
    write_ticks_csv(frame(spark, "ticks", []), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
    ticks = [tick(1, "upbit", 1.0, 0, symbol="a\nb")]
    write_ticks_csv(frame(spark, "ticks", ticks), str(tmp_path / "one"))
    assert_same_rows(
        read_written_csv(spark, str(tmp_path / "one"), schemas.TICK_SCHEMA),
        [ticks[0][1:]],
    )


def test_parse_listings_distinguishes_failure_from_empty_response(spark):
    asset_template = '{"baseAsset":%s,"quoteAsset":"USDT","status":"%s"}'
    assets = ",".join(
        [
            asset_template % ('"A"', "TRADING"),
            asset_template % ('"B"', "BREAK"),
            asset_template % (7, "TRADING"),
            "{}",
            "null",
        ]
    )
    cases = [
        (
            "upbit",
            200,
            '[{"market":"KRW-A"},{"market":"KRW-KRW-A"},{"market":"BTC-B"},{"market":7},{},null]',
            ["A"],
        ),
        ("upbit", 200, "[]", []),
        ("upbit", 200, '{"market":"KRW-A"}', None),
        ("upbit", 200, '[{"market":"KRW-A"}] and more', None),
        ("upbit", 503, '[{"market":"KRW-A"}]', None),
        ("binance", 200, '{"symbols":[%s]}' % assets, ["A"]),
        ("binance", 200, '{"symbols":{}}', None),
        ("binance", 200, "{}", None),
        ("bithumb", 200, '{"data":{"A":{},"A":1,"B":null,"date":"1"}}', ["A", "B"]),
        ("bithumb", 200, '{"status":"5900"}', []),
        ("bithumb", 200, '{"data":["A"]}', None),
        ("bithumb", 200, "[]", None),
        ("bithumb", None, None, None),
    ]
    snapshots = [
        (run_id, exchange, at(0), status, payload)
        for run_id, (exchange, status, payload, _) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        parse_listings(frame(spark, "listing_snapshots", snapshots)),
        "run_id",
        "symbols",
    )
    assert actual == [(run_id, case[3]) for run_id, case in enumerate(cases)]


def test_bithumb_falls_back_to_full_universe_only_after_failed_lookup(spark):
    rows = [
        (run_id, exchange, at(0), ["C", "B", "A"])
        for run_id in (1, 2, 3)
        for exchange in ("upbit", "binance")
    ]
    rows += [
        (1, "bithumb", at(0), ["B", "C"]),
        (2, "bithumb", at(0), []),
        (3, "bithumb", at(0), None),
    ]
    listings_df = frame(
        spark,
        "run_id bigint, exchange string, fetched_at timestamp, symbols array<string>",
        rows,
    )
    subscriptions_df = subscriptions(build_lookup_runs(listings_df, limit=2))
    assert collect_sorted_rows(
        subscriptions_df.filter("exchange = 'bithumb'"), "run_id", "market_code"
    ) == [
        (1, "KRW-B"),
        (3, "KRW-A"),
        (3, "KRW-B"),
    ]
    assert collect_sorted_rows(
        subscriptions_df.filter("exchange = 'binance' AND run_id = 1"), "market_code"
    ) == [
        ("ausdt@miniTicker",),
        ("busdt@miniTicker",),
    ]


def test_parse_rate_responses_returns_rate_or_failure_reason(spark):
    cases = [
        (200, '{"rates":{"KRW":1400.0000005}}', Decimal("1400.000001"), None),
        (200, '{"rates":{"EUR":"x","KRW":1.4e3}}', Decimal(1400), None),
        (503, '{"rates":{"KRW":1400}}', None, "bad_status"),
        (200, '{"rates":{"KRW":1400}', None, "bad_json"),
        (200, '{"rates":{"KRW":null}}', None, "missing_rate"),
        (200, '{"rates":{"KRW":"1400"}}', None, "bad_rate"),
    ]
    responses_df = frame(
        spark,
        "rate_responses",
        [(response_id, at(0), *case[:2]) for response_id, case in enumerate(cases)],
    )
    assert collect_sorted_rows(
        parse_rate_responses(responses_df), "response_id", "rate", "reason"
    ) == [(response_id, *case[2:]) for response_id, case in enumerate(cases)]
    assert current_rate(responses_df.filter("response_id <= 1")) == 1400
    assert current_rate(responses_df) == current_rate(responses_df.limit(0)) == 1370
