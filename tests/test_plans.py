"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from spreadscan.analytics.feeds import price_changes
from spreadscan.analytics.reports import compute_pair_metrics
from spreadscan.analytics.spreads import detect_spreads, nearest_matches
from spreadscan.plans import named_queries
from spreadscan.session import temporary_settings
from spreadscan.sources.captures import (
    HEADER,
    extract_capture_ticks,
    parse_capture_lines,
    read_capture_files,
)
from spreadscan.workspace import materialize
from tests.support import frame, collect_sorted_rows, tick


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, str(awkward_data)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def file_scans(capsys):
    def count_file_scans(df) -> int:
        df.collect()
        df.explain()
        return (
            capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        )

    return count_file_scans


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_detect_spreads_uses_one_scan_and_one_shuffle_by_symbol_and_time_block(plan_of):
    plan = plan_of("detect_spreads")
    assert operators(plan).count("Exchange") == operators(plan).count("Scan") == 1
    assert re.search(r"hashpartitioning\(_block#\d+L, symbol#", plan)
    assert not re.search("Join|Python|Arrow", " ".join(operators(plan)))
    assert all(
        "In(exchange" in filters for filters in re.findall("PushedFilters: .*", plan)
    )


def test_bidirectional_pairs_are_matched_in_one_scan(spark, file_scans):
    tied_ticks = [
        tick(seq, exchange, 1.0, 0)
        for seq, exchange in enumerate(["upbit", "bithumb"] * 2, start=1)
    ]
    surrounding_ticks = [
        tick(5, "upbit", 1.0, -2),
        tick(6, "bithumb", 1.0, 3),
        tick(7, "upbit", 1.0, 60),
    ]
    ticks_with_nulls = [
        tick(8, "upbit", 1.0, None),
        tick(9, "bithumb", 1.0, 0, None),
        tick(10, "bithumb", None, 60),
    ]
    ticks_df = materialize(
        frame(
            spark,
            "ticks",
            [*tied_ticks, tied_ticks[-1], *surrounding_ticks, *ticks_with_nulls],
        ),
        "ticks",
    )
    bidirectional_pairs = [("upbit", "bithumb"), ("bithumb", "upbit")]
    matches_df = nearest_matches(ticks_df, bidirectional_pairs)
    expected = [(1, 4), (2, 3), (3, 4), (4, 3), (4, 3), (5, 2), (6, 3), (10, 7)]
    assert collect_sorted_rows(matches_df, "seq_left", "seq_right") == expected
    assert nearest_matches(ticks_df.limit(0), bidirectional_pairs).isEmpty()
    assert file_scans(matches_df) == 1


def test_capture_line_numbers_are_assigned_in_one_scan(spark, tmp_path, file_scans):
    # Synthetic capture files that include blank, malformed and duplicate lines.
    line = "upbit,A,1.0,KRW,2026-02-02T00:00:00Z"
    files = {
        "1/a": [HEADER, line, "", "broken", line],
        "1/b": [],
        "1/c": [HEADER, "upbit,,,,"],
        "2/a": [HEADER, line],
    }
    for name, lines in files.items():
        path = tmp_path / f"file_id={name}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))
    ticks_df = extract_capture_ticks(
        parse_capture_lines(read_capture_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(ticks_df, "file_id", "seq", "symbol") == [
        (1, 2, "A"),
        (1, 5, "A"),
        (1, 7, None),
        (2, 2, "A"),
    ]
    assert file_scans(ticks_df) == 1


def test_pair_metrics_scan_spreads_once(spark, file_scans):
    pair_schema = "exchange_left string, exchange_right string"
    matches = [
        ("a", "b", -3.0),
        ("a", "b", -3.0),
        ("a", "b", 0.0),
        ("a", "b", None),
        ("a", "c", None),
    ]
    spreads_df = materialize(
        frame(spark, f"{pair_schema}, spread_pct double", matches), "spreads"
    )
    pairs_df = frame(spark, pair_schema, [("a", "b"), ("a", "c"), ("b", "c")])
    exchanges_df = frame(
        spark, "exchange string, tick_count bigint", [("a", 5), ("b", 2), ("c", 1)]
    )
    metrics_df = compute_pair_metrics(
        spreads_df, pairs_df, exchanges_df, threshold_pct=1.0
    )
    assert set(
        collect_sorted_rows(
            metrics_df,
            "exchange_left",
            "exchange_right",
            "matches",
            "opportunities",
            "avg_pct",
        )
    ) == {
        ("a", "b", 4, 2, -2.0),
        ("a", "c", 1, 0, None),
        ("b", "c", 0, 0, None),
    }
    assert file_scans(metrics_df) == 1


@pytest.mark.parametrize(
    "name", ["interval_join", "best_route", "round_trip_cycles", "opportunity_decay"]
)
def test_no_nested_loop_or_cartesian_joins(plan_of, name):
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(
        operators(plan_of(name))
    )


@pytest.mark.parametrize("transform", [detect_spreads, price_changes])
def test_single_hot_symbol_is_distributed_across_all_partitions(spark, transform):
    ticks_df = spark.range(100_000).selectExpr(
        "id AS seq",
        "if(id % 2 = 0, 'upbit', 'bithumb') AS exchange",
        "'HOT' AS symbol",
        "double(id + 1) AS price",
        "'KRW' AS currency",
        "timestamp_seconds(id) AS timestamp",
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = (
            transform(ticks_df)
            .withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
        )
        sizes = [size for _, size in partition_counts_df.collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize(
    "name, unread", [("offset_audit", "record_value"), ("hot_keys", "record_value")]
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)
