"""Test the generic operators against brute-force references on small inputs with many ties."""

import itertools
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from spreadscan.operators.asof import asof_join
from spreadscan.operators.components import connected_components
from spreadscan.operators.cooldown import apply_cooldown
from spreadscan.operators.interval import interval_join
from spreadscan.operators.keyed import repartition_and_sort_by_key
from spreadscan.operators.median import exact_median
from spreadscan.operators.nearest import is_skewed, nearest_self_join, nearest_join
from spreadscan.operators.ordered import (
    RANGE_COL,
    equal_width_ranges,
    highest,
    latest,
    total,
    with_running_aggregates,
    with_range_id,
)
from spreadscan.operators.sizing import with_join_hint
from spreadscan.session import temporary_settings
from tests.support import assert_same_rows, at, frame, collect_sorted_rows

EVENTS_SCHEMA = "seq bigint, key string, timestamp timestamp"

# Use half-second offsets around a time block boundary so that ties and rows replicated across blocks are common.
event_lists = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), st.none() | st.integers(-16, 16)),
    max_size=40,
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def to_event_rows(events):
    return [
        (seq, key, at(None if half_seconds is None else half_seconds / 2))
        for seq, (key, half_seconds) in enumerate(events)
    ]


def find_matches_within_tolerance(row, right_rows, tolerance):
    _, key, time = row
    non_null_rows = [
        right for right in right_rows if None not in right and None not in row
    ]
    return [
        right
        for right in non_null_rows
        if right[1] == key and abs((right[2] - time).total_seconds()) <= tolerance
    ]


def as_one_table(left, right, on, tolerance, keep_unmatched=False):
    union_df = left.withColumn("source", lit("l")).union(
        right.withColumn("source", lit("r"))
    )
    return nearest_self_join(
        union_df, "source", [("l", "r")], on, tolerance, keep_unmatched
    )


@pytest.mark.parametrize("join", [nearest_join, as_one_table])
@few_examples
@given(left=event_lists, right=event_lists, tolerance=st.integers(0, 3))
def test_nearest_join_matches_brute_force(spark, join, left, right, tolerance):
    left_rows = to_event_rows(left)
    right_rows = to_event_rows(right)

    def find_nearest_seq(row):
        ranked = sorted(
            find_matches_within_tolerance(row, right_rows, tolerance),
            key=lambda match: (
                abs(match[2] - row[2]),
                match[2],
                match[0] if match[2] > row[2] else -match[0],
            ),
        )
        return ranked[0][0] if ranked else None

    joined_df = join(
        frame(spark, EVENTS_SCHEMA, left_rows),
        frame(spark, EVENTS_SCHEMA, right_rows),
        ["key"],
        tolerance,
        keep_unmatched=True,
    )
    assert_same_rows(
        joined_df.select("seq_left", "seq_right"),
        [(row[0], find_nearest_seq(row)) for row in left_rows if None not in row],
    )


@pytest.mark.parametrize("join", [nearest_join, as_one_table])
def test_nearest_join_matches_pandas_merge_asof(spark, join):
    rng = random.Random(1)
    left_rows, right_rows = (
        [(seq, rng.choice("ab"), at(rng.randint(-400, 400))) for seq in range(900)]
        for _ in range(2)
    )
    pandas_dfs = [
        pd.DataFrame(rows, columns=["seq", "key", "timestamp"]).sort_values(
            ["timestamp", "seq"]
        )
        for rows in (left_rows, right_rows)
    ]
    expected = pd.merge_asof(
        *pandas_dfs,
        on="timestamp",
        by="key",
        direction="nearest",
        tolerance=pd.Timedelta(seconds=3),
    ).dropna()
    joined_df = join(
        frame(spark, EVENTS_SCHEMA, left_rows),
        frame(spark, EVENTS_SCHEMA, right_rows),
        ["key"],
        3,
    )
    assert_same_rows(
        joined_df.select("seq_left", "seq_right"),
        zip(expected.seq_x, expected.seq_y.astype(int)),
    )


def test_nearest_self_join_supports_cyclic_source_pairs(spark):
    rng = random.Random(7)
    events = [
        (seq, "k", at(rng.randint(-20, 20)), rng.choice("abcd")) for seq in range(200)
    ]
    events_df = frame(spark, f"{EVENTS_SCHEMA}, source string", events)
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("b", "a")]
    source_dfs = {name: events_df.where(col("source") == name) for name in "abc"}
    joined_df = nearest_self_join(events_df, "source", pairs, ["key"], 1)
    expected_per_pair = [
        collect_sorted_rows(
            nearest_join(source_dfs[left], source_dfs[right], ["key"], 1),
            *joined_df.columns,
        )
        for left, right in pairs
    ]
    assert_same_rows(joined_df, itertools.chain(*expected_per_pair))


@few_examples
@given(left=event_lists, right=event_lists, tolerance=st.integers(0, 3))
def test_interval_join_matches_brute_force(spark, left, right, tolerance):
    left_rows = to_event_rows(left)
    right_rows = to_event_rows(right)
    joined_df = interval_join(
        frame(spark, EVENTS_SCHEMA, left_rows),
        frame(spark, EVENTS_SCHEMA, right_rows),
        ["key"],
        tolerance,
    )
    expected = [
        (row[0], match[0])
        for row in left_rows
        for match in find_matches_within_tolerance(row, right_rows, tolerance)
    ]
    assert_same_rows(joined_df.select("seq_left", "seq_right"), expected)


def test_hot_key_is_skewed_only_when_concentrated_in_time(spark):
    def build_hot_key_df(seconds):
        return spark.range(300_000).select(
            lit("hot").alias("key"), timestamp_seconds(seconds).alias("timestamp")
        )

    assert not is_skewed(build_hot_key_df(col("id")), ["key"], 3)
    assert is_skewed(
        build_hot_key_df(when(col("id") % 3 == 0, 7).otherwise(col("id"))), ["key"], 3
    )


def test_range_ids_preserve_order_and_split_skewed_position(spark):
    position = when(col("id") % 3 == 0, 777).otherwise(col("id") * col("id"))
    ranged_df = with_range_id(
        spark.range(30_000).withColumn("position", position), col("position"), col("id")
    )
    range_ids = [
        row[2] for row in collect_sorted_rows(ranged_df, "position", "id", RANGE_COL)
    ]
    assert range_ids == sorted(range_ids)
    assert max(len(list(group)) for _, group in itertools.groupby(range_ids)) < 2_500


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(spark, keys):
    rng = random.Random(2)
    positions = sorted(
        {rng.choice((-1, 1)) * (2**62 - rng.randrange(5_000)) for _ in range(600)}
    )
    rows = [
        (
            position,
            rng.choice("aaaaaaab" * 9 + "c"),
            rng.choice([None, rng.randint(-9, 99)]),
        )
        for position in positions
    ]
    expected = []
    for index, row in enumerate(rows):
        values = [
            value
            for _, key, value in rows[:index]
            if value is not None and (not keys or key == row[1])
        ]
        expected.append(
            (
                *row,
                values[-1] if values else None,
                max(values, default=None),
                sum(values),
            )
        )
    aggregates = {
        agg_func.__name__: agg_func(col("value"))
        for agg_func in (latest, highest, total)
    }
    df = frame(spark, "position bigint, key string, value int", rows)
    assert_same_rows(
        with_running_aggregates(df, keys, col("position"), aggregates), expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_asof_join_finds_effective_version_with_and_without_broadcast(
    spark, max_broadcast_rows
):
    rng = random.Random(3)
    versions = [(number, at(rng.randrange(-20, 20) * 1_800)) for number in range(30)]
    facts = [
        (at(second),)
        for second in (
            None,
            -(10**6),
            10**7,
            *range(-40_000, 40_000, 450),
            *range(-1, 40_000, 1_800),
        )
    ]

    def find_effective_version(time):
        candidates = [
            (valid_from, number)
            for number, valid_from in versions
            if time is not None and valid_from <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        frame(
            spark, "at timestamp", facts + [(valid_from,) for _, valid_from in versions]
        ),
        "at",
        frame(spark, "number int, since timestamp", versions),
        "since",
        "number",
        max_broadcast_rows,
    )
    assert_same_rows(
        joined_df,
        [
            (time, find_effective_version(time))
            for time in [fact[0] for fact in facts] + [v[1] for v in versions]
        ],
    )


def test_exact_median_handles_odd_and_even_counts_and_duplicates(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 1_000, 1_001)
    }
    groups |= {-1: [0.5] * 900 + [9.0], -2: [-5.0] * 300 + [5.0] * 300}
    df = frame(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["key"], "value"), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 340)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 300) for node in (999, *range(300, 340))),
        (500, 500),
    ]
    assert_same_rows(
        connected_components(frame(spark, "a int, b int", edges), "a", "b"), expected
    )


def test_repartition_by_key_splits_only_skewed_keys(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, null, id % 200) AS key"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_pdf = (
            repartition_and_sort_by_key(df, ["key"], "id", max_rows=500)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (result_pdf.groupby("key").task.nunique() == 1).all() and result_pdf[
        result_pdf.key.isna()
    ].task.nunique() > 4
    assert (
        len(result_pdf) == 30_000
        and result_pdf.groupby(
            ["task", "key"], dropna=False
        ).id.is_monotonic_increasing.all()
    )


@pytest.mark.parametrize("size", [50, 50_000])
def test_equal_width_ranges_give_correct_running_totals_without_sampling(spark, size):
    df = spark.range(size).selectExpr(
        "id * 7 + 4611686018427387904 AS seq", "id % 2 AS key", "id div 2 AS expected"
    )
    totals_df = with_running_aggregates(
        df, ["key"], col("seq"), {"found": total(lit(1))}, equal_width_ranges(df, "seq")
    )
    assert totals_df.where("found = expected").count() == size


@pytest.mark.parametrize(
    "limit, strategy", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_row_count_determines_join_strategy(spark, capsys, limit, strategy):
    spark.range(100).join(with_join_hint(spark.range(10), limit), "id").explain()
    assert strategy in capsys.readouterr().out


def test_cooldown_is_measured_from_last_retained_row_across_batches(spark):
    seconds_by_key = {"a": [0, 9, 10, 5, 19, 21, 30, 31], "b": [3, 12, 13]}
    df = frame(
        spark,
        EVENTS_SCHEMA,
        [
            (seq, key, at(second))
            for key in seconds_by_key
            for seq, second in enumerate(seconds_by_key[key])
        ],
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        actual = collect_sorted_rows(
            apply_cooldown(df, ["key"], "seq", "timestamp", 10), "key", "timestamp"
        )
    assert actual == [
        ("a", at(0)),
        ("a", at(10)),
        ("a", at(21)),
        ("a", at(31)),
        ("b", at(3)),
        ("b", at(13)),
    ]
