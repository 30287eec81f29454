import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from spreadscan.llm import best_fit, queries
from spreadscan.llm.best_fit import best_fit_decreasing, find_min_capacity
from spreadscan.llm.sharding import pack_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_same_rows, frame, collect_sorted_rows

size_lists = st.lists(st.integers(1, 40), max_size=200)


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_bins(plan):
    bins = defaultdict(list)
    for size, first, last, bin_id in plan:
        bins[bin_id] += [size] * (last - first + 1)
    return [bins[bin_id] for bin_id in range(len(bins))]


def assert_intact_groups_and_contiguous_slots(rows):
    assert len({(group, shard) for group, shard, _ in rows}) == len(
        {group for group, *_ in rows}
    )
    rows_per_shard = Counter(shard for _, shard, _ in rows)
    assert sorted(row[1:] for row in rows) == [
        (shard, slot)
        for shard in range(len(rows_per_shard))
        for slot in range(rows_per_shard[shard])
    ]


@given(size_lists, st.integers(1, 90))
def test_histogram_packing_matches_per_item_reference(sizes, capacity):
    assert get_bins(
        best_fit_decreasing(list(Counter(sizes).items()), capacity)
    ) == reference_bin_packing(sizes, capacity)


@given(size_lists, st.integers(1, 20))
def test_min_capacity_respects_bin_limit_and_is_near_optimal(sizes, max_bins):
    bins = reference_bin_packing(
        sizes, find_min_capacity(list(Counter(sizes).items()), max_bins)
    )
    assert len(bins) <= max_bins and all(
        sum(bin_items) <= sum(sizes) / max_bins + max(sizes) for bin_items in bins
    )


def test_bin_search_tree_stays_balanced():
    tree = None
    for free_space in range(4096):
        tree = best_fit._insert(tree, (free_space, 0))
    for free_space in range(1000, 4000):
        tree, popped_key = best_fit._pop_ceiling(tree, 1000)
        assert popped_key == (free_space, 0)
    assert tree.height <= 1.45 * math.log2(1096)


def test_distributed_packing_matches_single_node_reference(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 3), n // 2) for n in range(3000)] + [
        (n, 1, None) for n in range(3000, 4500)
    ]
    df = frame(spark, "doc_id long, size long, group long", rows)
    packed_table = pack_shards(df, col("size"), col("group"), capacity=97).toArrow()
    assert_intact_groups_and_contiguous_slots(
        collect_sorted_rows(packed_table, "group", "shard", "slot")
    )

    group_sizes_by_shard = defaultdict(Counter)
    for shard, group, size in collect_sorted_rows(
        packed_table, "shard", "group", "size"
    ):
        group_sizes_by_shard[shard][group] += size
    actual_bins = [
        sorted(group_sizes.values(), reverse=True)
        for group_sizes in group_sizes_by_shard.values()
    ]
    assert actual_bins == reference_bin_packing(
        [size for bin_items in actual_bins for size in bin_items], 97
    )
    assert_same_rows(
        pack_shards(df.repartition(5), col("size"), col("group"), capacity=97),
        packed_table,
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    packed_df = pack_shards(
        documents(spark, EDGE_CASE_ROWS, "shard size order row"),
        length("text"),
        col("text"),
        shards=3,
    )
    assert_same_rows(
        packed_df.select("doc_id", "text", "order"),
        [(*row, "own") for row in EDGE_CASE_ROWS],
    )
    assert_intact_groups_and_contiguous_slots(
        collect_sorted_rows(packed_df, "text", "shard", "slot")
    )
    assert collect_sorted_rows(packed_df.filter("shard = 0"), "doc_id") == [(4,)]
    assert (
        pack_shards(
            documents(spark, []), length("text"), col("text"), shards=3
        ).collect()
        == []
    )


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_of_shards_or_capacity(spark, limits):
    with pytest.raises(ValueError):
        pack_shards(documents(spark, []), lit(1), lit(1), **limits)


def test_query_balances_shard_bytes_and_colocates_duplicates(spark, data_root):
    texts_by_id = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_sample_rows(data_root)
    }
    result = queries.balanced_shards(spark, str(data_root / "sf0.01")).toArrow()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts_by_id.items()
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    assignments = [
        (texts_by_id[doc_id], shard, slot)
        for doc_id, shard, slot in collect_sorted_rows(
            result, "doc_id", "shard", "slot"
        )
    ]
    assert_intact_groups_and_contiguous_slots(assignments)
    shard_sizes = (
        result.group_by("shard").aggregate([("size", "sum")])["size_sum"].to_pylist()
    )
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.01 * min(shard_sizes)
