import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spreadscan.llm import queries
from spreadscan.llm.simhash import (
    near_duplicate_edges,
    drop_near_duplicates,
    lsh_band_masks,
    label_components,
    near_duplicate_groups,
    candidate_tile_pairs,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, frame, collect_sorted_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_groups(fingerprints, max_distance=4):
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return groups


def expected_groups(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in doc_fingerprints)
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in doc_fingerprints
                    if other_value in groups[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize(
    "tile_size, lane_size, links_per_group", [(1024, 4096, 10**6), (8, 16, 100)]
)
def test_tiled_search_matches_all_pairs_connected_components(
    spark, tile_size, lane_size, links_per_group
):
    rng = random.Random(0)
    fingerprints = [
        0,
        0b1111,
        0b11111 << 20,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(300)),
    ]
    fingerprints += [
        flip_random_bits(rng, value, rng.randint(3, 6)) for value in fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[9], rng.randint(1, 3)) for _ in range(300)
    ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))

    fingerprints_df = frame(
        spark, "fingerprint long", [(signed(value),) for value in set(fingerprints)]
    )
    components_df = label_components(
        near_duplicate_edges(fingerprints_df, 4, tile_size, lane_size), links_per_group
    )
    duplicate_groups = {
        value: group
        for value, group in reference_groups(fingerprints).items()
        if len(group) > 1
    }
    assert_same_rows(
        components_df,
        [
            (signed(value), min(map(signed, group)))
            for value, group in duplicate_groups.items()
        ],
    )


def test_dense_cluster_produces_few_edges(spark):
    centre = 0x0F0F_3333_5555_00FF
    fingerprints = [
        centre ^ sum(1 << bit for bit in bits) for bits in combinations(range(64), 2)
    ]
    edges_df = near_duplicate_edges(
        frame(spark, "fingerprint long", [(signed(value),) for value in fingerprints])
    )
    assert edges_df.count() < 10 * len(fingerprints)
    assert label_components(edges_df).groupBy("component").count().first()[
        "count"
    ] == len(fingerprints)


@pytest.mark.parametrize("count", [0, 10**4, 10**6, 10**9, 10**11])
def test_near_duplicates_share_an_lsh_bucket_and_bucket_size_is_bounded(count):
    rng = random.Random(count)
    masks = lsh_band_masks(count, 4)
    differences = [flip_random_bits(rng, 0, 4) for _ in range(3000)]
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert len(masks) <= 35 and all(
        count >> mask.bit_count() <= 4 * 4096 for mask in masks
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    tile_keys = [(0, 30, 0), (0, 30, 1), (0, 34, 0), (0, 35, 0), (1, 30, 0)]
    tiles_df = frame(spark, "lane long, ones int, split long", tile_keys)
    pairs_df = candidate_tile_pairs(tiles_df.selectExpr("struct(*) AS tile"), 4).filter(
        "first != second"
    )
    assert collect_sorted_rows(
        pairs_df.selectExpr("first.ones AS a", "second.ones AS b")
    ) == [(30, 30), (30, 34), (30, 34), (34, 35)]


def test_handles_edge_case_rows_near_duplicates_and_hot_key(spark):
    long_text = generate_text(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (30, long_text),
        (29, long_text.upper() + " more"),
        (31, "É a"),
        (32, "é\tA"),
        (33, "é a "),
    ]
    rows += [(1000 + n, "the same few words again") for n in range(200)]
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows, "fingerprint identity")), expected
    )

    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "fingerprint identity")
    )
    expected_retained = {
        row for row in rows if row[0] in (1, 4, 5, 7, -3, 29, 31, 32, 1000)
    } | {(None, generate_text(9, 50))}
    assert_same_rows(
        deduplicated_df, [(*row, "own", "own") for row in expected_retained]
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    expected = expected_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(data_root)]
    )
    result_df = queries.simhash_components(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        result_df,
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )
