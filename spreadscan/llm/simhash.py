"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tile-by-tile comparison.

Distinct fingerprints are grouped into tiles by popcount. Each pair of tiles is compared exhaustively by
Hamming distance (XOR and popcount), unless their popcounts differ by more than the maximum distance.

To avoid quadratic cost, large corpora are first partitioned into LSH buckets (the ``lane`` column) using
several bit masks, such that any two close fingerprints share a bucket (Manku, Jain and Das Sarma, 2007).
Tiles are compared only within a bucket. Neither optimization introduces false negatives.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spreadscan.llm.batches import (
    map_batches,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from spreadscan.llm.skew import skew_aware_join
from spreadscan.llm.tables import identity
from spreadscan.operators.components import connected_components
from spreadscan.operators.sizing import with_join_hint
from spreadscan.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

TILE_SIZE = 1024
# In an LSH bucket of this size, comparing a fingerprint costs about as much as shuffling it.
LANE_SIZE = 4096
MAX_EDGES_PER_GROUP = 250_000
_MAX_BUFFERED_EDGES = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of a text's XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words get fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return with_computed_columns(
        docs, sanitize_text(), compute_fingerprints, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and empty texts match each
    other, and long texts are not truncated. Duplicate rows are preserved. Rows with null ids match normally
    but never supply a component id. Other columns are ignored, and empty input gives empty output.
    """
    assignments = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return assignments.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per group, by smallest id and then text hash. Repeated rows are also deduplicated."""
    key = unique_column_name(docs, "identity")
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(
            col("identity").alias(key),
            (col("identity") == col("keeper")).alias("stays"),
        )
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"), "touched")
    keyed_docs = docs.withColumn(key, identity())
    unaffected_docs = keyed_docs.join(
        with_join_hint(duplicate_keys.select(key)), key, "left_anti"
    )
    repeated_docs = keyed_docs.join(
        with_join_hint(duplicate_keys.filter("stays").select(key)), key, "left_semi"
    )
    return unaffected_docs.union(repeated_docs.dropDuplicates([key])).drop(key)


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
    bucket_size: int = LANE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all close pairs of distinct ``fingerprints``.

    Each task emits only a spanning forest of its close pairs, so dense clusters are never fully materialized.
    """
    tiles = materialize(
        _build_tiles(fingerprints, max_distance, tile_size, bucket_size), "tiles"
    )

    def find_close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                left, right = (
                    tile.values.to_numpy().view(np.uint64) for tile in (left, right)
                )
                matches = np.flatnonzero(
                    np.bitwise_count(left[:, None] ^ right) <= max_distance
                )
                if len(matches):
                    yield np.stack(
                        [left[matches // len(right)], right[matches % len(right)]]
                    ).view(np.int64)

    tile_pairs = (
        candidate_tile_pairs(tiles, max_distance)
        .join(tiles.toDF("first", "left"), "first")
        .join(tiles.toDF("second", "right").hint("merge"), "second")
    )
    return map_batches(
        tile_pairs.select("left", "right"),
        lambda batches: _compact_edges(find_close_pairs(batches)),
        "a long, b long",
    )


def candidate_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair of tile keys in the same LSH bucket once, pruning pairs whose popcounts rule out a match."""
    popcount = col("tile.ones")
    first = tiles.select(
        col("tile").alias("first"),
        "tile.lane",
        explode(sequence(popcount, popcount + max_distance)).alias("ones"),
    )
    second = tiles.select(col("tile").alias("second"), "tile.lane", "tile.ones")
    return (
        first.join(second, ["lane", "ones"])
        .filter("first <= second")
        .select("first", "second")
    )


def lsh_band_masks(
    num_fingerprints: int, max_distance: int, bucket_size: int = LANE_SIZE
) -> list[int]:
    """Return bit masks such that any two close fingerprints are equal under at least one mask.

    Masks are sized so that about ``bucket_size`` of ``num_fingerprints`` collide by chance. By the pigeonhole
    principle, if the bits are split into ``max_distance + k`` blocks, at least ``k`` blocks match exactly.
    """
    mask_bits = math.ceil(math.log2(max(num_fingerprints / bucket_size, 1)))
    for num_matching in range(1, 65 - max_distance):
        num_blocks = max_distance + num_matching
        if math.comb(num_blocks, num_matching) >= 2**mask_bits:
            break
        if num_matching * 64 // num_blocks >= mask_bits:
            block_sets = itertools.combinations(range(num_blocks), num_matching)
            return [
                sum(
                    [1 << bit for bit in range(64) if bit % num_blocks in blocks][
                        :mask_bits
                    ]
                )
                for blocks in block_sets
            ]
    return [0]


def spanning_forest(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce the edges to one from each non-root node ``a`` to the smallest node ``b`` in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return {"a": nodes[is_child], "b": nodes[root[is_child]]}


def label_components(
    edges: DataFrame, edges_per_group: int = MAX_EDGES_PER_GROUP
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in ``edges``.

    Bounded groups of edges are first reduced to spanning forests, which saves iterations.
    """
    edges = materialize(edges.distinct(), "links")
    group = pmod(xxhash64("a"), lit(edges.count() // edges_per_group + 1)).alias(
        "group"
    )

    def reduce_to_forest(table: pa.Table) -> pa.Table:
        return pa.table(spanning_forest(table["a"].to_numpy(), table["b"].to_numpy()))

    return connected_components(
        edges.groupBy(group).applyInArrow(reduce_to_forest, edges.schema), "a", "b"
    )


def _compact_edges(
    edge_batches: Iterator[np.ndarray],
) -> Iterator[dict[str, np.ndarray]]:
    """Reduce buffered edges to a spanning forest when the buffer fills, flushing early only if it stays large."""
    buffer, num_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        if (num_buffered := num_buffered + edges.shape[1]) > _MAX_BUFFERED_EDGES:
            forest = spanning_forest(*np.hstack(buffer))
            buffer = [np.stack(list(forest.values()))]
            num_buffered = len(forest["a"])
            if 2 * num_buffered > _MAX_BUFFERED_EDGES:
                yield forest
                buffer, num_buffered = [], 0
    if buffer:
        yield spanning_forest(*np.hstack(buffer))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``keeper`` (the identity of its group's canonical row)."""
    fingerprinted = with_fingerprint(
        docs.select(identity().alias("identity"), "text"), shingle_words
    )
    doc_fingerprints = materialize(fingerprinted.drop("text"), "rows")
    sort_key = struct(col("identity.doc_id").isNull().alias("unnamed"), "identity")
    fingerprint_stats = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            count("*").alias("members"), F.min(sort_key).alias("senior")
        ),
        "distinct",
    )
    components = label_components(
        near_duplicate_edges(fingerprint_stats.select("fingerprint"), max_distance)
    )
    matched = materialize(
        fingerprint_stats.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    component_stats = matched.groupBy("component").agg(
        count("*").alias("members"), F.min("senior").alias("leader")
    )
    representatives = skew_aware_join(
        matched.select("component", "fingerprint"), component_stats, "component"
    ).select("fingerprint", "leader")
    canonical_key = coalesce("leader", "senior").identity.alias("keeper")
    canonical_lookup = fingerprint_stats.join(
        representatives, "fingerprint", "left"
    ).select("fingerprint", "members", canonical_key)
    return skew_aware_join(
        doc_fingerprints, materialize(canonical_lookup, "keepers"), "fingerprint"
    )


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int, bucket_size: int
) -> DataFrame:
    """Group fingerprints into tiles by LSH bucket and popcount, salting oversized groups by hash."""
    masks = (
        np.array(
            lsh_band_masks(fingerprints.count(), max_distance, bucket_size), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    fingerprint = col("fingerprint")
    bucket_keys = array(
        *[xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    )
    bucketed = fingerprints.select(
        explode(bucket_keys).alias("lane"),
        bit_count(fingerprint).alias("ones"),
        fingerprint,
    )
    split_counts = bucketed.groupBy("lane", "ones").agg(
        ceil(count("*") / tile_size).alias("splits")
    )
    oversized_groups = with_join_hint(
        materialize(split_counts.filter("splits > 1"), "crowded")
    )
    salt = pmod(xxhash64(fingerprint), coalesce("splits", lit(1))).alias("split")
    return (
        bucketed.join(oversized_groups, ["lane", "ones"], "left")
        .groupBy(struct("lane", "ones", salt).alias("tile"))
        .agg(collect_list(fingerprint).alias("fingerprints"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
