"""BPE tokenization that caches token ids for passages shared across documents.

Content-defined chunking picks boundaries from a rolling hash of the last few bytes, so a repeated
passage yields the same chunks at any offset. Spark counts chunks across the corpus, and the shared
ones are encoded once. A boundary may split a word, so the text around each boundary is retokenized
until the ids converge. The result is identical to encoding each text without chunking.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit
from xxhash import xxh3_64_intdigest

from spreadscan.llm.batches import scan_texts, sanitize_text, with_computed_columns
from spreadscan.llm.byte_bpe import (
    TOKEN_ID_DTYPE,
    ByteBpe,
    broadcast_byte_bpe,
    load_byte_bpe,
)
from spreadscan.llm.ragged import Ragged, gather_slices, prefix_sums
from spreadscan.llm.words import mixed

CHUNK_BYTES = 512
SHARED_BYTES = 8 << 20

_GEAR_TABLE = (mixed(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = SHARED_BYTES,
) -> DataFrame:
    """Add ``token_ids`` (packed little-endian 32-bit integers), ``n_tokens`` and ``n_shared_chunks``.

    ``round_trip`` also adds ``decoded``, the text decoded from those ids. Null and empty texts have no tokens
    and decode to an empty string; long texts are never truncated. Duplicate rows are preserved, existing
    columns with the same names are overwritten, and empty input gives empty output.

    Document text is not shuffled. The most frequent chunks, up to ``shared_bytes``, are broadcast with their
    ids. Tasks encode each remaining distinct chunk once per slice. The limit affects performance, not the ids.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_byte_bpe(spark, tokenizer_path)

    def encode_shared_chunks(chunks: pa.Array) -> dict:
        return {
            "ids": load_byte_bpe(tokenizer_broadcast.value)
            .encode(Ragged.from_arrow(chunks))
            .to_arrow()
        }

    cache_df = with_computed_columns(
        find_shared_chunks(docs, chunk_bytes, shared_bytes),
        col("chunk"),
        encode_shared_chunks,
        "ids binary",
    )
    cache_broadcast = spark.sparkContext.broadcast(
        [
            column.combine_chunks().cast(pa.large_binary())
            for column in cache_df.toArrow().columns
        ]
    )

    def encode_batch(batch: pa.Array) -> dict:
        tokenizer = load_byte_bpe(tokenizer_broadcast.value)
        texts = Ragged.from_arrow(batch)
        chunks = split_content_defined_chunks(texts, chunk_bytes)
        chunk_token_ids, is_shared = _encode_chunks(
            tokenizer, chunks, *cache_broadcast.value
        )
        ids = retokenize_boundaries(
            tokenizer,
            texts,
            chunk_token_ids,
            np.setdiff1d(chunks.offsets, texts.offsets),
        )
        return {
            "token_ids": ids.to_arrow(),
            "n_tokens": ids.lengths,
            "n_shared_chunks": np.diff(
                prefix_sums(is_shared)[np.searchsorted(chunks.offsets, texts.offsets)]
            ),
            "decoded": tokenizer.decode(ids) if round_trip else None,
        }

    schema = "token_ids binary, n_tokens long, n_shared_chunks long" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs, sanitize_text(), encode_batch, schema, scale=2)


def decode_documents(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and a truncated character becomes U+FFFD.
    """
    tokenizer_broadcast = broadcast_byte_bpe(rows.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.Array) -> dict:
        return {
            "decoded": load_byte_bpe(tokenizer_broadcast.value).decode(
                Ragged.from_arrow(ids, TOKEN_ID_DTYPE)
            )
        }

    return with_computed_columns(
        rows, coalesce("token_ids", lit(b"")), decode_batch, "decoded string"
    )


def find_shared_chunks(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, shared_bytes: int = SHARED_BYTES
) -> DataFrame:
    """Return the most frequent ``chunk`` values that occur more than once, up to ``shared_bytes`` in total.

    The first scan counts chunk digests, and the second fetches the bytes for the most frequent ones.
    """

    def hash_chunks(slices: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in slices:
            chunks = split_content_defined_chunks(Ragged.from_arrow(texts), chunk_bytes)
            digests = np.fromiter(
                map(xxh3_64_intdigest, chunks.to_arrow().to_pylist()), np.uint64
            )
            yield {
                "chunk": chunks.to_arrow(),
                "digest": digests.view(np.int64),
                "size": chunks.lengths,
            }

    counts_df = (
        scan_texts(docs, hash_chunks, "digest long, size long")
        .groupBy("digest", "size")
        .count()
    )
    repeated_df = counts_df.filter((col("count") > 1) & (col("size") <= shared_bytes))
    top_chunks = (
        repeated_df.orderBy(desc("count"), "digest")
        .limit(2 * shared_bytes // chunk_bytes)
        .toArrow()
    )
    within_budget = np.cumsum(top_chunks["size"].to_numpy()) <= shared_bytes
    digests_broadcast = docs.sparkSession.sparkContext.broadcast(
        top_chunks["digest"].to_numpy()[within_budget]
    )

    def fetch_chunks(slices: Iterator[pa.Array]) -> Iterator[dict]:
        pending_digests = digests_broadcast.value
        for batch in hash_chunks(slices):
            _, chunk_indices, fetched_indices = np.intersect1d(
                batch["digest"], pending_digests, return_indices=True
            )
            pending_digests = np.delete(pending_digests, fetched_indices)
            yield {"chunk": batch["chunk"].take(chunk_indices)}

    return scan_texts(docs, fetch_chunks, "chunk binary").distinct()


def split_content_defined_chunks(texts: Ragged, average_bytes: int) -> Ragged:
    """Split texts at character boundaries using a gear hash of the last 16 bytes (Xia et al., "FastCDC", 2016)."""
    rolling_hash = _GEAR_TABLE[texts.values]
    for width in (1, 2, 4, 8):
        rolling_hash[width:] += rolling_hash[:-width] << width
    cut_points = np.flatnonzero(rolling_hash[:-1] < (1 << 16) // average_bytes) + 1
    has_min_gap = np.diff(cut_points, prepend=0) > average_bytes // 16
    is_char_boundary = texts.values[cut_points] & 0xC0 != 0x80
    return Ragged(
        texts.values,
        np.union1d(cut_points[has_min_gap & is_char_boundary], texts.offsets),
    )


def retokenize_boundaries(
    tokenizer: ByteBpe, texts: Ragged, ids: np.ndarray, boundaries: np.ndarray
) -> Ragged:
    """Convert per-chunk token ids to whole-text ids, given the byte offsets of the chunk ``boundaries``.

    The words around each boundary are re-encoded and spliced in. If that changes any id, the window is
    widened and retried until the new encoding matches the current one exactly.
    """
    word_edges = tokenizer.word_edges(texts)
    margin = 0
    token_offsets = prefix_sums(tokenizer.token_lengths[ids])
    while len(boundaries):
        starts, stops, window_indices = _get_boundary_windows(
            texts.offsets, word_edges, boundaries, margin
        )
        token_starts = np.searchsorted(token_offsets, starts)
        token_stops = np.searchsorted(token_offsets, stops)
        new_ids = tokenizer.encode(gather_slices(texts.values, starts, stops))
        changed = pc.not_equal(
            new_ids.to_arrow(), gather_slices(ids, token_starts, token_stops).to_arrow()
        ).to_numpy(zero_copy_only=False)
        if changed.any():
            ids = _splice_ids(ids, token_starts, token_stops, new_ids)
            token_offsets = prefix_sums(tokenizer.token_lengths[ids])
        boundaries = boundaries[changed[window_indices]]
        margin = 2 * margin + 1
    return Ragged(ids, np.searchsorted(token_offsets, texts.offsets))


def _encode_chunks(
    tokenizer: ByteBpe, chunks: Ragged, shared_chunks: pa.Array, shared_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all chunks and a mask of the chunks found in the shared cache."""
    dict_encoded = chunks.to_arrow().dictionary_encode()
    cache_indices = pc.index_in(dict_encoded.dictionary, shared_chunks)
    uncached_ids = tokenizer.encode(
        Ragged.from_arrow(dict_encoded.dictionary.filter(cache_indices.is_null()))
    ).to_arrow()
    ids = pc.replace_with_mask(
        shared_ids.take(cache_indices), cache_indices.is_null(), uncached_ids
    ).take(dict_encoded.indices)
    is_shared = cache_indices.is_valid().take(dict_encoded.indices)
    return Ragged.from_arrow(ids, TOKEN_ID_DTYPE).values, is_shared.to_numpy(
        zero_copy_only=False
    )


def _get_boundary_windows(
    text_offsets: np.ndarray,
    word_edges: np.ndarray,
    boundaries: np.ndarray,
    margin: int,
) -> tuple[np.ndarray, ...]:
    """Return the start and stop byte offsets of the windows to retokenize, and each boundary's window index.

    A window covers the word at a boundary plus ``margin`` words on each side, clipped to its text.
    Overlapping windows are merged.
    """
    text_indices = np.searchsorted(text_offsets, boundaries) - 1
    # Whether whitespace is a word edge depends on the next byte, so that byte must also precede the boundary.
    left_edges = word_edges.take(
        np.searchsorted(word_edges, boundaries - 1) - 1 - margin, mode="clip"
    )
    right_edges = word_edges.take(
        np.searchsorted(word_edges, boundaries) + margin, mode="clip"
    )
    starts = np.maximum(left_edges, text_offsets[text_indices])
    stops = np.minimum(right_edges, text_offsets[text_indices + 1])
    is_new_window = np.append(True, starts[1:] >= stops[:-1])
    return (
        starts[is_new_window],
        stops[np.append(is_new_window[1:], True)],
        np.cumsum(is_new_window) - 1,
    )


def _splice_ids(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, replacements: Ragged
) -> np.ndarray:
    segment_offsets = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), len(ids) + replacements.offsets]
    )
    segment_order = np.arange(2 * len(starts) + 1)
    segment_order[1::2] = len(segment_order) + np.arange(len(starts))
    return (
        Ragged(np.concatenate([ids, replacements.values]), segment_offsets)
        .take(segment_order)
        .values
    )
