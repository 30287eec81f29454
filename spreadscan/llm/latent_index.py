"""Latent semantic indexing (LSI) for retrieving passages that are similar to benchmark passages.

Passages are represented as TF-IDF vectors of hashed words. A randomised SVD over all benchmark and corpus
passages yields a low-dimensional latent space. Every passage of every text is then projected into
that space and compared with the benchmark by cosine similarity (Berry, Drmač and Jessup, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spreadscan.llm.batches import scan_texts, iter_slices, sanitize_text
from spreadscan.llm.ragged import Ragged, concat_ranges, prefix_sums
from spreadscan.llm.svd import (
    multiply_gram_matrix,
    randomized_svd,
    single_pass_svd,
    distributed_array_sum,
)
from spreadscan.llm.words import Words, buckets
from spreadscan.workspace import materialize

# Strides are in words. A passage spans two strides, so consecutive passages overlap by half.
TEXT_STRIDE = 16
BENCHMARK_STRIDE = 32

_TERM_BITS = 20
_PADDING_TERM = 1 << _TERM_BITS
_NUM_COMMON_TERMS = 1024
_MAX_COLUMNS = 32_768
_PASSAGE_BATCH_SIZE = 256
_SUM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages over texts, stored as fixed-width lines of hashed terms.

    Passage ``i`` consists of lines ``i`` and ``i + 1``, and each text ends with a line of padding. Terms are
    deduplicated within each line so that a heavily repeated word cannot dominate a passage.
    """

    lines: Ragged

    @classmethod
    def of(cls, words: Ragged, stride: int) -> "Passages":
        offsets = prefix_sums(-(-words.lengths // stride) + 1)
        lines = np.full((offsets[-1], stride), _PADDING_TERM, np.int32)
        lines.ravel()[concat_ranges(offsets[:-1] * stride, words.lengths)] = buckets(
            words.values, _TERM_BITS
        )
        lines.sort()
        lines[:, 1:][lines[:, 1:] == lines[:, :-1]] = _PADDING_TERM
        return cls(Ragged(lines, offsets))

    @property
    def starts(self) -> np.ndarray:
        """Indices of the lines that start a passage. A text's last non-empty line counts only if it is also its first."""
        non_empty = self.lines.values[:, 0] != _PADDING_TERM
        return np.flatnonzero(
            non_empty & (np.roll(non_empty, -1) | ~np.roll(non_empty, 1))
        )

    def terms(self, starts: np.ndarray) -> np.ndarray:
        """Return the terms of each passage in ``starts``, sorted so that duplicates are adjacent."""
        return np.sort(
            np.hstack([self.lines.values[starts], self.lines.values[starts + 1]])
        )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the IDF of each hashed term from the number of passages in ``docs`` that contain it."""

    def count_passages_by_term(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(_PADDING_TERM + 1, np.int64)
        for texts in iter_slices([batch["text"]]):
            passages = Passages.of(Words.of(texts).by_text, TEXT_STRIDE)
            terms = passages.terms(passages.starts)
            np.add.at(
                counts,
                terms[(np.diff(terms, prepend=-1) != 0) & (terms != _PADDING_TERM)],
                1,
            )
            counts[_PADDING_TERM] += len(terms)
        return counts

    # The padding term's entry stores the total passage count.
    counts = distributed_array_sum(
        docs.select(sanitize_text().alias("text")),
        count_passages_by_term,
        (_PADDING_TERM + 1,),
        np.int64,
    )
    weights = np.log1p((counts[_PADDING_TERM] + 1) / (counts + 1)).astype(np.float32)
    weights[_PADDING_TERM] = 0
    return weights


@dataclass(frozen=True)
class LatentIndex:
    """LSI index of benchmark passages.

    ``columns`` maps each term to its row in ``term_vectors``. ``targets`` has one column per benchmark passage.
    """

    weights: np.ndarray
    columns: np.ndarray
    term_vectors: np.ndarray
    targets: np.ndarray
    target_texts: np.ndarray
    target_places: np.ndarray

    @classmethod
    def fit(
        cls,
        benchmark: DataFrame,
        words: Ragged,
        docs: DataFrame,
        weights: np.ndarray,
        rank: int,
    ) -> "LatentIndex":
        """Build an index of ``benchmark``, whose tokenized texts are given in ``words``.

        The total weight of ``docs`` in the fit is capped at that of the benchmark. The vocabulary consists of the
        benchmark's terms and the most frequent corpus terms; other terms only contribute to a passage's norm.
        The SVD is initialised with the benchmark's singular vectors, so a single scan of ``docs`` is enough.
        """
        passages = Passages.of(words, BENCHMARK_STRIDE)
        starts = passages.starts
        vocabulary = np.union1d(
            passages.lines.values,
            np.argsort(weights, kind="stable")[:_NUM_COMMON_TERMS],
        )[:-1]
        columns = np.zeros(_PADDING_TERM + 1, np.uint16)
        columns[vocabulary] = 1 + np.arange(len(vocabulary)) % _MAX_COLUMNS
        column_weights = np.zeros(int(columns.max()) + 1, np.float32)
        np.maximum.at(column_weights, columns[vocabulary], weights[vocabulary])

        benchmark_tfidf = materialize(
            _build_tfidf_rows(benchmark, BENCHMARK_STRIDE, weights, columns), "passages"
        )

        def multiply_combined_gram(basis: np.ndarray) -> np.ndarray:
            sums, num_passages = _sum_projections_by_term(
                docs,
                weights,
                columns,
                np.ascontiguousarray(basis * column_weights[:, None]),
            )
            return (
                multiply_gram_matrix(benchmark_tfidf, basis)
                + min(len(starts) / max(num_passages, 1), 1)
                * column_weights[:, None]
                * sums
            )

        _, initial_basis = randomized_svd(
            benchmark_tfidf, len(column_weights), min(rank, len(starts))
        )
        _, singular_vectors = single_pass_svd(
            multiply_combined_gram, initial_basis, rank
        )
        term_vectors = np.ascontiguousarray(singular_vectors * column_weights[:, None])
        projections = np.vstack(
            [
                batch
                for _, batch in _project_passages(
                    passages, weights, columns, term_vectors
                )
            ]
        )
        # Rescale so that a passage scores 1 against itself, regardless of how much of its norm the projection loses.
        targets = projections / np.maximum((projections**2).sum(1, keepdims=True), 1e-6)
        text_indices = passages.lines.owners[starts]
        positions = (starts - passages.lines.offsets[text_indices]) * BENCHMARK_STRIDE
        return cls(
            weights,
            columns,
            term_vectors,
            np.ascontiguousarray(targets.T),
            text_indices,
            positions,
        )

    def rarest_first(self, words: np.ndarray) -> np.ndarray:
        return words[
            np.argsort(-self.weights[buckets(words, _TERM_BITS)], kind="stable")
        ]

    def search(
        self, words: Ragged, min_cosine: float, required_hits: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, word position, benchmark passage, cosine) for each pair scoring at least ``min_cosine``.

        Each column of ``required_hits`` is a (text index, word position, benchmark passage) triple that is
        yielded regardless of its cosine.
        """
        passages = Passages.of(words, TEXT_STRIDE)
        line_to_text = passages.lines.owners
        passage_indices = np.searchsorted(
            passages.starts,
            passages.lines.offsets[required_hits[0]] + required_hits[1] // TEXT_STRIDE,
        )
        required_indices = np.sort(
            passage_indices * self.targets.shape[1] + required_hits[2]
        )
        offset = 0
        for starts, projections in _project_passages(
            passages, self.weights, self.columns, self.term_vectors
        ):
            cosines = (projections @ self.targets).ravel()
            is_hit = cosines >= min_cosine
            start, stop = np.searchsorted(
                required_indices, [offset, offset + len(cosines)]
            )
            is_hit[required_indices[start:stop] - offset] = True
            hits = np.flatnonzero(is_hit)
            offset = offset + len(cosines)
            rows, targets = np.divmod(hits, self.targets.shape[1])
            text_indices = line_to_text[starts[rows]]
            positions = (
                starts[rows] - passages.lines.offsets[text_indices]
            ) * TEXT_STRIDE
            yield from zip(
                text_indices.tolist(),
                positions.tolist(),
                targets.tolist(),
                cosines[hits].tolist(),
            )


def _compute_tfidf_norms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each passage's TF-IDF vector from its sorted terms.

    The nth occurrence of a term adds 2n - 1 to its squared count.
    """
    positions = np.arange(terms.shape[1], dtype=np.int8)
    prior_occurrences = positions - np.maximum.accumulate(
        positions * (np.diff(terms, prepend=np.int32(-1)) != 0), axis=1
    )
    return np.sqrt((weights.take(terms) ** 2 * (2 * prior_occurrences + 1)).sum(1))


def _project_passages(
    passages: Passages,
    weights: np.ndarray,
    columns: np.ndarray,
    term_vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Project the normalised TF-IDF vectors of all passages in batches, reusing each line's sum for both its passages."""
    starts = passages.starts
    for offset in range(0, len(starts), _PASSAGE_BATCH_SIZE):
        batch = starts[offset : offset + _PASSAGE_BATCH_SIZE]
        sums = _sum_line_vectors(
            columns.take(passages.lines.values[batch[0] : batch[-1] + 2]), term_vectors
        )
        yield batch, (
            sums[batch - batch[0]] + sums[batch - batch[0] + 1]
        ) / _compute_tfidf_norms(passages.terms(batch), weights)[:, None]


def _sum_line_vectors(lines: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    sums = term_vectors.take(lines[:, 0], axis=0)
    for term_indices in lines.T[1:]:
        sums += term_vectors.take(term_indices, axis=0)
    return sums


def _sum_projections_by_term(
    docs: DataFrame, weights: np.ndarray, columns: np.ndarray, term_vectors: np.ndarray
) -> tuple[np.ndarray, int]:
    """Sum passage projections by term, each divided by its passage's norm, and return the sums and passage count.

    Multiplied by the term weights, the sums equal ``multiply_gram_matrix`` for the corpus TF-IDF matrix,
    which is never materialized.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (weights, columns, term_vectors)
    )

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(broadcast_model.value[-1].shape)
        for texts in iter_slices([batch["text"]]):
            passages = Passages.of(Words.of(texts).by_text, TEXT_STRIDE)
            starts = passages.starts
            for offset in range(0, len(starts), _SUM_BATCH_SIZE):
                _accumulate_passages(
                    total,
                    passages,
                    starts[offset : offset + _SUM_BATCH_SIZE],
                    *broadcast_model.value,
                )
            total[0, 0] += len(starts)
        return total

    try:
        sums = distributed_array_sum(
            docs.select(sanitize_text().alias("text")),
            sum_batch,
            term_vectors.shape,
            np.float64,
        )
    finally:
        broadcast_model.destroy()
    # The out-of-vocabulary row stores the total passage count.
    num_passages, sums[0, 0] = int(sums[0, 0]), 0
    return sums, num_passages


def _accumulate_passages(
    total: np.ndarray,
    passages: Passages,
    starts: np.ndarray,
    weights: np.ndarray,
    columns: np.ndarray,
    term_vectors: np.ndarray,
) -> None:
    """Add each passage's scaled projection to its terms' rows of ``total``, in place.

    Each line first accumulates the projections of its two passages. Terms that occur in the same number of
    lines are then summed in one vectorized step.
    """
    lines = columns.take(passages.lines.values[starts[0] : starts[-1] + 2])
    scales = np.zeros((len(lines) - 1, 1), np.float32)
    scales[starts - starts[0], 0] = (
        _compute_tfidf_norms(passages.terms(starts), weights) ** -2
    )
    line_totals = np.zeros((len(lines), total.shape[1]), np.float32)
    for start in range(0, len(scales), _PASSAGE_BATCH_SIZE):
        stop = min(start + _PASSAGE_BATCH_SIZE, len(scales))
        sums = _sum_line_vectors(lines[start : stop + 1], term_vectors)
        projections = (sums[:-1] + sums[1:]) * scales[start:stop]
        line_totals[start:stop] += projections
        line_totals[start + 1 : stop + 1] += projections

    lines_by_term = np.argsort(lines.ravel(), kind="stable") // lines.shape[1]
    counts = np.bincount(lines.ravel())
    offsets = prefix_sums(counts)
    counts[0] = 0
    for count in np.unique(counts)[1:]:
        terms = np.flatnonzero(counts == count)
        total[terms] += line_totals.take(
            lines_by_term[offsets[terms] + np.arange(count)[:, None]], axis=0
        ).sum(0)


def _build_tfidf_rows(
    docs: DataFrame, stride: int, weights: np.ndarray, columns: np.ndarray
) -> DataFrame:
    """Build a sparse TF-IDF matrix with one row per passage of ``docs``."""
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast((weights, columns))

    def build_rows(batches: Iterator[pa.Array]) -> Iterator[dict]:
        term_weights, term_columns = broadcast_lookups.value
        for batch in batches:
            passages = Passages.of(Words.of(batch).by_text, stride)
            terms = passages.terms(passages.starts)
            in_vocabulary = term_columns[terms] > 0
            offsets = prefix_sums(in_vocabulary.sum(1)).astype(np.int32)
            entries = {
                "columns": term_columns[terms],
                "weights": term_weights[terms]
                / _compute_tfidf_norms(terms, term_weights)[:, None],
            }
            yield {
                name: pa.ListArray.from_arrays(offsets, values[in_vocabulary])
                for name, values in entries.items()
            }

    return scan_texts(docs, build_rows, "columns array<int>, weights array<float>")
