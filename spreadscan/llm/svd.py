"""Distributed array summation and the randomized singular value decomposition (SVD) built on it."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spreadscan.llm.batches import map_batches

_VALUES_PER_CHUNK = 4096
_DENSE_BATCH_ROWS = 256
_OVERSAMPLING = 16
_ROUNDING_TOLERANCE = 1e-6


def distributed_array_sum(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype: np.dtype,
) -> np.ndarray:
    """Sum the arrays that ``batch_fn`` returns for each batch.

    Each task computes a partial sum and shuffles it in chunks, so the driver collects only the final total.
    """

    def serialize_chunks(totals: dict[int, np.ndarray]) -> dict:
        return {
            "start": list(totals),
            "values": [values.astype(dtype).tobytes() for values in totals.values()],
        }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if isinstance(total := sum(map(batch_fn, batches)), np.ndarray):
            yield serialize_chunks(
                {
                    start: total.ravel()[start : start + _VALUES_PER_CHUNK]
                    for start in range(0, total.size, _VALUES_PER_CHUNK)
                }
            )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values()):
                totals[start] = totals.get(start, 0) + np.frombuffer(values, dtype)
        yield serialize_chunks(totals)

    schema = "start long, values binary"
    chunk_sums = map_batches(
        map_batches(rows, sum_partition, schema).repartition("start"),
        merge_partial_sums,
        schema,
    )
    result = np.zeros(math.prod(shape), dtype)
    for start, values in zip(*chunk_sums.toArrow().to_pydict().values()):
        result[start : start + _VALUES_PER_CHUNK] = np.frombuffer(values, dtype)
    return result.reshape(shape)


def randomized_svd(
    matrix: DataFrame, width: int, rank: int, num_passes: int = 3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of sparse rows given as ``columns`` and ``weights``.

    Each power iteration multiplies a broadcast basis, initially random, by the matrix and its transpose on the
    executors (Halko, Martinsson and Tropp, 2011). Only arrays of about ``width * rank`` values are transferred.
    """
    sketch_size = min(rank + _OVERSAMPLING, width)
    product = np.random.default_rng(seed).standard_normal(
        (width, sketch_size), np.float32
    )
    for _ in range(num_passes):
        basis = np.linalg.qr(product).Q
        product = multiply_gram_matrix(matrix, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
        basis @ eigenvectors[:, top_indices],
    )


def single_pass_svd(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    initial_vectors: np.ndarray,
    rank: int,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``randomized_svd``, but read the matrix once, via a callback that acts as ``multiply_gram_matrix``.

    The basis is ``initial_vectors`` (estimates of up to ``rank`` singular vectors) padded with random vectors.
    The result comes from the Nyström approximation of the Gram matrix (Tropp, Yurtsever, Udell and Cevher, 2017).
    """
    width, num_initial = initial_vectors.shape
    sketch_size = min(rank + _OVERSAMPLING, width)
    random_vectors = np.random.default_rng(seed).standard_normal(
        (width, sketch_size - num_initial), np.float32
    )
    basis = np.linalg.qr(np.hstack([initial_vectors, random_vectors])).Q
    product = multiply_gram(basis).astype(np.float64)
    # The shift prevents rounding errors from being amplified when the matrix is rank-deficient.
    shift = _ROUNDING_TOLERANCE * (np.linalg.norm(product) or 1)
    product += shift * basis
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    vectors, values, _ = np.linalg.svd(
        product @ (eigenvectors / np.sqrt(np.maximum(eigenvalues, shift))),
        full_matrices=False,
    )
    return np.sqrt(np.maximum(values[:rank] ** 2 - shift, 0)), vectors[:, :rank].astype(
        np.float32
    )


def multiply_gram_matrix(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the sparse ``matrix``."""
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros_like(broadcast_basis.value)
        for start in range(0, len(batch), _DENSE_BATCH_ROWS):
            rows = batch.slice(start, _DENSE_BATCH_ROWS)
            active_columns, column_indices = np.unique(
                rows["columns"].flatten(), return_inverse=True
            )
            dense = np.zeros((len(rows), len(active_columns)), total.dtype)
            row_indices = np.repeat(
                np.arange(len(rows)), rows["columns"].value_lengths()
            )
            np.add.at(
                dense,
                (row_indices, column_indices),
                rows["weights"].flatten().to_numpy(),
            )
            total[active_columns] += dense.T @ (
                dense @ broadcast_basis.value[active_columns]
            )
        return total

    try:
        return distributed_array_sum(matrix, multiply_batch, basis.shape, basis.dtype)
    finally:
        broadcast_basis.destroy()
