"""Ragged arrays: variable-length sequences in one flat array, with zero-copy conversion between NumPy and Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Ragged(NamedTuple):
    """A ragged array where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Interpret an Arrow string or binary array as sequences of ``dtype``. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one binary value per sequence."""
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(self.size), self.lengths)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.from_arrow(self.to_arrow().take(indices), self.values.dtype)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum an integer or boolean array aligned with ``values`` within each sequence."""
        return np.diff(prefix_sums(per_value)[self.offsets])


def gather_slices(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Copy ``values[start:stop]`` for each (start, stop) pair into a ragged array."""
    return Ragged(
        values[concat_ranges(starts, stops - starts)], prefix_sums(stops - starts)
    )
