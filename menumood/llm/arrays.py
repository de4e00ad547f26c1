"""NumPy helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, rows: np.ndarray | slice) -> "Ragged":
        """Return a copy of the selected rows."""
        starts = self.bounds[:-1][rows]
        sizes = self.bounds[1:][rows] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row."""
        nonempty_rows = np.flatnonzero(self.sizes())
        shape = (len(self.bounds) - 1, *self.values.shape[1:])
        totals = np.zeros(shape, dtype or self.values.dtype)
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.bounds[nonempty_rows], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary array."""
        buffers = map(pa.py_buffer, (self.bounds * self.values.itemsize, self.values))
        column = pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, *buffers]
        )
        return column.cast(pa.binary())


def to_ragged(column: pa.ListArray) -> Ragged:
    """Convert an Arrow list array, which must not contain nulls, to a ragged array."""
    return Ragged(
        column.flatten().to_numpy(), sizes_to_offsets(column.value_lengths().to_numpy())
    )


def concat_ragged(parts: Sequence[Ragged]) -> Ragged:
    """Concatenate the rows of several ragged arrays, in order."""
    offsets = sizes_to_offsets([len(part.values) for part in parts])
    ends = [part.bounds[1:] + offset for part, offset in zip(parts, offsets)]
    return Ragged(
        np.concatenate([part.values for part in parts]), np.concatenate([[0], *ends])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., size - 1`` for each size."""
    return concat_ranges(np.zeros(len(sizes), np.int64), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1`` for each pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` that occur in an array sorted in ascending order."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, max_bytes))
