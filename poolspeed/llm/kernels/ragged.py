"""Ragged arrays stored as flat values and offsets, with conversion to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over views of the rows."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.bounds.astype(np.int64, copy=False)
        if self.values.itemsize > 1:
            offsets = offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """Read the bytes of an Arrow string or binary array as ``dtype``. Nulls become empty rows."""
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def iter_slices(array: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` over a string or binary array, never splitting a row."""
    starts = from_binary(array).bounds[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(array)])
    )
