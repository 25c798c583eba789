"""Ragged arrays: variable-length rows, such as texts or token id lists, stored in two flat NumPy arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_row_ranges(bounds: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_values`` values each. An oversized row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Ragged":
        """Wrap the bytes of a string or binary array, or the items of a list array, without copying. Null rows are empty."""
        if isinstance(array, pa.ListArray | pa.LargeListArray):
            values = array.values.to_numpy(zero_copy_only=False)
            bounds = array.offsets.to_numpy()
        else:
            _, offsets, data = array.buffers()
            offset_dtype = (
                np.int64
                if array.type in (pa.large_string(), pa.large_binary())
                else np.int32
            )
            values = np.frombuffer(data or b"", np.uint8)
            bounds = np.frombuffer(
                offsets, offset_dtype, array.offset + len(array) + 1
            )[array.offset :]
        return cls(values[bounds[0] : bounds[-1]], bounds.astype(np.int64) - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def slice(self, start: int, end: int) -> "Ragged":
        """Return the rows in ``[start, end)``."""
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        return Ragged(
            self.values[expand_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def merge(self, group_bounds: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows into one row. ``group_bounds`` holds row offsets."""
        return Ragged(self.values, self.bounds[group_bounds])

    def ending_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def sums(self, dtype=np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.ListArray:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )
