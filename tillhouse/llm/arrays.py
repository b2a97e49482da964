"""Numpy building blocks for work inside tasks, on many rows of unequal length at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """Rows laid end to end: row i is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Cut `values` into rows of these lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Ragged:
        """The rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """View the bytes of a string or binary column as numbers. Null becomes an empty row."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: Sequence[Ragged]) -> Ragged:
        """The rows of all parts, of which there must be one at least."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.of_lengths(np.concatenate([part.values for part in parts]), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> Ragged:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The position of each row's first value."""
        return self.offsets[:-1]

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat one number per row for each of the row's values."""
        return np.repeat(per_row, self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The row in which each position lies."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def holding(self, values: np.ndarray) -> Ragged:
        """The same rows with other values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> Ragged:
        """The rows picked by an index array or a mask."""
        return gather_slices(self.values, self.starts[rows], self.lengths[rows])

    def where(self, keep: np.ndarray) -> Ragged:
        """The same rows with only the marked values."""
        return Ragged.of_lengths(self.values[keep], self.holding(keep).sums(np.int32))

    def sums(self, dtype: DTypeLike = None) -> np.ndarray:
        """The sum of each row, 0 for an empty one."""
        sums = np.zeros(len(self), dtype or self.values.dtype)
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(
            self.values, self.starts[filled], dtype=sums.dtype
        )
        return sums

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each maximal run of true values starts and ends. No run crosses from one row into the next."""
        joined = np.zeros(len(self.values) + 1, bool)
        np.logical_and(self.values[:-1], self.values[1:], out=joined[1:-1])
        joined[self.offsets] = False
        return (
            np.flatnonzero(self.values > joined[:-1]),
            np.flatnonzero(self.values > joined[1:]) + 1,
        )

    def to_binary(self) -> pa.Array:
        """A binary column with the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0, followed by the running total of `lengths`."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Rows of consecutive numbers with these starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return Ragged(numbers, offsets)


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Copies of stretches of `values`, which may overlap."""
    positions = ragged_ranges(starts, lengths)
    return positions.holding(values[positions.values])


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions below `size` that lie in any of the half-open spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Mark the first value, and each one that differs from the one before."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to about `limit`. A row is never cut."""
    firsts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(first, last) for first, last in pairwise([*firsts.tolist(), len(sizes)])
    )


def overlapping(data: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    """The value of type `dtype` that starts at each byte of `data`, which is taken to go on with zeros."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An array column from its elements and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """An array column with the rows of a matrix."""
    rows = Ragged.of_matrix(matrix)
    return to_list_column(rows.values, rows.offsets)


def column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The matrix in an array column whose rows, one at least, are equally long."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy().reshape(len(column), -1)


def mask_to_span_column(marks: Ragged) -> pa.Array:
    """For each row, its maximal runs of marked positions, as half-open (start, end) within the row."""
    starts, ends = marks.runs()
    origins = marks.offsets[marks.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return to_list_column(spans, np.searchsorted(starts, marks.offsets))
