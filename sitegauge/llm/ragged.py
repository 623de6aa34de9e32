"""NumPy helpers for ragged arrays stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    padded = np.zeros((len(is_nonempty), *sums.shape[1:]), sums.dtype)
    padded[is_nonempty] = sums
    return padded


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices, each with a total size below ``limit`` when its last row is excluded."""
    boundaries = find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert offsets and values to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array, treating null lists as empty."""
    return lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ), lists.flatten().to_numpy(zero_copy_only=False)


def to_binary(
    offsets: np.ndarray, values: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack the bytes of each row into an Arrow binary or string array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow binary or string array, treating nulls as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack the bytes of each matrix row into an Arrow binary array."""
    return to_binary(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
