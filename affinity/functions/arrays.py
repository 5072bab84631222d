"""Conversions between Arrow list columns and NumPy, for code that runs inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Odd constant for multiplicative hashing, which spreads out ids that follow a pattern.
HASH_MULTIPLIER = 0x61C8864680B583EB


def lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return np.asarray(pc.list_value_length(column).fill_null(0), dtype=np.int64)


def values(column: ArrowColumn, field: str | None = None) -> np.ndarray:
    """Flatten a list column, optionally selecting one `field` from struct elements."""
    flattened = pc.list_flatten(column)
    return np.asarray(flattened if field is None else pc.struct_field(flattened, field))


def to_matrix(column: ArrowColumn, dim: int, dtype: type = np.float32) -> np.ndarray:
    """Convert lists of length `dim` to matrix rows. Null lists become zeros, and the result may be read-only."""
    sizes = lengths(column)
    non_empty = sizes > 0
    if (sizes[non_empty] != dim).any():
        raise ValueError(f"all vectors must have {dim} values")
    matrix = values(column).reshape(non_empty.sum(), dim).astype(dtype, copy=False)
    if non_empty.all():
        return matrix
    padded = np.zeros((len(sizes), dim), dtype)
    padded[non_empty] = matrix
    return padded


def find_indices(ids: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each id in `value_set`, which must contain all `ids`."""
    return np.asarray(pc.index_in(ids, value_set), dtype=np.int64)


def to_list_array(elements: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `elements` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), elements
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `data` at the given byte `offsets`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(data.tobytes())],
    )


def concat_bytes(column: ArrowColumn) -> np.ndarray:
    """Concatenate the values of a binary column into one byte array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative `keys`, using a faster packed key-index sort when both fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates` to ``totals[indices]`` in place, accumulating over repeated indices."""
    dim = totals.shape[1]
    flat_indices = indices.reshape(-1, 1) * dim + np.arange(dim)
    np.add.at(totals.reshape(-1), flat_indices.ravel(), updates.ravel())
