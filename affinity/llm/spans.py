"""Array utilities for spans, represented as half-open ranges of positions."""

import numpy as np
import pyarrow as pa

from affinity.functions.arrays import lengths, values
from affinity.llm.documents import to_byte_strings, flatten_texts

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    return (
        get_parent_indices(lengths(column)),
        values(column, "start"),
        values(column, "end"),
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def remove_spans(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove the given byte spans from `texts`. Spans must be sorted and must not overlap."""
    content, offsets = flatten_texts(texts)
    span_bounds = np.column_stack(
        [offsets[rows] + starts, offsets[rows] + ends]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(span_bounds) + 1) % 2 == 0,
        np.diff(span_bounds, prepend=0, append=len(content)),
    )
    removed_sizes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return to_byte_strings(
        content[keep_mask], offsets - sizes_to_offsets(removed_sizes)
    )
