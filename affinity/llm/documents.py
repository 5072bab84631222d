"""Document keys, and helpers for running vectorized code over text in size-limited blocks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.arrays import to_list_array, find_run_starts

BLOCK_BYTES = 1 << 20
MAX_DOC_ID = 2**63 - 1
# `doc` is the sort key; `variant` distinguishes different texts with the same id.
DOC_KEY = ("doc", "variant")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the :data:`DOC_KEY` columns, which are never null."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def select_keyed_docs(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, the document key, `text` and any `extra_cols`."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *key_columns(),
        text_or_empty().alias("text"),
        *extra_cols
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def clean_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Deduplicate to one 0/1 label per `doc_id`. Null ids and other values are dropped; conflicts resolve to 1."""
    valid_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(F.max(label_col).alias(label_col))


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Split rows into consecutive blocks, each holding at most `block_bytes` of text plus one row."""
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // block_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap `kernel` in an Arrow UDF that takes ``(text, *extra_cols)``.

    The kernel receives a block of non-null texts as UTF-8 bytes and returns one `return_type` value per text.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_blocks(columns[0], block_bytes):
                yield kernel(*(column[block] for column in columns))

    # Mark the UDF nondeterministic, or Catalyst may inline it into a filter and evaluate it twice.
    text_udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda text, *extra_cols: text_udf(
        F.coalesce(text.cast("binary"), F.lit(b"")), *extra_cols
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_row(
    row_indices: np.ndarray, elements: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group `elements` into one list per row by `row_indices`, which must be sorted in ascending order."""
    return to_list_array(elements, np.bincount(row_indices, minlength=row_count))


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `data` at the given element `offsets` and return the raw bytes of each slice."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
