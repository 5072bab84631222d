"""Benchmark contamination detection in training documents, using one FM-index per corpus shard.

Each task indexes its documents shard by shard and runs a backward search for the benchmark's n-grams.
The search needs no shuffle, so no document or passage can become a hot key. A large benchmark is searched in chunks,
and only the hits are materialized between passes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.arrays import lengths, values
from affinity.lineage import checkpoint, checkpoint_measured
from affinity.llm.documents import (
    group_by_row,
    make_text_udf,
    to_struct_array,
    row_struct,
    text_or_empty,
)
from affinity.llm.fm_index import FMIndex
from affinity.llm.spans import (
    sizes_to_offsets,
    remove_spans,
    flatten_spans,
    merge_spans,
    get_parent_indices,
    expand_ranges,
)
from affinity.llm.words import (
    ALPHANUMERIC,
    Words,
    distinct_pairs,
    find_vocabulary_indices,
)
from affinity.operators.numbering import add_running_total
from affinity.operators.skew import join_lookup_table, with_join_hint

SHARD_BYTES = 1 << 21
PART_BYTES = 1 << 22
HITS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, start_byte: bigint, end_byte: bigint>>"
)
FINDING_FIELDS = {"spans": HITS_SCHEMA, "item_ids": "array<string>"}
# Symbol that separates documents in a shard; word symbols start after it.
SEPARATOR = 1


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than
    `window` is a single n-gram, and one without words matches nothing. Rows that share an `item_id` are one item, and
    a null id is treated as the empty string. See :mod:`affinity.llm` for document edge cases.

    Returns `doc_id`, `n_words`, `spans` (merged hits, as word and byte offsets) and `item_ids` (sorted strings)
    for each row. Each broadcast holds at most `part_bytes` of the benchmark, plus one item; a larger benchmark takes
    one pass per chunk and gives the same result.
    """
    matches_df = _search_benchmark(docs_df, benchmark, window, part_bytes)
    return matches_df.select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "n_words", "spans", "item_ids"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return (
        _search_benchmark(docs_df, benchmark, window, PART_BYTES)
        .where(F.size("spans") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's `doc_id` and `text`, with the spans from :func:`find_contamination` removed."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return remove_spans(
            texts,
            get_parent_indices(lengths(spans)),
            values(spans, "start_byte"),
            values(spans, "end_byte"),
        )

    cleaned_text = make_text_udf(strip_spans, "binary")(
        F.col("row.text"), "spans"
    ).cast("string")
    return _search_benchmark(docs_df, benchmark, window, PART_BYTES).select(
        "row.doc_id", cleaned_text.alias("text")
    )


def _search_benchmark(
    docs_df: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    if window < 1 or part_bytes < 1:
        raise ValueError("window and part_bytes must be positive")
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    ngram_indexes = (
        broadcast(_NgramIndex(items, window))
        for items in _split_benchmark(benchmark, part_bytes)
    )
    # Reserve one chunk for the final pass, which returns the rows and merges in the hits from the other chunks.
    final_pass_index = next(ngram_indexes)
    rows = docs_df.select(
        row_struct(),
        *(
            F.array().cast(data_type).alias(name)
            for name, data_type in FINDING_FIELDS.items()
        ),
    )
    if hit_dfs := [
        _materialize_hits(rows, ngram_index) for ngram_index in ngram_indexes
    ]:
        rows = _attach_hits(rows, reduce(DataFrame.union, hit_dfs))
    item_ids = F.array_sort(F.array_union("item_ids", "found.item_ids")).alias(
        "item_ids"
    )
    return rows.withColumn("found", _match_ngrams(final_pass_index)).select(
        "row", "found.n_words", "found.spans", item_ids
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty("row.text"), 256)).alias("digest")


def _materialize_hits(rows: DataFrame, ngram_index: Broadcast) -> DataFrame:
    """Checkpoint the hits for one benchmark chunk, keyed by text `digest`, then destroy its broadcast."""
    matched_df = rows.select("row", _match_ngrams(ngram_index).alias("found")).where(
        "size(found.spans) > 0"
    )
    checkpointed_df = checkpoint(
        matched_df.select(_text_digest(), *(f"found.{name}" for name in FINDING_FIELDS))
    )
    ngram_index.destroy()
    return checkpointed_df


def _attach_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Join hits to rows on text digest. Duplicate texts have identical hits, so each text keeps one set per chunk."""
    hits_by_digest_df, metrics = checkpoint_measured(
        hits.groupBy("digest").agg(
            *(F.flatten(F.collect_set(name)).alias(name) for name in FINDING_FIELDS)
        ),
        values="sum(12 + 6 * size(spans) + 2 * size(item_ids) + octet_length(array_join(item_ids, '')) DIV 8)",
    )
    joined_df = join_lookup_table(
        rows.select("row", _text_digest()),
        with_join_hint(hits_by_digest_df, metrics["values"] or 0),
        "digest",
        "left",
    )
    return joined_df.select(
        "row", *(F.coalesce(name, F.array()).alias(name) for name in FINDING_FIELDS)
    )


def _match_ngrams(ngram_index: Broadcast) -> Column:
    return_type = f"n_words bigint, spans {HITS_SCHEMA}, item_ids array<string>"
    search_udf = make_text_udf(
        lambda texts, spans: ngram_index.value.search(texts, spans),
        return_type,
        SHARD_BYTES,
    )
    return search_udf(F.col("row.text"), "spans")


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into chunks by byte size. Always yields at least one chunk."""
    items_df = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    items_df = items_df.where("length(text) > 0").selectExpr(
        "*", "length(text) + octet_length(item_id) AS bytes"
    )
    total_bytes = items_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items_df.toArrow()
        return
    with_offsets_df = checkpoint(
        add_running_total(items_df, ["item_id", "text"], "bytes", "before")
    )
    for start in range(0, total_bytes, part_bytes):
        yield with_offsets_df.where(
            F.col("before").between(start, start + part_bytes - 1)
        ).toArrow()


class _NgramIndex:
    """Inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], ALPHANUMERIC, lower=True)
        rows, starts, sizes = words.windows(window, keep_short=True)
        first_indices, ngram_ids = words.kinds(starts, sizes)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.words = words.ids
        self.starts = starts[first_indices]
        self.sizes = sizes[first_indices]
        ngram_ids, self.holders = distinct_pairs(ngram_ids, rows)
        self.holder_bounds = sizes_to_offsets(np.bincount(ngram_ids))

    def search(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Index one shard, search it for all n-grams, and merge the matched spans with `previous_spans`."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        symbols = np.full(len(words) + len(texts), SEPARATOR)
        symbols[np.arange(len(words)) + words.rows] = words.ids + SEPARATOR + 1
        text_starts = words.bounds[:-1] + np.arange(len(texts))

        shard_word_ids = find_vocabulary_indices(self.vocabulary, words.vocabulary)[
            self.words
        ]
        oov_prefix_sums = sizes_to_offsets(shard_word_ids < 0)
        candidates = np.flatnonzero(
            oov_prefix_sums[self.starts + self.sizes] == oov_prefix_sums[self.starts]
        )
        ngram_ids, positions = FMIndex(symbols).find(
            shard_word_ids + SEPARATOR + 1,
            self.starts[candidates],
            self.sizes[candidates],
        )
        ngram_ids = candidates[ngram_ids]
        rows = np.searchsorted(text_starts, positions, "right") - 1
        item_ids = self._items(rows, ngram_ids, len(texts))

        starts = positions - text_starts[rows]
        hits = zip(
            (rows, starts, starts + self.sizes[ngram_ids]),
            flatten_spans(previous_spans),
        )
        rows, starts, ends = merge_spans(*map(np.concatenate, hits))
        word_offsets = words.bounds[rows]
        byte_offsets = words.byte_bounds[rows]
        spans = to_struct_array(
            start=starts,
            end=ends,
            start_byte=words.starts[word_offsets + starts] - byte_offsets,
            end_byte=words.ends[word_offsets + ends - 1] - byte_offsets,
        )
        return to_struct_array(
            n_words=words.counts,
            spans=group_by_row(rows, spans, len(texts)),
            item_ids=item_ids,
        )

    def _items(
        self, rows: np.ndarray, ngram_ids: np.ndarray, row_count: int
    ) -> pa.Array:
        rows, ngram_ids = distinct_pairs(rows, ngram_ids)
        counts = self.holder_bounds[ngram_ids + 1] - self.holder_bounds[ngram_ids]
        rows, item_indices = distinct_pairs(
            np.repeat(rows, counts),
            self.holders[expand_ranges(self.holder_bounds[ngram_ids], counts)],
        )
        return group_by_row(rows, self.item_ids.take(item_indices), row_count)
