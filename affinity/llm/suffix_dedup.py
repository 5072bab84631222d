"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each window selects a content-defined anchor (minimizer), so identical windows can be found through the
   suffixes that start at anchors. Spark counts the anchors and prunes windows whose anchor occurs only once.
2. Tasks truncate and sort the remaining suffixes, then shuffle them as front-coded runs. Each suffix is
   bucketed by its leading bytes and carries the few bytes that precede it as its context.
3. Each bucket merges its runs with a loser tree into a partition of the sparse suffix array, with longest common
   prefix (LCP) lengths. Windows match if both their suffix and context LCPs are long enough; every occurrence
   after the first is a duplicate.
4. Frequent anchors are salted across multiple buckets. Windows with no earlier match in their bucket are sorted
   again, this time with one suffix per window, until no group is salted.

Hashes are used only for pruning and partitioning. Every removal is confirmed by a byte comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.arrays import find_run_starts, values
from affinity.lineage import checkpoint_measured
from affinity.llm.documents import (
    DOC_KEY,
    iter_blocks,
    group_by_row,
    to_byte_strings,
    select_keyed_docs,
    make_text_udf,
    to_struct_array,
    flatten_texts,
)
from affinity.llm.fingerprints import RollingHash, Stretches, mix64, find_minimizer_runs
from affinity.llm.sorted_runs import (
    common_prefix_lengths,
    front_decode,
    front_encode,
    merge_runs,
    argsort_by_keys,
)
from affinity.llm.spans import (
    SPANS_SCHEMA,
    sizes_to_offsets,
    remove_spans,
    flatten_spans,
    merge_spans,
    expand_ranges,
)
from affinity.llm.words import find_vocabulary_indices
from affinity.operators.skew import join_lookup_table

# Texts are split into overlapping fragments of this many windows, and hashed in blocks that fit in a CPU cache.
FRAGMENT_WINDOWS = 1 << 16
HASH_BLOCK_BYTES = 1 << 17
# Number of suffixes a task buffers before sorting.
SORT_BATCH_SUFFIXES = 60_000

SUFFIX_DTYPE = np.dtype(
    [(name, "i8") for name in (*DOC_KEY, "place")]
    + [(name, "i2") for name in ("size", "shared", "context_size", "context_shared")]
    + [("salted", "?")]
)
RUNS_SCHEMA = "bucket bigint, suffixes binary, tails binary, context_tails binary"
# Each row is a duplicate span if `bytes` is null, and an unresolved fragment otherwise.
MATCH_RESULTS_SCHEMA = (
    "doc bigint, variant bigint, start bigint, end bigint, bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    anchor_length: int = 40,
    group_limit: int = 4_000,
    bucket_suffixes: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings never cross documents, may overlap,
    and are matched against the original input. Different texts with the same id are ordered by hash; identical
    rows don't count as duplicates of each other. See :mod:`affinity.llm` for other edge cases.

    Returns `doc_id`, `n_bytes`, `spans` (maximal removed byte ranges) and `kept` for each row. `kept` is binary
    because a range may end inside a character.

    The remaining parameters affect only performance: `anchor_length` is the anchor size in bytes, `group_limit`
    is the occurrence count above which an anchor is salted, and `bucket_suffixes` is the average bucket size.
    """
    if not 0 < length < 2**15 or anchor_length < 1 or group_limit < 2:
        raise ValueError(
            "length must be from 1 to 32767, anchor positive, and group_limit at least 2"
        )
    keyed_docs = select_keyed_docs(docs)
    sorter = _SuffixSort(
        length, min(anchor_length, length), group_limit, bucket_suffixes
    )
    fragments = (
        keyed_docs.where(F.octet_length("text") >= length)
        .selectExpr(*DOC_KEY, "binary(text) AS whole")
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(whole) - {length}, {FRAGMENT_WINDOWS}L)) AS start",
        )
        .selectExpr(
            *DOC_KEY,
            "start",
            f"substring(whole, int(start) + 1, {FRAGMENT_WINDOWS + length - 1}) AS bytes",
        )
    )
    duplicate_dfs, unresolved = [], True
    while unresolved:
        match_results, metrics = checkpoint_measured(
            _match_windows(fragments, sorter), undecided="count(bytes)"
        )
        duplicate_dfs.append(match_results.where("bytes IS NULL"))
        fragments = match_results.where("bytes IS NOT NULL").drop("end")
        unresolved = metrics["undecided"]
        sorter = replace(sorter, anchor=length)

    spans = (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    deduplicated = make_text_udf(
        _remove_byte_spans, f"spans {SPANS_SCHEMA}, kept binary"
    )(F.col("text"), "spans").alias("cut")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return (
        join_lookup_table(keyed_docs, spans, DOC_KEY, "left")
        .select("doc_id", n_bytes, deduplicated)
        .select("doc_id", "n_bytes", "cut.*")
    )


def _match_windows(fragments: DataFrame, sorter: "_SuffixSort") -> DataFrame:
    """Find duplicate and unresolved windows in one distributed sort; the result has :data:`MATCH_RESULTS_SCHEMA`."""
    # Joining on the content hash co-locates duplicates, so front coding compresses them to just their positions.
    fragments = fragments.withColumn("content", F.xxhash64("bytes"))
    repeated_anchors, metrics = checkpoint_measured(
        _find_repeated_anchors(fragments, sorter), total="sum(suffixes)"
    )
    min_buckets = math.ceil((metrics["total"] or 0) / sorter.bucket_suffixes)
    n_buckets = max(min_buckets, fragments.sparkSession.sparkContext.defaultParallelism)
    runs = join_lookup_table(fragments, repeated_anchors, "content").mapInArrow(
        lambda batches: sorter.runs(batches, n_buckets), RUNS_SCHEMA
    )
    return runs.groupBy("bucket").applyInArrow(
        lambda table: sorter.merge(table), MATCH_RESULTS_SCHEMA
    )


def _find_repeated_anchors(fragments: DataFrame, sorter: "_SuffixSort") -> DataFrame:
    """Return the repeated anchors for each `content` hash, with salt counts for the frequent ones."""
    fingerprints_udf = make_text_udf(
        sorter.fingerprints, "array<bigint>", HASH_BLOCK_BYTES
    )
    anchors = fragments.select(
        "content", F.explode(fingerprints_udf(F.col("bytes"))).alias("fingerprint")
    )
    repeated_anchors = anchors.groupBy("fingerprint").count().where("count > 1")
    salt_counts = repeated_anchors.select(
        "fingerprint", F.ceil(F.col("count") / sorter.group_limit).alias("salts")
    )
    return (
        join_lookup_table(anchors, salt_counts, "fingerprint")
        .groupBy("content")
        .agg(
            F.count("*").alias("suffixes"),
            F.collect_set("fingerprint").alias("repeated"),
            F.collect_set(
                F.when(F.col("salts") > 1, F.struct("fingerprint", "salts"))
            ).alias("frequent"),
        )
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows, starts, ends = merge_spans(*flatten_spans(spans))
    merged_spans = group_by_row(
        rows, to_struct_array(start=starts, end=ends), len(texts)
    )
    return to_struct_array(
        spans=merged_spans, kept=remove_spans(texts, rows, starts, ends)
    )


@dataclass(frozen=True)
class _SuffixSort:
    """Configuration and executor-side steps for one suffix sort pass."""

    length: int
    anchor: int
    group_limit: int
    bucket_suffixes: int

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.anchor

    def _stretches(self, content: np.ndarray, offsets: np.ndarray) -> Stretches:
        return find_minimizer_runs(
            RollingHash(content), offsets, self.length, self.anchor
        )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the anchor fingerprints of each text."""
        minimizers = self._stretches(*flatten_texts(texts))
        return group_by_row(minimizers.rows, minimizers.fingerprints, len(texts))

    def runs(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Build sorted runs from fragments and their repeated anchors."""
        pending, n_pending, seen = [], 0, set()
        for batch in batches:
            for block in iter_blocks(batch["bytes"], HASH_BLOCK_BYTES):
                # Duplicate rows would get the same salt, so deduplicate them within each sort batch.
                fragment_keys = zip(
                    *(batch[name][block].to_pylist() for name in (*DOC_KEY, "start"))
                )
                new_rows = {
                    key: block.start + row
                    for row, key in enumerate(fragment_keys)
                    if key not in seen
                }
                if new_rows:
                    seen.update(new_rows)
                    pending.append(
                        self._suffixes(batch.take(list(new_rows.values())), n_buckets)
                    )
                    n_pending += len(pending[-1][0])
                if n_pending >= SORT_BATCH_SUFFIXES:
                    yield _build_sorted_runs(*map(np.concatenate, zip(*pending)))
                    pending, n_pending, seen = [], 0, set()
        if n_pending:
            yield _build_sorted_runs(*map(np.concatenate, zip(*pending)))

    def _suffixes(
        self, fragments: pa.RecordBatch, n_buckets: int
    ) -> tuple[np.ndarray, ...]:
        """Return the bucket, metadata, bytes and reversed context of each suffix at a repeated anchor."""
        content, offsets = flatten_texts(fragments["bytes"])
        minimizers = self._stretches(content, offsets)
        minimizers = minimizers.where(
            find_vocabulary_indices(
                pa.array(minimizers.fingerprints), fragments["repeated"].flatten()
            )
            >= 0
        )
        frequent_indices = find_vocabulary_indices(
            pa.array(minimizers.fingerprints),
            pa.array(values(fragments["frequent"], "fingerprint")),
        )
        salt_counts = np.append(values(fragments["frequent"], "salts"), 1)[
            frequent_indices
        ].astype(np.uint64)

        suffixes = np.zeros(len(salt_counts), SUFFIX_DTYPE)
        for name in DOC_KEY:
            suffixes[name] = np.asarray(fragments[name])[minimizers.rows]
        suffixes["place"] = (
            minimizers.anchors
            + (np.asarray(fragments["start"]) - offsets[:-1])[minimizers.rows]
        )
        suffixes["size"] = (
            minimizers.starts + minimizers.sizes - 1 + self.length - minimizers.anchors
        )
        suffixes["context_size"] = minimizers.anchors - minimizers.starts
        suffixes["salted"] = salt_counts > 1
        salts = (
            mix64(
                mix64(suffixes["doc"]) + mix64(suffixes["variant"] + suffixes["place"])
            )
            % salt_counts
        )
        bucket_ids = mix64(minimizers.fingerprints.view(np.uint64) + salts) % n_buckets

        padded = np.pad(content, (self.reach, self.length))
        surrounding_bytes = sliding_window_view(padded, self.reach + self.length)[
            minimizers.anchors
        ]
        columns = np.arange(self.length, dtype=np.int16)
        suffix_bytes = surrounding_bytes[:, self.reach :] * (
            columns < suffixes["size"][:, None]
        )
        contexts = surrounding_bytes[:, : self.reach][:, ::-1] * (
            columns[: self.reach] < suffixes["context_size"][:, None]
        )
        return bucket_ids.astype(np.int64), suffixes, suffix_bytes, contexts

    def merge(self, runs: pa.Table) -> pa.Table:
        """Merge the runs of one bucket and return its duplicate spans and unresolved fragments."""
        packed_suffixes, run_offsets = flatten_texts(runs["suffixes"])
        suffixes = packed_suffixes.view(SUFFIX_DTYPE)
        tails = flatten_texts(runs["tails"])[0]
        context_tails = flatten_texts(runs["context_tails"])[0]
        contexts = front_decode(
            suffixes["context_shared"],
            suffixes["context_size"],
            context_tails,
            self.reach,
        )
        order, suffix_lcp = merge_runs(
            suffixes["shared"],
            suffixes["size"],
            tails,
            run_offsets // SUFFIX_DTYPE.itemsize,
        )
        is_duplicate, is_unresolved = self._judge(
            suffixes[order], suffix_lcp, contexts[order]
        )

        def build_span_table(
            window_mask: np.ndarray, surrounding_bytes: np.ndarray | None
        ) -> pa.Table:
            rows, edges = np.nonzero(
                np.diff(window_mask, axis=1, prepend=False, append=False)
            )
            rows, start_columns, sizes = (
                order[rows[::2]],
                edges[::2],
                edges[1::2] - edges[::2] + self.length - 1,
            )
            starts = suffixes["place"][rows] - self.reach + start_columns
            texts = pa.nulls(len(rows), pa.binary())
            if surrounding_bytes is not None:
                texts = to_byte_strings(
                    surrounding_bytes.ravel()[
                        expand_ranges(
                            rows * surrounding_bytes.shape[1] + start_columns, sizes
                        )
                    ],
                    sizes_to_offsets(sizes),
                )
            key_columns = {name: suffixes[name][rows] for name in DOC_KEY}
            return pa.table(
                {**key_columns, "start": starts, "end": starts + sizes, "bytes": texts}
            )

        if not is_unresolved.any():
            return build_span_table(is_duplicate, None)
        suffix_bytes = front_decode(
            suffixes["shared"], suffixes["size"], tails, self.length
        )
        return pa.concat_tables(
            [
                build_span_table(is_duplicate, None),
                build_span_table(
                    is_unresolved, np.hstack([contexts[:, ::-1], suffix_bytes])
                ),
            ]
        )

    def _judge(
        self, suffixes: np.ndarray, suffix_lcp: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the duplicate and the unresolved windows of sorted suffixes.

        Both have one row per suffix and one column per window start, beginning `reach` bytes before the anchor.
        """
        sizes = suffixes["size"]
        context_sizes = suffixes["context_size"]
        position_ranks = _rank_by_position(suffixes)
        context_order = argsort_by_keys(contexts, context_sizes)
        context_lcp = common_prefix_lengths(
            contexts[context_order], context_sizes[context_order]
        )
        context_ranks = np.argsort(context_order)

        def find_first_matches(
            rows: np.ndarray,
            min_suffix_lcp: np.ndarray | int,
            min_context_lcp: np.ndarray | int,
        ) -> np.ndarray:
            """Map each of `rows`, given in corpus order, to the first one that matches it at both LCP thresholds."""
            group_keys = (
                np.cumsum(suffix_lcp < min_suffix_lcp)[rows] << 32
                | np.cumsum(context_lcp < min_context_lcp)[context_ranks[rows]]
            )
            _, first_indices, group_ids = np.unique(
                group_keys, return_index=True, return_inverse=True
            )
            return rows[first_indices[group_ids]]

        anchor_offsets = np.arange(self.reach, -1, -1, dtype=np.int16)
        is_valid = (anchor_offsets <= context_sizes[:, None]) & (
            self.length - anchor_offsets <= sizes[:, None]
        )
        is_duplicate = np.zeros_like(is_valid)

        # Fast path: inside a long duplicate span, suffix and context match in full, resolving all their windows at once.
        position_order = np.argsort(position_ranks)
        first_matches = find_first_matches(
            position_order, sizes, context_sizes[context_order]
        )
        duplicates = position_order[
            position_ranks[first_matches] < position_ranks[position_order]
        ]
        originals = position_order[first_matches == position_order]
        is_duplicate[duplicates] = is_valid[duplicates]

        anchor_ids = np.cumsum(suffix_lcp < self.anchor)[originals]
        candidates = originals[np.bincount(anchor_ids)[anchor_ids] > 1]
        for column, anchor_offset in enumerate(anchor_offsets.tolist()):
            rows = candidates[is_valid[candidates, column]]
            is_duplicate[rows, column] = (
                position_ranks[
                    find_first_matches(rows, self.length - anchor_offset, anchor_offset)
                ]
                < position_ranks[rows]
            )

        is_unresolved = np.zeros_like(is_valid)
        salted_rows = originals[suffixes["salted"][originals]]
        is_unresolved[salted_rows] = is_valid[salted_rows] & ~is_duplicate[salted_rows]
        return is_duplicate, is_unresolved


def _rank_by_position(suffixes: np.ndarray) -> np.ndarray:
    """Return the dense rank of each suffix by its position in the corpus."""
    sort_keys = np.stack([suffixes[name] for name in ("place", "variant", "doc")])
    order = np.lexsort(sort_keys)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(sort_keys[:, order]).any(axis=0))
    return ranks


def _build_sorted_runs(
    bucket_ids: np.ndarray,
    suffixes: np.ndarray,
    suffix_bytes: np.ndarray,
    contexts: np.ndarray,
) -> pa.RecordBatch:
    """Sort suffixes and return one front-coded run for each non-empty bucket."""
    order = argsort_by_keys(bucket_ids, suffix_bytes, suffixes["size"])
    bucket_ids = bucket_ids[order]
    suffixes = suffixes[order]
    run_starts = find_run_starts(bucket_ids)
    run_offsets = np.append(run_starts, len(order))
    encoded_columns = {}
    for prefix, matrix in (("", suffix_bytes), ("context_", contexts)):
        sizes = suffixes[f"{prefix}size"]
        lcp, tails = front_encode(matrix[order], sizes, run_starts)
        suffixes[f"{prefix}shared"] = lcp
        encoded_columns[f"{prefix}tails"] = to_byte_strings(
            tails, sizes_to_offsets(sizes - lcp)[run_offsets]
        )
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_starts],
            "suffixes": to_byte_strings(suffixes, run_offsets),
            **encoded_columns,
        }
    )
