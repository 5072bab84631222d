"""Cross-document passage deduplication using a compacted word-level de Bruijn graph.

1. A k-mer of words is an edge from its first k - 1 words to its last k - 1. Consecutive k-mers that share an
   anchor (minimizer) form a run. K-mers whose anchor occurs in only one document are pruned.
2. If all runs of an anchor are identical they can't branch, so each is shuffled as one long edge. Otherwise each
   k-mer is a separate edge. Spark keeps the edges that occur in more than one document.
3. A self-join merges two edges at a node if their incoming and outgoing occurrences match exactly. The resulting
   nonbranching paths are contiguous in the first document that contains them, so no iteration is needed.
4. Every occurrence of a path is read back from its word offsets and verified against the path's source.

Counts use partial aggregation and skewed joins can be split, so a passage may occur in any fraction of the documents.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.arrays import lengths, to_list_array
from affinity.lineage import checkpoint
from affinity.llm.documents import (
    DOC_KEY,
    group_by_row,
    select_keyed_docs,
    make_text_udf,
    to_struct_array,
)
from affinity.llm.fingerprints import RollingHash, Stretches, mix64, find_minimizer_runs
from affinity.llm.spans import (
    SPANS_SCHEMA,
    remove_spans,
    flatten_spans,
    merge_spans,
    get_parent_indices,
    expand_ranges,
)
from affinity.llm.words import NON_SPACE, Words, find_vocabulary_indices
from affinity.operators.skew import join_lookup_table

# A verification failure indicates a hash collision, so the graph is rebuilt with the next seed.
HASH_SEEDS = range(3)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_size: int = 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly; windows are matched on the original input. Repeats
    within a document, or between rows with the same id, are kept. See :mod:`affinity.llm` for other edge cases.

    Returns each row's `doc_id`, `n_words`, `spans` (maximal removed word ranges) and remaining `text` with its
    formatting preserved. `anchor_size`, the number of words in an anchor, only affects performance.
    """
    duplicates = find_repeated_passages(docs, window, anchor_size).where(
        "doc > source.doc"
    )
    spans = duplicates.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    deduplicated = make_text_udf(
        _remove_word_spans, f"n_words bigint, spans {SPANS_SCHEMA}, text binary"
    )(F.col("text"), "spans")
    result = join_lookup_table(select_keyed_docs(docs), spans, DOC_KEY, "left").select(
        "doc_id", deduplicated.alias("cut")
    )
    return result.select(
        "doc_id",
        "cut.n_words",
        "cut.spans",
        F.col("cut.text").cast("string").alias("text"),
    )


def find_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_size: int = 20
) -> DataFrame:
    """Find all verified occurrences of nonbranching paths of at least `window` words shared between documents.

    Returns the document key, the word range `start` to `end`, and the path's first occurrence as `source`.
    """
    if window < 1 or anchor_size < 1:
        raise ValueError("window and anchor must be positive")
    keyed_docs = select_keyed_docs(docs)
    for seed in HASH_SEEDS:
        graph = _DeBruijnGraph(window, min(anchor_size, window), seed)
        edge_occurrences = checkpoint(_find_edge_occurrences(keyed_docs, graph))
        paths = checkpoint(
            _compact_paths(checkpoint(_find_repeated_edges(edge_occurrences, seed)))
        )
        passages = join_lookup_table(
            edge_occurrences.select(*DOC_KEY, "start", "label", "tail"),
            paths,
            ["label", "tail"],
        )
        with_digests = checkpoint(
            _attach_passage_digests(
                keyed_docs,
                passages.withColumn("end", F.expr(f"start + kmers + {window - 1}")),
            )
        )
        if (
            with_digests.select("source", "digest")
            .distinct()
            .groupBy("source")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return with_digests.drop("digest")
    raise RuntimeError("repeated passages failed verification with every seed")


@dataclass(frozen=True)
class _DeBruijnGraph:
    """Builds de Bruijn graph anchors and edges from each task's texts, using one hash seed."""

    window: int
    anchor: int
    seed: int

    def _stretches(self, texts: pa.Array) -> tuple[Words, RollingHash, Stretches]:
        words = Words(texts, NON_SPACE)
        rolling_hash = RollingHash(words.hashes(self.seed))
        return (
            words,
            rolling_hash,
            find_minimizer_runs(rolling_hash, words.bounds, self.window, self.anchor),
        )

    def _labels(self, rolling_hash: RollingHash, runs: Stretches) -> np.ndarray:
        return (
            rolling_hash.of(runs.starts, runs.sizes + self.window - 1)
            ^ mix64(runs.fingerprints)
        ).view(np.int64)

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return each minimizer run's anchor fingerprint and a label that hashes all its words."""
        _, rolling_hash, runs = self._stretches(texts)
        anchors = to_struct_array(
            fingerprint=runs.fingerprints, label=self._labels(rolling_hash, runs)
        )
        return group_by_row(runs.rows, anchors, len(texts))

    def edges(
        self, texts: pa.Array, shared_anchors: pa.Array, branching_anchors: pa.Array
    ) -> pa.Array:
        """Convert the runs at `shared_anchors` to edges, splitting those at `branching_anchors` into single k-mers."""
        words, rolling_hash, runs = self._stretches(texts)
        runs = runs.where(
            find_vocabulary_indices(
                pa.array(runs.fingerprints), shared_anchors.flatten()
            )
            >= 0
        )
        edge_counts = np.where(
            find_vocabulary_indices(
                pa.array(runs.fingerprints), branching_anchors.flatten()
            )
            >= 0,
            runs.sizes,
            1,
        )
        starts = expand_ranges(runs.starts, edge_counts)
        sizes = np.repeat(runs.sizes // edge_counts, edge_counts)
        runs = runs.where(get_parent_indices(edge_counts))._replace(
            starts=starts, sizes=sizes
        )
        edges = to_struct_array(
            start=starts - words.bounds[runs.rows],
            kmers=sizes,
            label=self._labels(rolling_hash, runs),
            head=rolling_hash.of(starts, self.window - 1).view(np.int64),
            tail=rolling_hash.of(starts + sizes, self.window - 1).view(np.int64),
        )
        return group_by_row(runs.rows, edges, len(texts))


def _find_edge_occurrences(keyed_docs: DataFrame, graph: _DeBruijnGraph) -> DataFrame:
    """Find all occurrences of potentially repeated edges, each spanning `kmers` k-mers from node `head` to node `tail`."""
    anchors_udf = make_text_udf(
        graph.anchors, "array<struct<fingerprint: bigint, label: bigint>>"
    )
    doc_anchors = checkpoint(
        keyed_docs.select(*DOC_KEY, anchors_udf(F.col("text")).alias("anchors"))
    )
    anchors = doc_anchors.select(*DOC_KEY, F.inline("anchors"))
    shared_anchors = (
        anchors.groupBy("fingerprint")
        .agg(
            (F.min("doc") < F.max("doc")).alias("shared"),
            (F.min("label") < F.max("label")).alias("forks"),
        )
        .where("shared")
    )
    anchors_by_variant = (
        join_lookup_table(
            anchors.select("variant", "fingerprint"), shared_anchors, "fingerprint"
        )
        .groupBy("variant")
        .agg(
            F.collect_set("fingerprint").alias("shared"),
            F.collect_set(F.when(F.col("forks"), F.col("fingerprint"))).alias(
                "forking"
            ),
        )
    )
    edge_schema = "struct<start: bigint, kmers: bigint, label: bigint, head: bigint, tail: bigint>"
    edges = make_text_udf(graph.edges, f"array<{edge_schema}>")(
        F.col("text"), "shared", "forking"
    )
    return join_lookup_table(
        keyed_docs, checkpoint(anchors_by_variant), "variant"
    ).select(*DOC_KEY, F.inline(edges))


def _find_repeated_edges(edge_occurrences: DataFrame, seed: int) -> DataFrame:
    """Find edges shared between documents, with their first occurrence and checksums of all start and end positions."""

    def checksum(position: Column) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *DOC_KEY, position).cast("decimal(20, 0)"))

    edges = edge_occurrences.groupBy("label", "head", "tail", "kmers").agg(
        F.min(F.struct(*DOC_KEY, "start")).alias("source"),
        F.max("doc").alias("last_doc"),
        checksum(F.col("start")).alias("at_head"),
        checksum(F.col("start") + F.col("kmers")).alias("at_tail"),
    )
    return edges.where("source.doc < last_doc").drop("last_doc")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Merge edges into maximal nonbranching paths, returning `source`, `kmers`, and the first edge's `label` and `tail`."""
    incoming_edges = edges.selectExpr(
        "tail AS head", "at_tail AS at_head", "true AS continues"
    )
    source_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        edges.join(incoming_edges, ["head", "at_head"], "left")
        .select(
            "source.*",
            "label",
            "tail",
            "kmers",
            F.col("continues").isNull().alias("opens"),
        )
        .withColumn(
            "path", F.max(F.when(F.col("opens"), F.col("start"))).over(source_window)
        )
        .groupBy(*DOC_KEY, "path")
        .agg(
            F.sum("kmers").alias("kmers"),
            *(F.min_by(name, "start").alias(name) for name in ("label", "tail")),
        )
        .select(
            F.struct(*DOC_KEY, F.col("path").alias("start")).alias("source"),
            "kmers",
            "label",
            "tail",
        )
    )


def _attach_passage_digests(keyed_docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a `digest` of the actual document words at each passage's offsets."""
    passages_by_doc = passages.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end", "source")).alias("passage")
    )
    digests = make_text_udf(_hash_passages, "array<binary>")(F.col("text"), "passage")
    with_digests = join_lookup_table(
        keyed_docs, checkpoint(passages_by_doc), DOC_KEY
    ).select(*DOC_KEY, "passage", digests.alias("digest"))
    return with_digests.select(
        *DOC_KEY, F.inline(F.arrays_zip("passage", "digest"))
    ).select(*DOC_KEY, "passage.*", "digest")


def _hash_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words = Words(texts, NON_SPACE)
    rows, starts, ends = flatten_spans(passages)
    ends = np.minimum(ends, words.counts[rows])
    byte_ranges = zip(
        words.starts[words.bounds[rows] + starts],
        words.ends[words.bounds[rows] + ends - 1],
    )
    normalised = (
        b" ".join(words.content[start:end].tobytes().split())
        for start, end in byte_ranges
    )
    return to_list_array(
        pa.array(
            [hashlib.sha256(passage).digest() for passage in normalised], pa.binary()
        ),
        lengths(passages),
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts, NON_SPACE)
    rows, starts, ends = merge_spans(*flatten_spans(spans))
    first_word = words.bounds[rows]
    first_byte = words.byte_bounds[rows]
    # Extend each removed span to include trailing whitespace up to the next word.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.content))[first_word + ends],
        words.byte_bounds[rows + 1],
    )
    return to_struct_array(
        n_words=words.counts,
        spans=group_by_row(rows, to_struct_array(start=starts, end=ends), len(texts)),
        text=remove_spans(
            texts,
            rows,
            words.starts[first_word + starts] - first_byte,
            byte_ends - first_byte,
        ),
    )
