"""Redaction of personal data and the terms that reveal it (based on Sánchez and Batet's C-sanitisation).

Identifiers are the protected entities. Masking one is not enough if another term in the text, such as a surname,
occurs almost exclusively with that entity. With probabilities estimated from corpus-wide document frequencies,

    disclosure(entity, term) = PMI(entity, term) / information content of the entity

is 0 for a term that is independent of the entity and 1 for a term that implies it.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from affinity.functions.arrays import lengths, find_run_starts, values
from affinity.lineage import checkpoint, checkpoint_measured
from affinity.llm.documents import (
    BLOCK_BYTES,
    iter_blocks,
    group_by_row,
    make_text_udf,
    to_struct_array,
    row_struct,
    text_or_empty,
)
from affinity.llm.fingerprints import mix64
from affinity.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from affinity.llm.spans import sizes_to_offsets, get_parent_indices, expand_ranges
from affinity.llm.words import (
    ALPHANUMERIC,
    Words,
    distinct_pairs,
    find_vocabulary_indices,
)
from affinity.operators.skew import join_lookup_table, with_join_hint

SPAN_KINDS = (*IDENTIFIER_KINDS, "generalised", "removed")
GENERALISED = len(IDENTIFIER_KINDS)
REMOVED = len(IDENTIFIER_KINDS) + 1
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
COOCCURRENCES_SCHEMA = "content bigint, entity bigint, term bigint, context bigint"
TERM_COUNT_BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class SanitisationPolicy:
    """Thresholds and replacement rules for terms that reveal an entity.

    A term anywhere in the same text as an entity is generalised when its disclosure reaches `generalise_at`, and
    removed when it reaches `remove_at`. Generalising replaces it with its entry in `broader` (lower-case keys),
    falling back to a placeholder for its word shape.

    The entity-term pair must occur in at least `min_contexts` distinct contexts, to avoid false positives from chance
    or duplicated text. A context is the words within `reach` of the entity. For a more distant term, it extends to
    `reach` words beyond that term.
    """

    reach: int = 8
    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_contexts: int = 3
    broader: Mapping[str, str] = field(default_factory=dict)


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy | None = None
) -> DataFrame:
    """Find identifiers and all occurrences of terms that reveal an identifier in the same document.

    Disclosure thresholds are inclusive. Duplicate rows each count towards the probabilities; see
    :mod:`affinity.llm` for other edge cases.

    Returns each row's `doc_id`, `spans` (`kind`, `start`, `end` in code points, ordered by :data:`SPAN_KINDS` and
    then start) and `text` with the spans replaced by placeholders. Overlapping spans share one placeholder.
    """
    text = F.coalesce("changed", text_or_empty("row.text")).alias("text")
    return _sanitise_rows(docs, policy or SanitisationPolicy()).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "spans", text
    )


def sanitise(docs: DataFrame, policy: SanitisationPolicy | None = None) -> DataFrame:
    """Return all rows of `docs`, redacting `text` as in :func:`find_personal_data` and updating `n_chars` on redacted rows."""
    updated = F.col("row").withField("text", F.col("changed"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("changed").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("changed").isNull(), F.col("row")).otherwise(updated)
    return (
        _sanitise_rows(docs, policy or SanitisationPolicy())
        .select(row.alias("row"))
        .select("row.*")
    )


def _sanitise_rows(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    text = F.make_valid_utf8(text_or_empty("row.text"))
    hashed_docs = docs.select(row_struct()).withColumn(
        "content", F.xxhash64("row.text")
    )
    revealing_terms = _find_revealing_terms(
        hashed_docs.select("content", text.alias("text")), policy
    )
    revealing_terms, stats = checkpoint_measured(
        revealing_terms, values="sum(4 * size(terms) + 8)"
    )
    redact_udf = make_text_udf(
        lambda texts, terms: _redact_texts(texts, terms, policy),
        f"spans {SPANS_SCHEMA}, changed string",
    )
    joined = join_lookup_table(
        hashed_docs,
        with_join_hint(revealing_terms, stats["values"] or 0),
        "content",
        "left",
    )
    return joined.select("row", redact_udf(text, "terms").alias("new")).select(
        "row", "new.*"
    )


def _find_revealing_terms(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """For each `content` hash, return the `terms` that reach a disclosure threshold for one of its entities."""
    corpus_stats = Observation()
    entities_udf = make_text_udf(_extract_entities, "array<bigint>")
    observed_texts = texts.observe(corpus_stats, F.count("*").alias("size"))
    mentions = checkpoint(
        observed_texts.select(
            "content", F.explode(entities_udf(F.col("text"))).alias("entity")
        )
    )

    # Each text contributes at most one context per pair, so prune entities with fewer than `min_contexts` distinct texts.
    entity_counts = checkpoint(
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.count_distinct("content").alias("contents"),
        )
        .where(F.col("contents") >= policy.min_contexts)
    )
    pair_counts = (
        _build_cooccurrences(texts, mentions, entity_counts, policy.reach)
        .groupBy("entity", "term")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("context").alias("contexts"),
        )
        .where(F.col("contexts") >= policy.min_contexts)
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "term bigint, documents bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )

    information_content = F.log(corpus_stats.get["size"] / F.col("with_entity"))
    disclosure = F.try_divide(
        information_content + F.log(F.col("together") / F.col("with_term")),
        information_content,
    )
    scored = join_lookup_table(
        join_lookup_table(pair_counts, entity_counts, "entity"), term_counts, "term"
    ).withColumn("level", disclosure)
    risky_pairs = checkpoint(
        scored.where(F.col("level") >= min(policy.generalise_at, policy.remove_at))
    )
    # Joining on entity alone would fan out all terms of a common entity to every text that mentions it.
    return (
        join_lookup_table(
            _build_cooccurrences(texts, mentions, risky_pairs, policy.reach),
            risky_pairs,
            ["entity", "term"],
        )
        .groupBy("content")
        .agg(
            F.sort_array(F.collect_set(F.struct("level", "term")), asc=False).alias(
                "terms"
            )
        )
    )


def _build_cooccurrences(
    texts: DataFrame, mentions: DataFrame, target_entities: DataFrame, reach: int
) -> DataFrame:
    """For each row of `texts`, return its distinct entity-term pairs and their `context`, limited to `target_entities`."""
    text_entities = join_lookup_table(
        mentions, target_entities.select("entity").distinct(), "entity", "left_semi"
    )
    text_entities = text_entities.groupBy("content").agg(
        F.collect_set("entity").alias("entities")
    )
    text_entities, stats = checkpoint_measured(
        text_entities, values="sum(size(entities) + 8)"
    )
    matched_texts = join_lookup_table(
        texts, with_join_hint(text_entities, stats["values"] or 0), "content"
    )
    matched_texts = matched_texts.withColumn("text", F.col("text").cast("binary"))
    return matched_texts.mapInArrow(
        lambda batches: _iter_entity_term_pairs(batches, reach), COOCCURRENCES_SCHEMA
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency within each block of texts."""
    for batch in batches:
        for block in iter_blocks(batch["text"], TERM_COUNT_BLOCK_BYTES):
            words = Words(batch["text"][block], ALPHANUMERIC, lower=True)
            doc_frequencies = np.bincount(distinct_pairs(words.rows, words.ids)[1])
            yield pa.record_batch(
                {
                    "term": words.vocabulary_hashes().view(np.int64),
                    "documents": doc_frequencies,
                }
            )


class _IdentifierMatches:
    """Identifier matches in a block of texts, plus the words of the matching texts (row indices in `holders`)."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.to_pylist()
        matches = [
            (row, kind, start, end, _hash_entity(kind, value))
            for row, text in enumerate(self.texts)
            for kind, start, end, value in find_identifiers(text)
        ]
        rows, self.kinds, starts, ends, self.entities = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        self.holders, self.rows = np.unique(rows, return_inverse=True)
        self.words = Words(texts.take(self.holders), ALPHANUMERIC, lower=True)
        self.terms = self.words.hashes().view(np.int64)
        self.starts, self.ends = (
            starts + self.words.byte_bounds[self.rows],
            ends + self.words.byte_bounds[self.rows],
        )
        self.first_words = np.searchsorted(self.words.ends, self.starts, "right")
        self.end_words = np.searchsorted(self.words.starts, self.ends)
        self.outside = np.ones(len(self.words), bool)
        self.outside[
            expand_ranges(self.first_words, self.end_words - self.first_words)
        ] = False


def _extract_entities(texts: pa.Array) -> pa.Array:
    """Return the distinct entity hashes of each text."""
    entity_sets = (
        {_hash_entity(kind, value) for kind, _, _, value in find_identifiers(text)}
        for text in texts.to_pylist()
    )
    return pa.array(
        [sorted(entities) for entities in entity_sets], pa.list_(pa.int64())
    )


def _hash_entity(kind: int, value: bytes) -> int:
    return xxhash.xxh3_64_intdigest(value, kind) >> 1


def _iter_entity_term_pairs(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of :func:`_build_cooccurrences`, one record batch per text and entity."""
    for batch in batches:
        for block in (batch[rows] for rows in iter_blocks(batch["text"], BLOCK_BYTES)):
            matches = _IdentifierMatches(block["text"])
            for row, record in enumerate(
                block.select(["content", "entities"]).take(matches.holders).to_pylist()
            ):
                for entity, terms, contexts in _iter_term_contexts(
                    matches, row, record["entities"], reach
                ):
                    content_hashes, entities = (
                        np.full(len(terms), key, np.int64)
                        for key in (record["content"], entity)
                    )
                    yield pa.record_batch(
                        {
                            "content": content_hashes,
                            "entity": entities,
                            "term": terms,
                            "context": contexts,
                        }
                    )


def _iter_term_contexts(
    matches: _IdentifierMatches, row: int, entities: list[int], reach: int
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Yield each of a text's `entities` with the text's distinct terms and a context hash for each entity-term pair.

    Uses the term's first occurrence within `reach` of the entity, falling back to its first occurrence anywhere.
    A term that occurs only inside identifiers is still included, as in :func:`_count_document_frequencies`, but has
    a null context.
    """
    first_word, end_word = matches.words.bounds[row : row + 2]
    terms = matches.terms[first_word:end_word]
    outside_identifier = matches.outside[first_word:end_word]
    n_words = end_word - first_word
    positions = np.arange(n_words)
    order = np.argsort(terms)
    prefix_sums = sizes_to_offsets(terms * outside_identifier)
    run_starts = find_run_starts(terms[order])
    match_indices = np.arange(*np.searchsorted(matches.rows, [row, row + 1]))
    for entity in entities:
        mentions = match_indices[matches.entities[match_indices] == entity]
        starts = matches.first_words[mentions] - first_word - reach
        ends = matches.end_words[mentions] - first_word + reach
        # Assign each position to the first mention whose context window ends after it, falling back to the last mention.
        mention_indices = np.searchsorted(ends[:-1], positions, "right")
        before_window = positions < starts[mention_indices]
        after_window = positions >= ends[mention_indices]
        starts = np.where(
            before_window, positions - reach, starts[mention_indices]
        ).clip(0, n_words)
        ends = np.where(
            after_window, positions + 1 + reach, ends[mention_indices]
        ).clip(0, n_words)
        rank = np.where(outside_identifier, before_window | after_window, 2)
        best = (
            np.minimum.reduceat((rank * n_words + positions)[order], run_starts)
            % n_words
        )
        yield entity, terms[best], pa.array(
            prefix_sums[ends[best]] - prefix_sums[starts[best]],
            mask=~outside_identifier[best],
        )


def _redact_texts(
    texts: pa.Array, revealing_terms: pa.Array, policy: SanitisationPolicy
) -> pa.Array:
    """Return the spans and redacted text for each input text. The redacted text is null if there are no spans."""
    matches = _IdentifierMatches(texts)
    words = matches.words
    term_keys = mix64(get_parent_indices(lengths(revealing_terms))).view(
        np.int64
    ) ^ values(revealing_terms, "term")
    term_indices = find_vocabulary_indices(
        pa.array(mix64(matches.holders[words.rows]).view(np.int64) ^ matches.terms),
        pa.array(term_keys),
    )
    hits = np.flatnonzero((term_indices >= 0) & matches.outside)
    term_kinds = np.where(
        values(revealing_terms, "level")[term_indices[hits]] >= policy.remove_at,
        REMOVED,
        GENERALISED,
    )

    identifier_spans = [matches.rows, matches.kinds, matches.starts, matches.ends]
    spans = np.hstack(
        [
            identifier_spans,
            [words.rows[hits], term_kinds, words.starts[hits], words.ends[hits]],
        ]
    )
    rows, kinds, starts, ends = spans = spans[:, np.lexsort(spans[::-1])]
    redacted = [None] * len(texts)
    for row_spans in (
        np.split(spans, np.flatnonzero(np.diff(rows)) + 1, axis=1) if len(rows) else ()
    ):
        row = matches.holders[row_spans[0, 0]]
        offset = words.byte_bounds[row_spans[0, 0]]
        redacted[row] = _replace(
            matches.texts[row],
            zip(row_spans[2] - offset, row_spans[3] - offset, row_spans[1]),
            policy,
        )

    continuation_offsets = np.flatnonzero(words.content & 0xC0 == 0x80)
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (words.byte_bounds[rows], starts, ends)
    )
    char_spans = to_struct_array(
        kind=pa.array(SPAN_KINDS).take(kinds),
        start=start - text_start,
        end=end - text_start,
    )
    return to_struct_array(
        spans=group_by_row(matches.holders[rows], char_spans, len(texts)),
        changed=pa.array(redacted, pa.string()),
    )


def _replace(
    text: bytes, spans: Iterable[tuple[int, int, int]], policy: SanitisationPolicy
) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted(spans):
        if start >= cursor:
            placeholder = f"[{SPAN_KINDS[kind].upper()}]"
            if kind == GENERALISED:
                term = text[start:end].decode()
                shape = (
                    "[NUMBER]"
                    if term.isdigit()
                    else "[NAME]" if term[0].isupper() else "[WORD]"
                )
                placeholder = policy.broader.get(term.lower(), shape)
            parts += text[cursor:start].decode(), placeholder
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:].decode()
