"""Licence detection using a positional inverted index of the templates' rarest words.

Spark computes the document frequency of each template word. Only a template's highest-IDF words are indexed,
enough that any match must contain at least two of them. A document's words are looked up in the index, postings
that agree on the template's start position form a candidate, and its text and key phrases are then verified.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.documents import group_by_row, make_text_udf, to_struct_array
from affinity.llm.license_templates import BASE_PHRASES, TEMPLATES
from affinity.llm.spans import sizes_to_offsets, expand_ranges
from affinity.llm.words import ALPHANUMERIC, Words, distinct_pairs

FINDINGS_SCHEMA = (
    "array<struct<label: string, start: bigint, score: double, base: boolean>>"
)
# Number of words compared per batch when verifying candidates.
VERIFY_BATCH_WORDS = 1 << 20


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Scan the full text of each document for the base phrases and the (label, text) `templates`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A template matches
    if all its key phrases, and words making up at least `min_score` of its total IDF, occur within `slack` words
    of their expected positions. See :mod:`affinity.llm` for edge cases; each duplicate row counts towards the IDF.

    Returns `doc_id`, `n_words` and `findings` for each row. Findings are in text order, each with a `label`, a
    `start` word index, a `score` from 0 to 1 and a `base` phrase flag. They include every occurrence of a base
    phrase and the best match of each template, with ties broken by earliest position.
    """
    library = _TemplateLibrary(templates)
    index = _InvertedIndex(
        library, _compute_idf(docs, library.vocabulary), min_score, slack
    )
    scan = make_text_udf(index.scan, f"n_words bigint, findings {FINDINGS_SCHEMA}")(
        F.col("text")
    )
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), scan.alias("scan")
    ).select("doc_id", "scan.*")


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each word in `vocabulary`. Collects one count per word to the driver."""

    def get_distinct_word_ids(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        word_ids = words.ids_in(vocabulary)
        return group_by_row(
            *distinct_pairs(words.rows[word_ids >= 0], word_ids[word_ids >= 0]),
            len(texts),
        )

    # Append a sentinel id to every document to get the total document count in the same pass.
    doc_word_ids = F.array_append(
        make_text_udf(get_distinct_word_ids, "array<bigint>")(F.col("text")),
        F.lit(len(vocabulary)).cast("long"),
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for word_id, count in (
        docs.select(F.explode(doc_word_ids).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    ):
        doc_freqs[word_id] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


@dataclass(frozen=True)
class _Template:
    label: str
    words: np.ndarray
    key_phrases: list[slice]
    base: bool


class _TemplateLibrary:
    """Base phrases and templates encoded as word id sequences over a shared vocabulary."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        all_templates = [
            (label, f"{{{phrase}}}") for phrase, label in BASE_PHRASES.items()
        ] + list(templates)
        parts = [re.split("[{}]", text) for _, text in all_templates]
        words = Words(
            pa.array([part for template_parts in parts for part in template_parts]),
            ALPHANUMERIC,
            lower=True,
        )
        self.vocabulary = words.vocabulary
        self.templates = []
        for template_id, first_part in enumerate(
            sizes_to_offsets([len(template_parts) for template_parts in parts])[:-1]
        ):
            label, offsets = (
                all_templates[template_id][0],
                words.bounds[first_part : first_part + len(parts[template_id]) + 1],
            )
            phrases = [
                slice(start - offsets[0], end - offsets[0])
                for start, end in zip(offsets[1::2], offsets[2::2])
            ]
            if sum(phrase.stop - phrase.start for phrase in phrases) < 2:
                raise ValueError(
                    f"a template of {label} needs at least two words in key phrases"
                )
            word_ids = words.ids[offsets[0] : offsets[-1]]
            self.templates.append(
                _Template(label, word_ids, phrases, template_id < len(BASE_PHRASES))
            )


class _InvertedIndex:
    """Index mapping each rare template word to its (template, position) postings."""

    def __init__(
        self, library: _TemplateLibrary, idf: np.ndarray, min_score: float, slack: int
    ):
        self._vocabulary = library.vocabulary
        self._templates = library.templates
        self._idf = idf
        self._min_score = min_score
        self._slack = slack
        postings = [
            (template.words[position], template_id, position)
            for template_id, template in enumerate(self._templates)
            for position in self._rare_positions(template)
        ]
        word_ids, self._posted_templates, self._posted_positions = np.array(
            sorted(postings)
        ).T
        self._bounds = sizes_to_offsets(np.bincount(word_ids, minlength=len(idf)))

    def _rare_positions(self, template: _Template) -> np.ndarray:
        """Return the positions of the rarest words, enough that reaching the minimum score requires two of them."""
        order = np.argsort(-self._idf[template.words], kind="stable")
        weights = self._idf[template.words[order]]
        upper_bounds = weights.sum() - np.cumsum(weights) + weights[0]
        return order[
            : max(
                2, 1 + np.count_nonzero(upper_bounds >= self._min_score * weights.sum())
            )
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        word_ids = words.ids_in(self._vocabulary)
        template_ids, rows, starts = self._candidates(words, word_ids)
        scores = np.zeros(len(starts))
        for template_id in np.unique(template_ids):
            template, candidates = self._templates[template_id], np.flatnonzero(
                template_ids == template_id
            )
            for batch in np.array_split(
                candidates,
                1 + len(candidates) * len(template.words) // VERIFY_BATCH_WORDS,
            ):
                scores[batch] = self._verify(
                    template, words, word_ids, rows[batch], starts[batch]
                )
            if not template.base:
                ranked = candidates[np.lexsort((-scores[candidates], rows[candidates]))]
                scores[ranked[np.diff(rows[ranked], prepend=-1) == 0]] = 0

        order = np.lexsort((starts, rows))
        order = order[scores[order] > 0]
        findings = to_struct_array(
            label=pa.array([template.label for template in self._templates]).take(
                template_ids[order]
            ),
            start=np.maximum(starts[order], 0),
            score=scores[order],
            base=template_ids[order] < len(BASE_PHRASES),
        )
        return to_struct_array(
            n_words=words.counts,
            findings=group_by_row(rows[order], findings, len(texts)),
        )

    def _candidates(self, words: Words, word_ids: np.ndarray) -> np.ndarray:
        """Return the (template, row, start) candidates on which two postings agree to within the slack."""
        positions = np.flatnonzero(word_ids >= 0)
        counts = np.diff(self._bounds)[word_ids[positions]]
        postings = expand_ranges(self._bounds[word_ids[positions]], counts)
        positions = np.repeat(positions, counts)
        rows = words.rows[positions]
        starts = positions - words.bounds[rows] - self._posted_positions[postings]
        hits = np.stack([self._posted_templates[postings], rows, starts])
        hits = hits[:, np.lexsort(hits[::-1])]
        deltas = np.diff(hits)
        pair_indices = np.flatnonzero(
            ~deltas[:2].any(axis=0) & (deltas[2] <= self._slack)
        )
        return np.unique(
            hits[:, np.concatenate([pair_indices, pair_indices + 1])], axis=1
        )

    def _verify(
        self,
        template: _Template,
        words: Words,
        word_ids: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return each candidate's score, or 0 if it is below the minimum or a key phrase is missing."""
        slack = 0 if template.base else self._slack
        word_matched = np.zeros((len(starts), len(template.words)), bool)
        phrase_matched = np.zeros((len(template.key_phrases), len(starts)), bool)
        for shift in range(-slack, slack + 1):
            positions = starts[:, None] + shift + np.arange(len(template.words))
            in_bounds = (positions >= 0) & (positions < words.counts[rows, None])
            matches = in_bounds & (
                word_ids.take(positions + words.bounds[rows, None], mode="clip")
                == template.words
            )
            word_matched |= matches
            phrase_matched |= np.array(
                [matches[:, phrase].all(axis=1) for phrase in template.key_phrases]
            )
        weights = self._idf[template.words]
        scores = 1 - ~word_matched @ weights / weights.sum()
        return scores * (phrase_matched.all(axis=0) & (scores >= self._min_score))
