"""Toxicity classification by comparing compressed window sizes under a toxic and a non-toxic dictionary.

Toxic text consists mostly of neutral words, so independently trained dictionaries differ mainly by chance. Two
techniques remove that noise. First, words are encoded as 8-byte hashes before compression, so only whole words
match. Second, Spark trains both dictionaries from per-class counts: a word is exclusive to one dictionary only
if its frequency differs significantly between classes, and otherwise goes into both at the same position.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.lineage import checkpoint, checkpoint_and_count
from affinity.llm.documents import (
    group_by_row,
    clean_labels,
    make_text_udf,
    to_struct_array,
    row_struct,
    text_or_empty,
)
from affinity.llm.fingerprints import RollingHash, mix64
from affinity.llm.spans import sizes_to_offsets, get_parent_indices
from affinity.llm.words import ALPHANUMERIC, Words
from affinity.operators.skew import join_lookup_table, with_join_hint, top_k_per_group

WINDOW_WORDS = 40
# Zero padding after each window; zstandard would store a window uncompressed if the total saving were too small.
PADDING_WORDS = 4
# CUSUM drift: bytes a window must save to extend a toxic span, so isolated words in a long text don't accumulate.
DRIFT = 1
FOLDS = 4
# A word is class-specific if a G-test is significant at p = 0.001, its rate in that class is at least RATE_RATIO
# times its rate in the other, and it occurs in at least PREVALENCE of the class's documents.
SIGNIFICANCE = 10.83
RATE_RATIO = 6
PREVALENCE = 0.003
WORD_CONTEXTS_SCHEMA = (
    "family bigint, uses array<struct<word: bigint, context: bigint>>"
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=6, search_log=4
        )
        contents = (bytes(8) + content for content in (self.toxic, self.ordinary))
        dictionaries = (
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in contents
        )
        return [
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
            for dictionary in dictionaries
        ]

    def peak_saving(self, windows: np.ndarray) -> int:
        """Return the peak bytes saved by the toxic vs. the non-toxic dictionary over consecutive windows, net of drift."""
        compress_toxic, compress_non_toxic = (
            compressor.compress for compressor in self._compressors
        )
        max_saving = running_saving = 0
        for window in windows:
            running_saving = max(
                0,
                running_saving
                + len(compress_non_toxic(window))
                - len(compress_toxic(window))
                - DRIFT,
            )
            max_saving = max(max_saving, running_saving)
        return max_saving


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and logistic regression `weights` (bias, saving, length) that map bytes saved to a probability."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, float, float]

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null is treated as empty."""

        def score_block(texts: pa.Array) -> pa.Array:
            hashed_texts = _HashedTexts(texts)
            savings = np.array(
                [
                    self.dictionaries.peak_saving(windows)
                    for windows in hashed_texts.windows()
                ]
            )
            return pa.array(
                _sigmoid(
                    _build_features(
                        _log_quantize(savings), _log_quantize(hashed_texts.words.counts)
                    )
                    @ self.weights
                )
            )

        return make_text_udf(score_block, "double")(F.make_valid_utf8(text))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 5_000, max_words: int = 1_000
) -> ToxicityModel:
    """Train on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1), using only their text for features.

    The dictionaries are built from at most `sample_size` labelled ids per class. Each holds up to `max_words`
    shared words and as many class-specific ones. The threshold is calibrated on all labelled documents, each
    scored out of fold with dictionaries trained on neither that document nor its near-duplicates.

    Null ids and labels are ignored, and an id with both labels is treated as toxic. If the training set is empty
    or has no toxic examples, every text scores below 0.5.
    """
    valid_labels, n_labels = checkpoint_and_count(
        clean_labels(labels, "toxic").join(docs.select("doc_id").distinct(), "doc_id")
    )
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    class_dfs = (valid_labels.where(F.col("toxic") == label) for label in (0, 1))
    non_toxic_sample, toxic_sample = (
        df.orderBy(F.xxhash64("doc_id")).limit(sample_size) for df in class_dfs
    )
    dictionaries = _train_dictionaries(
        join_lookup_table(
            texts,
            with_join_hint(non_toxic_sample.union(toxic_sample), 8 * sample_size),
            "doc_id",
        ),
        max_words,
    )

    def compute_out_of_fold_features(block: pa.Array) -> pa.Array:
        hashed_texts = _HashedTexts(block)
        savings = [
            dictionaries[cluster_id % FOLDS].peak_saving(windows)
            for cluster_id, windows in zip(
                hashed_texts.families(), hashed_texts.windows()
            )
        ]
        return to_struct_array(
            saving=_log_quantize(np.array(savings)),
            length=_log_quantize(hashed_texts.words.counts),
        )

    features = make_text_udf(
        compute_out_of_fold_features, "saving double, length double"
    )(F.col("text")).alias("grades")
    examples = join_lookup_table(
        texts, with_join_hint(valid_labels, 4 * n_labels), "doc_id"
    ).select("toxic", features)
    bins = (
        examples.groupBy("grades.saving", "grades.length")
        .agg(F.sum("toxic"), F.count("*"))
        .collect()
    )
    return ToxicityModel(
        dictionaries[FOLDS], _calibrate(np.array(sorted(bins), float).reshape(-1, 4))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row. See :mod:`affinity.llm` for edge cases."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        model.score(text_or_empty()).alias("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score strictly below `threshold`, unchanged."""
    scored_docs = docs.select(row_struct(), model.score(text_or_empty()).alias("score"))
    return scored_docs.where(F.col("score") < threshold).select("row.*")


class _HashedTexts:
    """A block of texts with each lowercased word encoded as its hash."""

    def __init__(self, texts: pa.Array):
        self.words = Words(pc.utf8_lower(texts.cast(pa.string())), ALPHANUMERIC)
        self.codes = self.words.hashes()

    def windows(self) -> list[np.ndarray]:
        """Return each text's word hashes as a zero-padded byte matrix with one row per window."""
        window_offsets = sizes_to_offsets(-(-self.words.counts // WINDOW_WORDS))
        window_indices, positions = np.divmod(
            np.arange(len(self.words)) - self.words.bounds[self.words.rows],
            WINDOW_WORDS,
        )
        windows = np.zeros((window_offsets[-1], WINDOW_WORDS + PADDING_WORDS), "<u8")
        windows[window_offsets[self.words.rows] + window_indices, positions] = (
            self.codes
        )
        return np.split(windows.view(np.uint8), window_offsets[1:-1])

    def families(self) -> np.ndarray:
        """Return a cluster id per text, derived from its word-trigram MinHash so near-duplicates likely share it."""
        rows, starts, sizes = self.words.windows(3, keep_short=True)
        min_hashes = np.full(len(self.words.counts), 2**64 - 1, np.uint64)
        np.minimum.at(min_hashes, rows, RollingHash(self.codes).of(starts, sizes))
        return (mix64(min_hashes) >> 1).astype(np.int64)

    def uses(self) -> pa.Array:
        """Return each text's cluster id (`family`) and distinct words, with a context hash of each first occurrence."""
        _, first_indices = np.unique(
            self.words.rows << 32 | self.words.ids, return_index=True
        )
        rows = self.words.rows[first_indices]
        starts = np.maximum(first_indices - 1, self.words.bounds[rows])
        ends = np.minimum(first_indices + 2, self.words.bounds[rows + 1])
        context_hashes = RollingHash(self.codes).of(starts, ends - starts)
        occurrences = to_struct_array(
            word=self.codes[first_indices].view(np.int64),
            context=context_hashes.view(np.int64),
        )
        return to_struct_array(
            family=self.families(),
            uses=group_by_row(rows, occurrences, len(self.words.counts)),
        )


def _train_dictionaries(
    examples: DataFrame, max_words: int
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    word_contexts = make_text_udf(
        lambda texts: _HashedTexts(texts).uses(), WORD_CONTEXTS_SCHEMA
    )(F.col("text"))
    occurrences = examples.select("toxic", word_contexts.alias("own")).select(
        "toxic", "own.family", F.inline("own.uses")
    )
    # Count a word once per context and cluster, so duplicates of a text can't inflate its word frequencies.
    distinct_occurrences = (
        occurrences.groupBy("word", "toxic", "context")
        .agg(F.min("family").alias("family"))
        .drop("context")
        .distinct()
    )
    distinct_occurrences = checkpoint(
        distinct_occurrences.withColumn("fold", F.col("family") % FOLDS)
    )

    totals = np.zeros((FOLDS + 1, 2, 2))
    fold_counts = distinct_occurrences.groupBy("fold", "toxic").agg(
        F.count("*"), F.count_distinct("family")
    )
    for fold, label, *counts in fold_counts.collect():
        totals[np.arange(FOLDS + 1) != fold, label] += counts

    def get_total(label: int, metric_index: int) -> Column:
        return F.lit(np.maximum(totals[:, label, metric_index], 1).tolist())[
            F.col("model")
        ]

    observed = F.col("in_ordinary"), F.col("in_toxic")
    rates = [observed[label] / get_total(label, 0) for label in (0, 1)]
    pooled_rate = (observed[0] + observed[1]) / (get_total(0, 0) + get_total(1, 0))
    g_statistic = 2 * sum(
        F.coalesce(observed[label] * F.log(rates[label] / pooled_rate), F.lit(0))
        for label in (0, 1)
    )

    def is_class_specific(label: int) -> Column:
        is_frequent = observed[label] >= PREVALENCE * get_total(label, 1)
        return (
            (g_statistic >= SIGNIFICANCE)
            & (rates[label] >= RATE_RATIO * rates[1 - label])
            & is_frequent
        )

    counts = (
        distinct_occurrences.groupBy("word", "fold")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_ordinary"),
        )
        .withColumn("model", F.explode(F.lit(list(range(FOLDS + 1)))))
        .where("model != fold")
        .groupBy("model", "word")
        .agg(*(F.sum(name).alias(name) for name in ("in_toxic", "in_ordinary")))
        .withColumn(
            "owner",
            F.when(is_class_specific(1), "toxic")
            .when(is_class_specific(0), "ordinary")
            .otherwise("both"),
        )
    )
    top_words = top_k_per_group(
        counts,
        ["model", "owner"],
        [(observed[0] + observed[1]).desc(), "word"],
        max_words,
    ).toArrow()
    top_words = top_words.sort_by([("rank_pos", "descending")])

    def serialize_words(model_index: int, word_class: str) -> bytes:
        mask = (np.asarray(top_words["model"]) == model_index) & (
            np.asarray(top_words["owner"]) == word_class
        )
        return np.asarray(top_words["word"], "<i8")[mask].tobytes()

    return [
        CompressionDictionaries(
            *(
                serialize_words(model_index, word_class)
                + serialize_words(model_index, "both")
                for word_class in ("toxic", "ordinary")
            )
        )
        for model_index in range(FOLDS + 1)
    ]


def _log_quantize(counts: np.ndarray) -> np.ndarray:
    """Round ``log1p(counts)`` to the nearest 0.25, which limits the number of bins collected for calibration."""
    return np.round(4 * np.log1p(counts)) / 4


def _build_features(savings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # Length only discounts a positive saving; it never makes a text toxic by itself.
    return np.column_stack([np.ones(len(savings)), savings, lengths * (savings > 0)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(bins: np.ndarray, l2_penalty: float = 0.1) -> tuple[float, float, float]:
    """Fit a logistic regression by Newton's method to bins of (saving, length, toxic count, total count)."""
    features = _build_features(bins[:, 0], bins[:, 1])
    toxic_counts = bins[:, 2]
    total_counts = bins[:, 3]
    prior = np.array([-3.0, 0.0, 0.0])
    weights = np.zeros(3)
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (
            toxic_counts - total_counts * probabilities
        ) - l2_penalty * (weights - prior)
        hessian = features.T * (
            total_counts * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return tuple(weights.tolist())
