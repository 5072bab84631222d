"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule has a nominal threshold, and a document's severity is its largest metric-to-threshold ratio. Labelled
documents are used to calibrate a severity cutoff for each stratum. The cutoff scales all thresholds together, so the
guarantee covers the union of the rules and needs few labels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.lineage import checkpoint, checkpoint_measured
from affinity.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from affinity.llm.documents import (
    select_keyed_docs,
    clean_labels,
    make_text_udf,
    to_struct_array,
)
from affinity.llm.fingerprints import RollingHash, mix64
from affinity.llm.spans import merge_spans
from affinity.llm.words import NON_SPACE, Words, distinct_pairs, find_vocabulary_indices
from affinity.operators.skew import join_lookup_table

# Rule name -> (metric SQL expression, nominal threshold). `n_echoes` counts words equal to the previous word.
QUALITY_RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", 0.05),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.3),
    "non_letters": ("try_divide(n_non_letters, word_chars)", 0.5),
    "duplicate_lines": ("try_divide(n_dup_lines, n_lines)", 0.5),
    "echoes": ("try_divide(n_echoes, n_words)", 0.25),
    "long_words": ("try_divide(word_chars, n_words)", 15.0),
    "short_words": ("try_divide(n_words, word_chars)", 0.5),
}
# Candidate cutoffs are spaced at 1 / STEPS of the nominal thresholds, up to MOST_LENIENT steps.
STEPS, MOST_LENIENT = 50, 500
CUTOFFS_SCHEMA = "pool string, cutoff double, n_good bigint, n_good_rejected bigint, risk_bound double"

NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
BYTE_CLASS_MASKS = {
    "n_symbols": bytes(byte in b"#*$%&|<>" for byte in range(256)),
    "n_capitals": bytes(bytes([byte]).isupper() for byte in range(256)),
    "n_non_letters": bytes(
        byte < 0x80 and NON_SPACE[byte] and not bytes([byte]).isalpha()
        for byte in range(256)
    ),
    "word_chars": bytes(NON_SPACE[byte] and byte & 0xC0 != 0x80 for byte in range(256)),
}
COUNT_COLUMNS = (
    "n_words",
    *BYTE_CLASS_MASKS,
    "n_lines",
    "n_dup_lines",
    "n_echoes",
    "n_repeat_words",
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each document, using cutoffs from :func:`calibrate_cutoffs`.

    A document is `base_failed`, and never kept, if it has under 10 words or over a fifth of them are in repeated
    5-word windows; this includes null and empty texts. Other documents are kept unless their severity exceeds their
    stratum's `cutoff`. Ties are kept, as are documents in strata with no calibrated cutoff. See :mod:`affinity.llm`
    for other edge cases.
    """
    metrics = checkpoint(measure_quality(docs, stratum))
    with_cutoffs = join_lookup_table(
        metrics, calibrate_cutoffs(metrics, labels, risk, error), "stratum", "left"
    )
    is_kept = F.expr("NOT base_failed AND coalesce(severity <= cutoff, true)").alias(
        "kept"
    )
    return with_cutoffs.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept,
        "stratum",
        "rule",
        "severity",
        "cutoff",
        "risk_bound",
    )


def measure_quality(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's :data:`COUNT_COLUMNS`, `base_failed` flag, and worst-scoring `rule` with its `severity`."""
    counts_udf = make_text_udf(
        _counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    with_counts = select_keyed_docs(
        docs, F.col(stratum).cast("string").alias("stratum")
    ).withColumn("counts", counts_udf(F.col("text")))

    def score_rule(rule: str) -> Column:
        metric_expr, threshold = QUALITY_RULES[rule]
        severity = (
            F.ceil(F.coalesce(F.expr(metric_expr), F.lit(0)) / threshold * STEPS)
            / STEPS
        )
        return F.struct(severity.alias("severity"), F.lit(rule).alias("rule"))

    return (
        with_counts.select("doc_id", "variant", "stratum", "counts.*")
        .withColumn("worst", F.greatest(*map(score_rule, QUALITY_RULES)))
        .selectExpr(
            "*",
            "worst.*",
            "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        )
        .drop("worst")
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Select each stratum's `cutoff` from all labelled documents (`doc_id`, `quality` 0 or 1) that pass the base rules.

    With probability 1 - `error`, no cutoff rejects more than `risk` of its stratum's good documents. The error is
    split across strata (Bonferroni correction). Within a stratum, cutoffs are tested from lenient to strict until an
    exact binomial test fails (fixed-sequence testing). The passing cutoff with the fewest misclassifications is selected.

    Null is treated as its own stratum. Strata with too few labels for any guarantee are `pooled` and calibrated
    together; strata without labels are omitted. Null labels are ignored. Duplicate texts count once, and are treated
    as good if any copy is labelled good.
    """
    if not (0 < risk < 1 and 0 < error < 1):
        raise ValueError("risk and error must lie between 0 and 1")
    examples = (
        join_lookup_table(
            metrics.where("NOT base_failed"), clean_labels(labels, "quality"), "doc_id"
        )
        .groupBy("stratum", "variant", "severity")
        .agg(F.max("quality").alias("good"))
    )
    step = F.least(
        F.round(F.col("severity") * STEPS).cast("long"), F.lit(MOST_LENIENT + 1)
    ).alias("step")
    label_counts = F.sum("good").alias("good"), F.sum("bad").alias("bad")
    histogram = checkpoint(
        examples.withColumn("bad", 1 - F.col("good"))
        .groupBy("stratum", step)
        .agg(*label_counts)
    )

    strata, stats = checkpoint_measured(
        histogram.groupBy("stratum").agg(F.sum("good").alias("size")), total="count(*)"
    )
    stratum_error = error / max(1, stats["total"])
    is_pooled = F.pow(1 - risk, "size") > stratum_error
    pool_key = F.when(~is_pooled, F.to_json(F.array("stratum")))
    pools = strata.select("stratum", is_pooled.alias("pooled"), pool_key.alias("pool"))
    by_pool = (
        join_lookup_table(histogram, pools, "stratum")
        .groupBy("pool", "step")
        .agg(*label_counts)
        .groupBy("pool")
    )
    cutoffs = by_pool.applyInArrow(
        lambda counts: _select_cutoff(counts, risk, stratum_error), CUTOFFS_SCHEMA
    )
    return join_lookup_table(pools, cutoffs, "pool").drop("pool")


def _select_cutoff(histogram: pa.Table, risk: float, error: float) -> pa.Table:
    steps = np.asarray(histogram["step"])
    good_counts, bad_counts = (
        np.bincount(steps, histogram[name], MOST_LENIENT + 2).astype(np.int64)
        for name in ("good", "bad")
    )
    n_good = int(good_counts.sum())
    false_rejects = (n_good - np.cumsum(good_counts)).tolist()
    false_accepts = np.cumsum(bad_counts).tolist()
    strictest_step = MOST_LENIENT + 1
    while (
        strictest_step
        and binomial_cdf(false_rejects[strictest_step - 1], n_good, risk) <= error
    ):
        strictest_step -= 1

    cutoff, n_good_rejected, risk_bound = None, 0, 0.0
    if valid_steps := range(strictest_step, MOST_LENIENT + 1):
        best = min(
            valid_steps,
            key=lambda step: (
                false_rejects[step] + false_accepts[step],
                abs(step - STEPS),
            ),
        )
        cutoff = best / STEPS
        n_good_rejected = false_rejects[best]
        risk_bound = clopper_pearson_upper_bound(false_rejects[best], n_good, error)
    stats = {
        "n_good": [n_good],
        "n_good_rejected": [n_good_rejected],
        "risk_bound": [risk_bound],
    }
    return pa.table(
        {
            "pool": histogram["pool"][:1],
            "cutoff": pa.array([cutoff], pa.float64()),
            **stats,
        }
    )


def _counts(texts: pa.Array) -> pa.Array:
    words = Words(texts, NON_SPACE)
    lines = Words(texts, NON_NEWLINE)
    raw_bytes = words.content.tobytes()
    is_non_empty = np.diff(words.byte_bounds) > 0
    counts = {"n_words": words.counts}
    for name, byte_mask in BYTE_CLASS_MASKS.items():
        flags = np.frombuffer(raw_bytes.translate(byte_mask) + b"\0", np.uint8)
        counts[name] = (
            np.add.reduceat(flags, words.byte_bounds[:-1], dtype=np.uint32).astype(
                np.int64
            )
            * is_non_empty
        )

    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    distinct_line_rows, _ = distinct_pairs(lines.rows[has_words], lines.ids[has_words])
    counts["n_lines"] = np.bincount(lines.rows[has_words], minlength=len(texts))
    counts["n_dup_lines"] = counts["n_lines"] - np.bincount(
        distinct_line_rows, minlength=len(texts)
    )
    repeats_previous = (np.diff(words.ids) == 0) & (np.diff(words.rows) == 0)
    counts["n_echoes"] = np.bincount(
        words.rows[1:][repeats_previous], minlength=len(texts)
    )
    return to_struct_array(**counts, n_repeat_words=_count_repeated_words(words, 5))


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    """Count the words in windows that repeat within each text. Candidates are found by hash, then compared exactly."""
    rows, starts, sizes = words.windows(window)
    hashes = RollingHash(mix64(words.rows << 32 | words.ids)).of_all(window)[starts]
    sorted_hashes = np.sort(hashes)
    is_candidate = (
        find_vocabulary_indices(
            pa.array(hashes),
            pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
        )
        >= 0
    )
    rows = rows[is_candidate]
    starts = starts[is_candidate]
    _, ngram_ids = words.kinds(starts, sizes[is_candidate])
    _, ngram_ids, ngram_counts = np.unique(
        rows << 32 | ngram_ids, return_inverse=True, return_counts=True
    )
    is_repeated = ngram_counts[ngram_ids] > 1
    rows, starts, ends = merge_spans(
        rows[is_repeated], starts[is_repeated], starts[is_repeated] + window
    )
    return np.bincount(rows, ends - starts, len(words.counts)).astype(np.int64)
