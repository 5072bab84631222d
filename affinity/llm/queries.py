"""Predefined corpus reports over a data directory, each a function of ``(spark, sf_dir)``.

Each report runs one operator with production settings on a full table and summarises the output as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.decontamination import find_contamination
from affinity.llm.html_extraction import extract_main_text
from affinity.llm.identifiers import IDENTIFIER_KINDS
from affinity.llm.licenses import scan_licenses
from affinity.llm.minhash import MinHash
from affinity.llm.near_dedup import find_near_duplicate_groups
from affinity.llm.packing import pack_pieces
from affinity.llm.quality import evaluate_quality
from affinity.llm.sanitisation import find_personal_data
from affinity.llm.substring_dedup import remove_repeated_passages
from affinity.llm.suffix_dedup import remove_repeated_bytes
from affinity.llm.tokenizing import tokenize_into_pieces
from affinity.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from affinity.sources.tables import table_path


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a data directory."""
    return spark.read.parquet(table_path(sf_dir, name))


def _total_span_length() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that also start earlier in the corpus."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with 10-word benchmark windows, and the benchmark items it matches."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that also occur in a document with a smaller id."""
    normalised_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of 3-word shingles, and flag the first in each group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle=3, threshold=0.85)
    )
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each tokenized piece of `docs` to a 1024-token sequence, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, capacity=1024, end_id=2)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using cutoffs calibrated per language."""
    evaluated = evaluate_quality(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        stratum="lang",
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rule",
        "severity",
        "cutoff",
        "risk_bound",
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licence phrase positions, detected licences and best template match score."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(findings.getField("label"))), ","
        )

    base_findings = F.filter("findings", lambda finding: finding.base)
    template_findings = F.filter("findings", lambda finding: ~finding.base)
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings.getField("start")).alias("first_word"),
        F.array_max(base_findings.getField("start")).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(template_findings.getField("score")), F.lit(0.0)).alias(
            "score"
        ),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, and the spans of identifiers and terms that reveal them."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` with the labels in `sf_dir`, holding out a fifth for evaluation."""
    return train_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~_is_holdout())
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity score, predicted class, and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, sf_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
