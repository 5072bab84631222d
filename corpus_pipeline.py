"""From raw documents to a plan of packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve their input columns. See each stage's
underlying operator for how it handles nulls, empty text, ties, duplicate rows and extra columns.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from affinity.llm.decontamination import drop_contaminated
from affinity.llm.minhash import MinHash
from affinity.llm.near_dedup import drop_near_duplicates
from affinity.llm.packing import assemble_sequences, pack_pieces
from affinity.llm.queries import build_packing_plan, read_table, train_toxicity_model
from affinity.llm.sanitisation import sanitise
from affinity.llm.tokenizing import tokenize_into_pieces
from affinity.llm.toxicity import drop_toxic
from affinity.session import build_session, new_scratch_dir
from affinity.sources.tables import materialize_and_report


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the dataset's labels; keep all if no label is toxic."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on 5-word shingles), plus all documents with no words."""
    return drop_near_duplicates(docs, MinHash(shingle=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it. No rows are dropped, and rows without matches are unchanged."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that packs all tokens into 1024-token sequences; null or empty text yields only an EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in a new scratch directory."""
    return _apply_stages(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the documents as :func:`run` does, and return packed sequences with their token IDs instead of a plan."""
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(_apply_stages(spark, sf_dir, STAGES[:-1])))
    )


def _apply_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in stages:
        docs = materialize_and_report(
            stage(spark, docs, sf_dir), f"{scratch_dir}/{name}", name
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the packing plan")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the sequences' token ids instead of the plan",
    )
    args = parser.parse_args()
    job = training_sequences if args.sequences else run
    job(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
