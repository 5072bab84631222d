"""End-to-end pipelines, from raw files to rankings and metrics."""

from pyspark.sql import DataFrame, SparkSession

from affinity.plans import experiments
from affinity.queries.ingestion import unpack_raw_files
from affinity.session import new_scratch_dir


def prepare_and_resume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run preparation through the k-core stage, resume it in a second run and return the encoded reviews."""
    raw_dir = unpack_raw_files(spark, sf_dir)
    base_dir = new_scratch_dir(spark, "prepared")
    experiments.prepare(spark, raw_dir, base_dir, stop_after="core")
    return experiments.prepare(spark, raw_dir, base_dir).select(
        "user_id",
        "item_id",
        "rating",
        "unix_time",
        "verified",
        "vote",
        "review_text",
        "summary",
    )


def raw_to_ppr_ranks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the graph from raw files and score every vertex by personalized PageRank for the tenth user."""
    return experiments.rank_vertices(spark, _graph_from_raw_files(spark, sf_dir))


def raw_to_ppr_top_items_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tenth user's top ten products on the symmetrized graph built from raw files."""
    return experiments.rank_products(spark, _graph_from_raw_files(spark, sf_dir))


def raw_to_hybrid_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's test items, PageRank and hybrid recommendations, and hits."""
    return experiments.hybrid_experiment(
        spark, unpack_raw_files(spark, sf_dir), new_scratch_dir(spark, "experiment")
    )


def raw_to_embedding_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's test items, embedding-based recommendations and hits."""
    return experiments.embedding_experiment(
        spark, unpack_raw_files(spark, sf_dir), new_scratch_dir(spark, "experiment")
    )


def split_before_core_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's test items, PageRank recommendations and hits, k-core filtering only the training set."""
    return experiments.split_first_experiment(
        spark, unpack_raw_files(spark, sf_dir), new_scratch_dir(spark, "experiment")
    )


def _graph_from_raw_files(spark: SparkSession, sf_dir: str) -> str:
    base_dir = new_scratch_dir(spark, "prepared")
    experiments.prepare_graph(spark, unpack_raw_files(spark, sf_dir), base_dir)
    return base_dir
