"""User and item degree statistics, and k-core filtering of ratings."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import cores, degrees
from affinity.operators.cleaning import RATING_COLUMNS, select_complete_ratings
from affinity.plans import preparation
from affinity.session import new_scratch_dir
from affinity.sources.tables import load_table, table_path


def degree_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the number of ratings per user and per item."""
    return degrees.summarize_degrees(load_table(spark, sf_dir, "interactions"))


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users and items by degree, with the keys and rows each minimum-degree threshold would retain."""
    return degrees.compute_degree_distribution(
        load_table(spark, sf_dir, "interactions")
    )


def k_core_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run up to ten rounds of the 2-core filter and return the stored ratings."""
    source = table_path(sf_dir, "reviews")
    output = new_scratch_dir(spark, "core")
    return preparation.filter_core(
        spark, source, output, k=2, rounds=10, columns=RATING_COLUMNS
    )


def k_core_tuned_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-core of the trusted reviews, with k tuned from 2 to 5 on a sample."""
    return preparation.filter_tuned_core(
        spark, table_path(sf_dir, "reviews"), new_scratch_dir(spark, "core")
    )


def five_core_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact 5-core of the complete ratings by iterating until convergence."""
    return cores.k_core(_load_complete_ratings(spark, sf_dir), k=5).rows


def k_core_round_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and degree statistics after each round of the 5-core filter, for up to ten rounds."""
    return cores.summarize_core_rounds(
        _load_complete_ratings(spark, sf_dir), k=5, rounds=10
    )


def k_core_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare dataset sizes after five rounds of the k-core filter for each k from 2 to 5."""
    return cores.sweep_k_core(_load_complete_ratings(spark, sf_dir))


def k_core_sweep_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the k-core sweep on a 30% sample to reduce its cost."""
    return cores.sweep_k_core_on_sample(
        _load_complete_ratings(spark, sf_dir), share=0.3
    )


def core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the core number of each user and item: the largest k whose k-core contains it."""
    return cores.compute_core_numbers(load_table(spark, sf_dir, "interactions"))


def _load_complete_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return select_complete_ratings(load_table(spark, sf_dir, "reviews"))
