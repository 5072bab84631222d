"""Loading, cleaning and profiling raw reviews."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import cleaning, profiling, sampling
from affinity.plans import preparation
from affinity.session import new_scratch_dir
from affinity.sources.raw import write_lines
from affinity.sources.tables import load_table


def unpack_raw_files(spark: SparkSession, sf_dir: str) -> str:
    """Write the archived `review_lines` to a new directory of JSON Lines files and return its path."""
    raw_dir = new_scratch_dir(spark, "raw")
    write_lines(load_table(spark, sf_dir, "review_lines"), raw_dir)
    return raw_dir


def etl_ratings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ratings ETL job and return the user, item, rating and timestamp of each complete raw review."""
    return preparation.load_ratings(
        spark, unpack_raw_files(spark, sf_dir), new_scratch_dir(spark, "cleaned")
    )


def etl_reviews_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the reviews ETL job and return the trusted reviews whose user and item each have at least five."""
    return preparation.load_reviews(
        spark, unpack_raw_files(spark, sf_dir), new_scratch_dir(spark, "cleaned")
    )


def json_schema_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the raw JSON fields with their observed value types and a suggested data type."""
    return profiling.discover_fields(load_table(spark, sf_dir, "review_lines"))


def json_line_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each raw file's lines by class and quarantine the malformed and incomplete ones."""
    return preparation.audit_lines(
        load_table(spark, sf_dir, "review_lines"), new_scratch_dir(spark, "quarantine")
    )


def sample_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw reproducible 5% and 20% samples of the reviews for development runs."""
    return sampling.draw_nested_samples(
        load_table(spark, sf_dir, "reviews"), percents=(5, 20)
    )


def clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop incomplete and explicitly unverified reviews, and parse votes as numbers."""
    return cleaning.clean_reviews(load_table(spark, sf_dir, "reviews"))


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, users and items remaining after each cleaning rule, the activity filter and the 2-core."""
    return profiling.cleaning_funnel(load_table(spark, sf_dir, "reviews"))


def review_column_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts, summary statistics and ranges for each column of the complete ratings."""
    return profiling.column_summary(
        cleaning.select_complete_ratings(load_table(spark, sf_dir, "reviews"))
    )


def dataset_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact counts of the complete reviews and their distinct users and items."""
    return profiling.dataset_counts(
        cleaning.select_complete_ratings(load_table(spark, sf_dir, "reviews"))
    )


def approx_dataset_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the complete reviews and estimate their distinct users, items and pairs, as a quick size check."""
    return profiling.estimate_counts(
        cleaning.select_complete_ratings(load_table(spark, sf_dir, "reviews"))
    )
