"""Integer id encoding and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import sampling
from affinity.operators.cleaning import (
    RATING_COLUMNS,
    select_complete_ratings,
    filter_complete_reviews,
)
from affinity.operators.encoding import encode_ids
from affinity.plans import increments, preparation
from affinity.session import new_scratch_dir
from affinity.sources.raw import RAW_RATING_SCHEMA, parse_reviews
from affinity.sources.tables import load_table, table_path


def encode_ids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the complete ratings with integer ids assigned in arbitrary order, the cheapest option."""
    source = table_path(sf_dir, "reviews")
    output = new_scratch_dir(spark, "encoded")
    return preparation.encode_ratings(
        spark, source, output, "arbitrary", RATING_COLUMNS
    )


def encode_ids_alphabetical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the complete ratings with 1-based user and item ids in alphabetical key order."""
    return encode_ids(
        select_complete_ratings(load_table(spark, sf_dir, "reviews")), "alphabetical"
    )


def encode_ids_by_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the complete reviews with 0-based user and item ids in descending frequency order."""
    return encode_ids(
        filter_complete_reviews(load_table(spark, sf_dir, "reviews")), "frequency"
    )


def id_dictionary_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the id dictionary from `reviews`, merge in the raw batch's keys and return the stored result."""
    dictionary_dir = new_scratch_dir(spark, "dictionary")
    increments.merge_keys(
        filter_complete_reviews(load_table(spark, sf_dir, "reviews")),
        dictionary_dir,
        "reviews",
    )
    batch_df = filter_complete_reviews(
        parse_reviews(load_table(spark, sf_dir, "review_lines"), RAW_RATING_SCHEMA)
    )
    return increments.merge_keys(batch_df, dictionary_dir, "review_lines")


def train_test_split_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the train and test folds; every user retains at least one training row."""
    folds_df = preparation.split_ratings(
        spark, table_path(sf_dir, "interactions"), new_scratch_dir(spark, "split")
    )
    return folds_df.select("user_id", "item_id", "rating", "unix_time", "fold")


def split_by_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the complete ratings, assigning exactly 80% of each user's rows (rounded down) to training."""
    return sampling.split_by_fraction(
        select_complete_ratings(load_table(spark, sf_dir, "reviews"))
    )
