"""Queries that replay a dataset through the streaming jobs and return their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from affinity.session import new_scratch_dir
from affinity.sources.tables import load_table, table_path
from affinity.streaming import jobs
from affinity.streaming.replay import replay

# Dropped before replay because the Parquet-based jobs below don't use them.
TEXT_COLUMNS = ("review_text", "summary")


def stream_etl_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the raw JSON lines through the streaming ETL job and return the cleaned reviews."""
    lines_df = load_table(spark, sf_dir, "review_lines").select("json_text")
    return replay(
        lines_df,
        new_scratch_dir(spark, "stream"),
        jobs.stream_reviews,
        file_format="text",
    )


def stream_activity_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running count of trusted reviews and an `active` flag for each user and item."""
    reviews_df = load_table(spark, sf_dir, "reviews").drop(*TEXT_COLUMNS)
    return replay(reviews_df, new_scratch_dir(spark, "stream"), jobs.stream_activity)


def stream_item_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's running popularity, latest review time and verified share."""
    ratings_df = load_table(spark, sf_dir, "interactions").drop(*TEXT_COLUMNS)
    return replay(ratings_df, new_scratch_dir(spark, "stream"), jobs.stream_signals)


def stream_popular_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most-rated items per 30-day tumbling window; ratings may arrive out of order."""
    ratings_df = load_table(spark, sf_dir, "interactions").drop(*TEXT_COLUMNS)
    return replay(ratings_df, new_scratch_dir(spark, "stream"), jobs.stream_charts)


def stream_recommendation_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the holdout ratings and return the served recommendations they match."""
    job = partial(jobs.stream_hits, scores=table_path(sf_dir, "scored_pairs"))
    return replay(
        load_table(spark, sf_dir, "holdout").drop(*TEXT_COLUMNS),
        new_scratch_dir(spark, "stream"),
        job,
    )
