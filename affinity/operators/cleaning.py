"""Clean parsed reviews into ratings for recommender training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.expressions import parse_vote_count
from affinity.lineage import checkpoint
from affinity.operators.degrees import VERTEX_KINDS, compute_degrees, get_key_columns
from affinity.operators.skew import join_lookup_table, with_join_hint_by_key

NOT_UNVERIFIED = "verified OR verified IS NULL"

RATING_COLUMNS = ("reviewer_id", "asin", "overall", "unix_review_time")
KEY_COLUMN_RENAMES = {"reviewer_id": "user_id", "asin": "item_id"}
VALUE_COLUMN_RENAMES = {"overall": "rating", "unix_review_time": "unix_time"}


def is_complete(reviews: DataFrame) -> str:
    """Return the SQL predicate used by :func:`filter_complete_reviews`."""
    rating_col = "rating" if "rating" in reviews.columns else "overall"
    return " AND ".join(
        f"{name} IS NOT NULL" for name in (*get_key_columns(reviews), rating_col)
    )


def filter_complete_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null user, item and rating. Accepts raw or cleaned column names."""
    return reviews.where(is_complete(reviews))


def select_complete_ratings(reviews: DataFrame) -> DataFrame:
    """Select the user, item, rating and timestamp of each complete review."""
    return filter_complete_reviews(reviews).select(*RATING_COLUMNS)


def filter_trusted_reviews(reviews: DataFrame) -> DataFrame:
    """Keep complete reviews whose `verified` flag is true or null."""
    return filter_complete_reviews(reviews).where(NOT_UNVERIFIED)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep trusted reviews, rename columns to match the ratings schema, and parse vote counts. Supports streaming."""
    renamed_df = filter_trusted_reviews(reviews).withColumnsRenamed(
        KEY_COLUMN_RENAMES | VALUE_COLUMN_RENAMES
    )
    return renamed_df.withColumn("vote", F.expr(parse_vote_count("vote")))


def exclude_keys(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose user or item appears in `excluded_keys` (`kind`, `key`).

    The keys are counted first: if they are small enough to broadcast, `df` and its text columns aren't shuffled.
    """
    for kind, key_col in zip(VERTEX_KINDS, get_key_columns(df)):
        keys = excluded_keys.where(f"kind = '{kind}'").selectExpr(f"key AS {key_col}")
        df = join_lookup_table(
            df, with_join_hint_by_key(keys, key_col), key_col, "left_anti"
        )
    return df


def filter_by_min_activity(
    df: DataFrame, min_user_rows: int = 5, min_item_rows: int = 5
) -> DataFrame:
    """Keep rows whose user and item both meet their minimum row counts.

    Counts are computed once on the input, so some keys may fall below the minimum after filtering.
    """
    inactive_keys = compute_degrees(df).where(
        f"degree < IF(kind = 'user', {min_user_rows}, {min_item_rows})"
    )
    return exclude_keys(df, checkpoint(inactive_keys))
