"""Content features, user profiles and hybrid ranking."""

from pyspark.sql import DataFrame, SparkSession

from affinity.lineage import checkpoint
from affinity.operators import content, ranking
from affinity.operators.profiling import value_summary
from affinity.operators.recommenders import prepare_external_candidates
from affinity.plans import recommending, tuning
from affinity.reporting import report_rows
from affinity.session import new_scratch_dir
from affinity.sources.tables import fold_paths, load_table, table_path


def item_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's vote-weighted popularity, recency and verified share, both raw and scaled."""
    return content.item_signals(load_table(spark, sf_dir, "interactions"))


def item_term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the TF-IDF of every term in each item's latest review, to help interpret its text vector."""
    return content.term_weights(load_table(spark, sf_dir, "interactions"))


def item_text_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each item's latest review as a 100-dimensional hashed TF-IDF vector."""
    return content.text_vectors(load_table(spark, sf_dir, "interactions"))


def item_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each item's three scaled signals and text vector into a 103-dimensional feature vector."""
    return content.item_features(load_table(spark, sf_dir, "interactions"))


def user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's profile as the rating-weighted mean feature vector of the items they rated."""
    return content.user_profiles(load_table(spark, sf_dir, "interactions"))


def content_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each candidate item's features against the user's profile."""
    pairs_df = load_table(spark, sf_dir, "scored_pairs").drop("score")
    scores_df = checkpoint(
        content.content_scores(pairs_df, load_table(spark, sf_dir, "interactions"))
    )
    report_rows("content scores", value_summary(scores_df, "content_score"))
    return scores_df


def hybrid_rerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top five external candidates, ranked by a blend of candidate and content scores."""
    scores_df = load_table(spark, sf_dir, "scored_pairs")
    train_df = load_table(spark, sf_dir, "interactions")
    ranked_df = ranking.blend_scores(prepare_external_candidates(scores_df, train_df))
    return ranked_df.select(
        "user_id", "item_id", "score_norm", "content_norm", "final_score", "rank_pos"
    )


def hybrid_weight_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test metrics for blend weights in 10% steps, from content score only to candidate score only."""
    return tuning.tune_blend(
        spark, table_path(sf_dir, "scored_pairs"), *fold_paths(sf_dir)
    )


def hybrid_recommend_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerank each test user's PageRank recommendations by blending in the content score."""
    return recommending.recommend_hybrid(
        spark, *fold_paths(sf_dir), new_scratch_dir(spark, "hybrid")
    )
