"""Rank scored items into recommendation lists with `user_id`, `item_id` and a 1-based `rank_pos`."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.expressions import double_literal, min_max_scale, alias_exprs
from affinity.lineage import checkpoint_and_count
from affinity.operators.degrees import ID_KEYS
from affinity.operators.skew import (
    can_broadcast,
    join_lookup_table,
    global_top_k,
    top_k_per_group,
)

LIST_LENGTH = 5
POOL_SIZE = 5_000
SCORE_WEIGHT = 0.7
# The fraction of scores treated as high, and the minimum score count at which pruning is worthwhile.
HIGH_SCORE_FRACTION = 0.25
FEWEST_THINNED_SCORES = 1_000_000

# Aggregates the items of one list into an array ordered by rank.
RANKED_ITEMS_EXPR = "sort_array(collect_list(struct(rank_pos, item_id))).item_id"


def descending_score_order(score: str, tie_breaker: str) -> list[Column | str]:
    """Order by the SQL expression `score` descending with nulls last, then by `tie_breaker` ascending."""
    return [F.expr(score).desc_nulls_last(), tie_breaker]


def top_k_per_user(
    scores: DataFrame,
    k: int = LIST_LENGTH,
    score: str = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each user's top `k` items within each group defined by the `by` columns."""
    return top_k_per_group(
        scores, [*by, "user_id"], descending_score_order(score, "item_id"), k
    )


def drop_seen(scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop rows whose user-item pair appears in `seen`."""
    return scores.join(seen.select(*ID_KEYS).distinct(), list(ID_KEYS), "left_anti")


def top_k_unseen(
    scores: DataFrame, seen: DataFrame, k: int = LIST_LENGTH, score: str = "score"
) -> DataFrame:
    """Return each user's top `k` unseen items, shuffling the full set of pairs only once.

    Equivalent to :func:`drop_seen` followed by :func:`top_k_per_user` when each pair has one `score`.
    Range partitioning keeps most users' pairs in one task, which emits only their top `k`, while still
    splitting a hot user's pairs across tasks.
    """
    seen_markers = (
        seen.select(*ID_KEYS).distinct().selectExpr("*", "double(NULL) AS score")
    )
    pairs = (
        scores.select(*seen_markers.columns)
        .union(seen_markers)
        .repartitionByRange(*ID_KEYS)
        .groupBy(*ID_KEYS)
    )
    unseen = pairs.agg(
        *alias_exprs(score="max(score)", struck="bool_or(score IS NULL)")
    ).where("NOT struck")
    return top_k_per_user(unseen.drop("struck"), k, score)


def prune_candidates(
    scores: DataFrame, seen: DataFrame, k: int = LIST_LENGTH, score: str = "score"
) -> DataFrame:
    """Drop most candidates that :func:`top_k_unseen` cannot return, without shuffling the candidate rows.

    Scores must be positive. A user's low scores can be dropped if they have at least `k` more high scores
    than rows in `seen`. Pruning is applied only if the set of remaining users can be broadcast.
    """
    if not can_broadcast(scores.sparkSession, 0):
        return scores
    bucket_expr = f"floor(4 * log2({score}))"
    counts = dict(
        scores.selectExpr(f"{bucket_expr} AS grade")
        .groupBy("grade")
        .count()
        .dropna()
        .collect()
    )
    total = sum(counts.values())
    buckets = sorted(counts, reverse=True)
    if total < FEWEST_THINNED_SCORES:
        return scores
    cumulative_counts = zip(buckets, accumulate(map(counts.get, buckets)))
    is_high = f"{bucket_expr} >= {next(bucket for bucket, count in cumulative_counts if count >= HIGH_SCORE_FRACTION * total)}"

    count_deltas = scores.selectExpr("user_id", f"IF({is_high}, 1, 0) AS spare").union(
        seen.selectExpr("user_id", "-1")
    )
    users = count_deltas.groupBy("user_id").agg(
        *alias_exprs(spare="sum(spare)", scored="max(spare) >= 0")
    )
    exempt_users, exempt_count = checkpoint_and_count(
        users.where(f"scored AND spare < {k}").select("user_id", "scored")
    )
    if not can_broadcast(scores.sparkSession, 2 * exempt_count):
        return scores
    return (
        join_lookup_table(scores, F.broadcast(exempt_users), "user_id", "left")
        .where(f"scored OR {is_high}")
        .drop("scored")
    )


def get_popular_items(ratings: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """Return the `size` most rated items, with `row_count` and `rank_pos`."""
    counts = ratings.groupBy("item_id").agg(*alias_exprs(row_count="count(*)"))
    return global_top_k(counts, descending_score_order("row_count", "item_id"), size)


def recommend_popular_items(
    users: DataFrame,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Recommend the `k` most rated unseen items to each `user_id` in `users`.

    Avoids a cross join with the candidate pool: if a user has rated n of its items, their
    recommendations are within the top n + k ranks.
    """
    pool = get_popular_items(ratings, pool_size).selectExpr(
        "item_id", "rank_pos AS place"
    )
    seen_ranks = (
        join_lookup_table(ratings.select(*ID_KEYS), pool, "item_id")
        .groupBy("user_id")
        .agg(*alias_exprs(taken="collect_set(place)"))
    )
    user_history = (
        users.select("user_id").distinct().join(seen_ranks, "user_id", "left")
    )
    unseen_ranks_expr = (
        f"slice(array_except(sequence(1, size(taken) + {k}), taken), 1, {k})"
    )
    unseen_ranks = user_history.selectExpr(
        "user_id",
        f"posexplode(coalesce({unseen_ranks_expr}, sequence(1, {k}))) AS (nth, place)",
    )
    return join_lookup_table(unseen_ranks, pool, "place").selectExpr(
        "user_id", "item_id", "nth + 1 AS rank_pos"
    )


def scale_per_user(candidates: DataFrame) -> DataFrame:
    """Min-max scale `score` and `content_score` to [0, 1] per user, adding `score_norm` and `content_norm`."""
    bounds = alias_exprs(
        score_low="min(score)",
        score_high="max(score)",
        content_low="min(content_score)",
        content_high="max(content_score)",
    )
    return join_lookup_table(
        candidates, candidates.groupBy("user_id").agg(*bounds), "user_id"
    ).selectExpr(
        *candidates.columns,
        f"{min_max_scale('score', 'score_low', 'score_high')} AS score_norm",
        f"{min_max_scale('content_score', 'content_low', 'content_high')} AS content_norm",
    )


def blend_scores(
    candidates: DataFrame, score_weight: float = SCORE_WEIGHT, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `k` items by `final_score`, a weighted average of the scaled scores.

    The score is weighted by `score_weight` and the content score by ``1 - score_weight``.
    """
    return _rank_by_blended_score(
        scale_per_user(candidates), double_literal(score_weight), k
    )


def blend_scores_by_weight(
    candidates: DataFrame, score_percents: Sequence[int], k: int = LIST_LENGTH
) -> DataFrame:
    """Compute :func:`blend_scores` for several weights at once, labeling each result with `score_percent`."""
    percents_expr = (
        f"explode(array({', '.join(map(str, score_percents))})) AS score_percent"
    )
    exploded = scale_per_user(candidates).selectExpr("*", percents_expr)
    return _rank_by_blended_score(
        exploded, "(score_percent / 100)", k, by=["score_percent"]
    )


def _rank_by_blended_score(
    scaled: DataFrame, weight: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    blended = scaled.selectExpr(
        "*", f"{weight} * score_norm + (1 - {weight}) * content_norm AS final_score"
    )
    # Round so that floating-point summation error, which depends on row order, doesn't affect the ranking.
    return top_k_per_user(blended, k, "round(final_score, 6)", by)
