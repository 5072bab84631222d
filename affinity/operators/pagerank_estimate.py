"""Approximate each user's top items by unpruned personalized PageRank, with a guaranteed error bound.

Scores are propagated from all items along reversed edges, so each vertex's row holds its personalized item scores,
which sum to at most 1. Pruning scores below a threshold therefore limits every row, even a hub's, to
``1 / threshold`` entries, and underestimates each score by at most the threshold per iteration.
"""

from pyspark.sql import DataFrame

from affinity.functions.expressions import double_literal, alias_exprs
from affinity.lineage import checkpoint_measured
from affinity.operators.graph import get_item_offset, build_pagerank_graph
from affinity.operators.multi_pagerank import MultiPageRank
from affinity.operators.pagerank import RESTART_PROBABILITY
from affinity.reporting import report


def estimate_top_items(
    ratings: DataFrame,
    users: DataFrame,
    k: int = 10,
    rounds: int = 10,
    error: float = 0.005,
    share: float = 0.95,
    restart: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Return each user's top `k` items, including rated ones, with scores underestimated by at most `error`.

    Averaged over users, the lists capture at least `share` of the exact score of the true top `k`. This bound is
    derived from the estimates, and PageRank is rerun with a lower pruning threshold until it holds. Each run
    reports its threshold, the mean pruned score per user, and the guaranteed share.
    """
    if error <= 0 or not 0 <= share < 1:
        raise ValueError("error must be positive and share below 1")
    offset = get_item_offset(ratings)
    reversed_edges = build_pagerank_graph(ratings, offset).edges.selectExpr(
        "dst AS src", "src AS dst", "weight"
    )
    items = ratings.selectExpr(f"item_id + {offset}L AS vertex_id")
    target_users = users.selectExpr("user_id AS vertex_id").distinct()

    decay_factors = [(1 - restart) ** steps for steps in range(rounds + 1)]
    item_mass = (
        restart * sum(decay_factors[1:rounds:2]) + rounds % 2 * decay_factors[rounds]
    )
    error = min(error, (1 - share) * item_mass / k)
    while True:
        threshold = error / sum(decay_factors[:rounds])
        state = MultiPageRank(
            reversed_edges, items, offset, k, restart, floor=threshold
        ).after(rounds, "user")
        # A semi-join would be pushed below the top-k projection and shuffle the untruncated rows.
        candidates, metrics = checkpoint_measured(
            _top_k_per_row(state, 2 * k).join(target_users, "vertex_id"),
            dropped=f"avg({double_literal(item_mass)} - total)",
        )
        share_bound = _score_share_lower_bound(candidates, k, error)
        report(
            "estimate",
            floor=threshold,
            error_bound=error,
            dropped_score=metrics["dropped"],
            proven_share=share_bound,
        )
        if share_bound >= share:
            return _build_ranked_lists(candidates, offset, k)
        # The worst-case missed score shrinks at least in proportion to the error.
        error *= min(0.5, (1 / share - 1) / (1 / share_bound - 1))


def _top_k_per_row(state: DataFrame, k: int) -> DataFrame:
    """Return each row's score `total`, its top `k` scores in descending order as `best`, and their `sources`."""
    ranked_expr = "sort_array(zip_with(scores, sources, (score, source) -> named_struct('loss', -score, 'source', source)))"
    total_expr = "aggregate(scores, 0D, (total, x) -> total + x) AS total"
    truncated = state.selectExpr(
        "vertex_id", total_expr, f"slice({ranked_expr}, 1, {k}) AS top"
    )
    return truncated.selectExpr(
        "vertex_id",
        "total",
        "top.source AS sources",
        "transform(top, x -> -x.loss) AS best",
    )


def _build_ranked_lists(candidates: DataFrame, offset: int, k: int) -> DataFrame:
    exploded = candidates.selectExpr(
        "vertex_id",
        f"posexplode(slice(arrays_zip(sources, best), 1, {k})) AS (nth, entry)",
    )
    return exploded.selectExpr(
        "vertex_id AS user_id",
        f"entry.sources - {offset}L AS item_id",
        "entry.best AS score",
        "nth + 1 AS rank_pos",
    )


def _score_share_lower_bound(candidates: DataFrame, k: int, error: float) -> float:
    """Return the worst-case mean score share: the top `k` estimates are exact and all others are `error` too low."""
    selected_score = "coalesce(get(best, i), 0)"
    alternative_bound = (
        f"coalesce(get(best, {2 * k - 1} - i), 0) + {double_literal(error)}"
    )
    selected_total, max_total = (
        f"aggregate(sequence(0, {k - 1}), 0D, (total, i) -> total + {term})"
        for term in (selected_score, f"greatest({selected_score}, {alternative_bound})")
    )
    return candidates.selectExpr(
        f"coalesce(avg({selected_total} / {max_total}), 1D)"
    ).first()[0]
