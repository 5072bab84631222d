"""Tests for shuffle behavior when building recommendation lists from scores. The scores and ratings are synthetic."""

import pytest

from affinity.lineage import checkpoint_measured
from affinity.operators import pagerank_estimate, ranking, skew
from affinity.operators.recommenders import pagerank_lists
from affinity.sources.tables import create_local_df
from tests.support import assert_same_rows, get_executed_plan


def test_seen_item_filter_range_partitions_by_user_without_a_join(spark, large_plans):
    state_df = spark.range(20).selectExpr(
        "id + 2 AS vertex_id", "array(0L, 1L) AS sources", "array(1D, id + 1) AS scores"
    )
    seen_df = create_local_df(
        spark,
        [(0, 0), (0, 0), (0, 77), (1, 18), (1, None), (None, 1)],
        "user_id long, item_id long",
    )
    recommendations_df = pagerank_lists(state_df, 2, seen_df, k=2)
    assert_same_rows(
        recommendations_df.collect(),
        [(0, 1, 1.0, 1), (0, 2, 1.0, 2), (1, 19, 20.0, 1), (1, 17, 18.0, 2)],
    )
    plan = get_executed_plan(recommendations_df)
    assert "Join" not in plan and plan.rindex("WindowGroupLimit") < plan.index(
        "rangepartitioning(user_id"
    )


@pytest.mark.parametrize(
    "bound, is_thinned", [(skew.BROADCAST_VALUES, True), (1, False)]
)
def test_pruning_keeps_low_scores_only_for_users_who_may_need_them(
    spark, monkeypatch, bound, is_thinned
):
    monkeypatch.setattr(ranking, "FEWEST_THINNED_SCORES", 1)
    monkeypatch.setattr(skew, "BROADCAST_VALUES", bound)
    # User 0 has only low scores, and user 1 has seen all their high-scoring items. Scores tie in groups of three as float32.
    score_scales = [1e-60, *[1.0] * 7]
    rows = [
        (user, item, score_scales[user] * (0.5 + item * 1e-12) ** (item // 3))
        for user in range(8)
        for item in range(30)
    ]
    scores_df = create_local_df(
        spark, rows, "user_id bigint, item_id bigint, score double"
    )
    seen_pairs = [
        *((1, item) for item in range(20)),
        (2, 0),
        (2, 0),
        (3, None),
        (None, 0),
        (9, 0),
    ]
    seen_df = create_local_df(spark, seen_pairs, "user_id bigint, item_id bigint")
    candidates_df = ranking.prune_candidates(scores_df, seen_df, 2, "float(score)")
    assert candidates_df.count() == (2 * 30 + 6 * 9 if is_thinned else len(rows))
    recommendations_df = ranking.top_k_unseen(
        candidates_df, seen_df, 2, "float(score)"
    ).drop("score")
    top_item_by_user = dict.fromkeys(range(8), 0) | {1: 20, 2: 1}
    assert_same_rows(
        recommendations_df.collect(),
        [
            (user, top_item + n, n + 1)
            for user, top_item in top_item_by_user.items()
            for n in range(2)
        ],
    )


def test_estimates_are_pruned_to_top_candidates_before_shuffle(
    spark, large_plans, monkeypatch
):
    rows = [(user, item, 1.0 + item % 5) for user in range(3) for item in range(12)]
    plans = []

    def checkpoint_spy(candidates_df, **aggregates):
        plans.append(get_executed_plan(candidates_df.select("*")))
        return checkpoint_measured(candidates_df, **aggregates)

    monkeypatch.setattr(pagerank_estimate, "checkpoint_measured", checkpoint_spy)
    ratings_df = create_local_df(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )
    recommendations_df = pagerank_estimate.estimate_top_items(
        ratings_df, ratings_df.where("user_id = 1"), k=3, rounds=1
    )
    expected_ranking = enumerate([(4, 5), (9, 5), (3, 4)], start=1)
    assert_same_rows(
        recommendations_df.collect(),
        [
            (1, item, 0.85 * rating / 33, rank)
            for rank, (item, rating) in expected_ranking
        ],
    )
    assert (
        plans[-1].index("Exchange")
        < plans[-1].index("slice(sort_array")
        < plans[-1].index("MapInArrow")
    )
