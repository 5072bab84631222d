import json

import pytest

from affinity.operators import metrics
from affinity.operators.ranking import recommend_popular_items
from affinity.sources.tables import create_local_df


def pairs(spark, *rows):
    return create_local_df(spark, rows, "user_id bigint, item_id bigint")


@pytest.fixture
def lists(spark):
    return pairs(
        spark, *((user, item) for user in (1, 2) for item in range(1, 6))
    ).selectExpr("*", "int(item_id) AS rank_pos")


def test_single_user_metrics_match_hand_computed_values(spark, lists):
    metrics_df = metrics.compute_ranking_metrics(
        lists, pairs(spark, (1, 2), (1, 5), (1, 9))
    )
    assert tuple(metrics_df.first()) == pytest.approx((1, 0.4, 2 / 3, 0.3))


def test_ranking_and_hit_user_metrics_differ_on_misses_and_duplicates(spark, lists):
    ground_truth_df = pairs(spark, (1, 1), (1, 1), (2, 9))
    assert tuple(
        metrics.compute_ranking_metrics(lists, ground_truth_df).first()
    ) == pytest.approx((2, 0.1, 0.25, 0.25))
    assert sorted(
        metrics.compute_hit_user_metrics(lists, ground_truth_df).collect()
    ) == [(1, 1, 0.2, 1.0, 0.5), (3, 0, None, None, None)]


def test_popular_recommendations_are_limited_to_unseen_items_in_candidate_pool(spark):
    ratings_df = pairs(spark, (1, 7), (2, 7), (3, 7), (2, 8), (3, 8), (3, 9), (4, 10))
    recommendations_df = recommend_popular_items(
        pairs(spark, (1, 0), (2, 0), (3, 0), (5, 0)), ratings_df, k=2, pool_size=3
    )
    assert sorted(recommendations_df.collect()) == [
        (1, 8, 1),
        (1, 9, 2),
        (2, 9, 1),
        (5, 7, 1),
        (5, 8, 2),
    ]
