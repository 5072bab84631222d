from collections import defaultdict

import numpy as np
import pytest

from affinity.operators.graph import Graph, get_item_offset
from affinity.operators.pagerank import personalized_pagerank
from affinity.operators.pagerank_estimate import estimate_top_items
from affinity.operators.recommenders import recommend_unseen_items
from affinity.sources.tables import create_local_df
from tests import brute_force


def make_graph(spark, *edges):
    vertices = [(0, "user"), (1, "item"), (2, "item")]
    return Graph(
        create_local_df(spark, vertices, "vertex_id bigint, kind string"),
        create_local_df(spark, edges, "src bigint, dst bigint, weight double"),
    )


def collect_scores(result):
    return [row.score for row in sorted(result.scores.collect())]


def test_single_iteration_matches_hand_computed_values(spark):
    result = personalized_pagerank(
        make_graph(spark, (0, 2, 1.0), (2, 0, 1.0)), source=0, rounds=1
    )
    assert collect_scores(result) == pytest.approx([0.15, 0.0, 0.85])
    assert result.trace == [pytest.approx((1, 1.7, 0.85, 1.0, 2))]
    assert not result.converged


@pytest.mark.parametrize(
    ("stop_on", "rounds"), [("max_change", 3), ("total_change", 7)]
)
def test_returns_scores_from_first_iteration_within_tolerance(spark, stop_on, rounds):
    result = personalized_pagerank(
        make_graph(spark, (0, 1, 1.0), (1, 0, 1.0)), 0, tolerance=0.7, stop_on=stop_on
    )
    source_score = (1 + 0.85 * (-0.85) ** rounds) / 1.85
    assert (len(result.trace), result.converged) == (rounds, True)
    assert collect_scores(result) == pytest.approx(
        [source_score, 1 - source_score, 0.0]
    )


def test_score_is_lost_at_dangling_and_missing_vertices(spark):
    graph = make_graph(spark, (0, 1, 0.5), (0, 9, 0.5), (9, 2, 1.0))
    assert collect_scores(personalized_pagerank(graph, source=0)) == pytest.approx(
        [0.15, 0.15 * 0.85 * 0.5, 0.0]
    )
    assert collect_scores(personalized_pagerank(graph, source=9, rounds=1)) == [
        0.0,
        0.0,
        0.0,
    ]


def assert_near_converged_scores(actual, ratings, tolerance):
    vertex_index, transition_matrix = brute_force.build_transition_matrix(ratings)
    users = [vertex for vertex in vertex_index if vertex[0] == "user"]
    restart_vector = np.eye(len(vertex_index))[
        vertex_index[("user", 10) if ("user", 10) in users else min(users)]
    ]
    converged_scores = np.linalg.solve(
        np.eye(len(vertex_index)) - 0.85 * transition_matrix.T, 0.15 * restart_vector
    )
    assert [row[:2] for row in sorted(actual)] == list(vertex_index)
    scores = np.array([row.score for row in sorted(actual)])
    assert abs(scores - converged_scores).sum() <= tolerance
    assert (scores >= 0).all() and (scores[converged_scores == 0] == 0).all()


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, "user_id bigint, item_id bigint, rating double")


def test_recommend_unseen_items_rejects_unknown_user(spark):
    with pytest.raises(ValueError, match="not a user"):
        recommend_unseen_items(make_ratings_df(spark, [(1, 1, 5.0)]), user=777)


@pytest.mark.parametrize("per_user", [100, 150, 300])
def test_estimates_for_active_users_satisfy_reported_bounds(spark, reports, per_user):
    rng = np.random.default_rng(per_user)
    popularity = np.arange(1, 601) ** -0.7
    rows = [
        (user, int(item), float(rng.integers(3, 6)))
        for user in range(300)
        for item in rng.choice(
            600, per_user, replace=False, p=popularity / popularity.sum()
        )
    ]
    ratings_df = make_ratings_df(spark, rows)
    errors, score_ratios = evaluate_estimates(
        estimate_top_items(ratings_df, ratings_df), rows, rows
    )
    reported_bounds = reports("estimate")[-1]
    assert (
        -1e-12 < min(errors) and max(errors) <= reported_bounds["error_bound"] <= 0.005
    )
    assert np.mean(score_ratios) >= reported_bounds["proven_share"] >= 0.95
    assert reports("estimate")[0]["dropped_score"] > 0


def evaluate_estimates(estimates_df, train, test):
    """Return the error of each estimate and the fraction of the exact top-10 score that each user's list captures."""
    vertex_index, transition_matrix = brute_force.build_transition_matrix(train)
    sources = sorted({row[0] for row in test if ("user", row[0]) in vertex_index})
    exact_scores = restart_vectors = np.eye(len(vertex_index))[
        [vertex_index["user", user] for user in sources]
    ]
    for _ in range(10):
        exact_scores = 0.85 * exact_scores @ transition_matrix + 0.15 * restart_vectors
    item_indices = [
        index for (kind, _), index in vertex_index.items() if kind == "item"
    ]

    recommendations = defaultdict(list)
    for row in sorted(
        estimates_df.collect(), key=lambda row: (row.user_id, row.rank_pos)
    ):
        recommendations[row.user_id].append(row)
    assert list(recommendations) == sources

    errors, score_ratios = [], []
    for user, exact_user_scores in zip(sources, exact_scores):
        estimated_scores = np.array([row.score for row in recommendations[user]])
        expected_scores = exact_user_scores[
            [vertex_index["item", row.item_id] for row in recommendations[user]]
        ]
        assert [row.rank_pos for row in recommendations[user]] == list(
            range(1, len({row.item_id for row in recommendations[user]}) + 1)
        )
        assert (
            len(expected_scores) <= 10
            and (expected_scores > 0).all()
            and (np.diff(estimated_scores) <= 0).all()
        )
        errors.extend(expected_scores - estimated_scores)
        score_ratios.append(
            expected_scores.sum() / np.sort(exact_user_scores[item_indices])[-10:].sum()
        )
    return errors, score_ratios
