from collections import defaultdict

import numpy as np
import pytest

from affinity.operators.graph import Graph
from affinity.operators.recommenders import build_embedding_lists, retrieve_popular
from affinity.sources.tables import create_local_df
from tests import brute_force


def make_input_dfs(spark, user_vectors, item_vectors, seen_pairs):
    return (
        create_local_df(
            spark, user_vectors.items(), "user_id bigint, embedding array<float>"
        ),
        create_local_df(
            spark, item_vectors.items(), "item_id bigint, embedding array<float>"
        ),
        create_local_df(spark, seen_pairs, "user_id bigint, item_id bigint"),
    )


def score_unseen_items(user_vectors, item_vectors, seen_pairs):
    seen_pairs = set(seen_pairs)
    return {
        user: {
            item: float(np.dot(u, v)) if u and v else 0.0
            for item, v in item_vectors.items()
            if (user, item) not in seen_pairs
        }
        for user, u in user_vectors.items()
    }


def exact_recommendations(user_vectors, item_vectors, seen_pairs):
    top_items = {
        user: brute_force.sort_by_score_desc(scores)[:5]
        for user, scores in score_unseen_items(
            user_vectors, item_vectors, seen_pairs
        ).items()
    }
    return [
        (user, *entry, rank)
        for user in top_items
        for rank, entry in enumerate(top_items[user], start=1)
    ]


def check_top_k_overlap(rows, user_vectors, item_vectors, seen_pairs):
    """Check each list's length, order and scores, and return the fraction of entries in the exact top 5 (including ties)."""
    recommendations, hits = defaultdict(list), 0
    for user, item, score, _ in sorted(rows, key=lambda row: row[3]):
        recommendations[user].append((item, score))
    for user, scores in score_unseen_items(
        user_vectors, item_vectors, seen_pairs
    ).items():
        assert (
            len(dict(recommendations[user]))
            == len(recommendations[user])
            == min(5, len(scores))
        )
        assert recommendations[user] == brute_force.sort_by_score_desc(
            {item: scores[item] for item, _ in recommendations[user]}
        )
        hits += sum(
            score >= min(sorted(scores.values())[-5:])
            for _, score in recommendations[user]
        )
    return hits / len(rows)


@pytest.fixture(scope="module")
def noise():
    """Generate unclustered random vectors with tied scores, including users who have seen all or nearly all items."""
    rng = np.random.default_rng(3)
    user_vectors, item_vectors = (
        dict(enumerate((rng.integers(-4, 5, (count, 12)) / 4).tolist()))
        for count in (400, 500)
    )
    user_vectors |= {2: None, 3: [0.0] * 12}
    item_vectors |= {5: None, 6: [0.0] * 12, 7: item_vectors[8]}
    seen_pairs = [(0, item) for item in item_vectors] + [
        (1, item) for item in range(3, 500)
    ] * 2
    return (
        user_vectors,
        item_vectors,
        seen_pairs + [(user, user) for user in range(4, 450)],
    )


def make_vectors_df(spark, item_vectors):
    rows = [
        ("user", 0, [1.0, 1.0]),
        *(("item", item, vector) for item, vector in item_vectors.items()),
    ]
    return create_local_df(
        spark, rows, "kind string, id bigint, embedding array<float>"
    )


def test_only_the_most_rated_items_are_candidates(spark):
    vectors_df = make_vectors_df(
        spark, {10: [1.0, 0.0], 11: [2.0, 0.0], 12: [9.0, 0.0]}
    )
    train_df = create_local_df(
        spark, [(1, 10), (2, 10), (1, 11), (1, 12)], "user_id bigint, item_id bigint"
    )
    assert sorted(
        build_embedding_lists(vectors_df, train_df, pool_size=2).collect()
    ) == [(0, 10, 1.0, 2), (0, 11, 2.0, 1)]

    graph = Graph(
        vectors_df.selectExpr("id AS vertex_id", "kind"), train_df.toDF("src", "dst")
    )
    recommendations_df = retrieve_popular(
        graph, vectors_df.selectExpr("id AS vertex_id", "embedding"), pool_size=2
    )
    assert sorted(recommendations_df.collect()) == [(0, 10, 1.0, 2), (0, 11, 2.0, 1)]


def test_embedding_lists_are_ranked_by_descending_score(spark):
    vectors_df = make_vectors_df(spark, {10: [1.0, 0.0], 11: [1.0, 2.0**-25]})
    train_df = create_local_df(
        spark, [(1, 10), (1, 11)], "user_id bigint, item_id bigint"
    )
    assert sorted(build_embedding_lists(vectors_df, train_df).collect()) == [
        (0, 10, 1.0, 2),
        (0, 11, 1 + 2.0**-25, 1),
    ]
