"""Test that filtering and encoding keys avoids shuffling the reviews. The reviews are synthetic."""

import pytest

from affinity.operators import skew
from affinity.operators.cleaning import filter_by_min_activity
from affinity.operators.encoding import encode_ids
from affinity.session import temporary_settings
from affinity.sources.tables import create_local_df
from tests.support import assert_same_rows, get_executed_plan

LONG_KEY = "x" * 400
REVIEWS = [
    ("ann", "pen", "good"),
    ("ann", "pen", "good"),
    ("ann", None, "fine"),
    (LONG_KEY, "pen", "poor"),
]


@pytest.fixture
def reviews(spark):
    """Yield reviews with the auto-broadcast threshold set too low for Spark to broadcast their keys."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield create_local_df(
            spark, REVIEWS, "user_id string, item_id string, review_text string"
        )


@pytest.mark.parametrize("bound, shuffle_joins", [(skew.BROADCAST_VALUES, 0), (50, 1)])
def test_review_text_is_shuffled_only_when_keys_exceed_broadcast_limit(
    reviews, monkeypatch, bound, shuffle_joins
):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", bound)
    active_df = filter_by_min_activity(reviews, 2, 2)
    encoded_df = encode_ids(reviews)
    assert [
        get_executed_plan(df).count("SortMergeJoin") for df in (active_df, encoded_df)
    ] == [shuffle_joins] * 2
    assert_same_rows(active_df.collect(), REVIEWS[:2])
    expected_ids = [(0, 0), (0, 0), (0, 1), (1, 0)]
    assert_same_rows(
        encoded_df.collect(),
        [(*review, *id_pair) for review, id_pair in zip(REVIEWS, expected_ids)],
    )
