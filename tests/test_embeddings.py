import random
from collections import Counter

import numpy as np
import pytest

from affinity.operators.recommenders import WalkConfig
from affinity.session import temporary_settings
from affinity.sources.tables import create_local_df


def test_vote_and_verified_boosts_bias_random_walks(spark):
    rows = [(0, 0, 5.0, False, 0), (0, 1, 5.0, True, 0), (0, 2, 5.0, False, 1)]
    ratings_df = create_local_df(
        spark,
        rows,
        "user_id bigint, item_id bigint, rating double, verified boolean, vote int",
    )
    walks_df = WalkConfig(
        per_vertex=3_000, length=2, vote_boost=2 / np.log(2), verified_boost=1
    ).draw(ratings_df, 1)
    visit_counts = Counter(
        row.walk[1] for row in walks_df.where("start_id = 0").collect()
    )
    assert [visit_counts[item] for item in (1, 2, 3)] == pytest.approx(
        [500, 1_000, 1_500], abs=110
    )
