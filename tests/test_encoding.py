from collections import Counter

import pytest

from affinity.operators.encoding import build_dictionary
from affinity.plans.increments import merge_keys
from affinity.queries import datasets
from affinity.sources.tables import create_local_df
from tests.support import to_multiset, read_table_rows


def make_key_pairs_df(spark, *pairs):
    return create_local_df(spark, pairs, "reviewer_id string, asin string")


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_arbitrary_ids_match_keys_one_to_one(spark, folders, large_plans, data):
    encoded_rows = datasets.encode_ids_job(spark, folders[data]).collect()
    complete_rows = [
        row[:4]
        for row in read_table_rows(folders[data], "reviews")
        if None not in row[:3]
    ]
    assert Counter(row[:4] for row in encoded_rows) == Counter(complete_rows)
    for key_col, id_col in (("reviewer_id", "user_id"), ("asin", "item_id")):
        pairs = {(row[key_col], row[id_col]) for row in encoded_rows}
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({encoded_id for _, encoded_id in pairs})
        )
        assert all(encoded_id >= 0 for _, encoded_id in pairs)


def test_alphabetical_order_is_by_code_point(spark):
    keys = ["", "Z", "a", "a ", "é", "\uffee", "😀"]
    users_df = build_dictionary(
        make_key_pairs_df(spark, *((key, "x") for key in keys)), "alphabetical"
    ).where("kind = 'user'")
    assert {row.text_key: row.id for row in users_df.collect()} == {
        key: n for n, key in enumerate(keys, start=1)
    }


def test_merging_batches_preserves_existing_ids(spark, tmp_path, reports):
    merge_keys(make_key_pairs_df(spark, "bx", "bx", "ay"), str(tmp_path), "first")
    second_batch_df = make_key_pairs_df(spark, "ay", "ay", "ay", "dz", "dz", "cy")
    expected = Counter(
        [
            ("user", "b", 0, False),
            ("user", "a", 1, False),
            ("user", "d", 2, True),
            ("user", "c", 3, True),
        ]
        + [("item", "x", 0, False), ("item", "y", 1, False), ("item", "z", 2, True)]
    )
    assert to_multiset(merge_keys(second_batch_df, str(tmp_path), "second")) == expected
    assert to_multiset(merge_keys(second_batch_df, str(tmp_path), "second")) == expected
    assert merge_keys(make_key_pairs_df(spark, "ex"), str(tmp_path), "third").where(
        "is_new"
    ).collect() == [("user", "e", 4, True)]
    assert [report["new_keys"] for report in reports("dictionary merged")] == [
        4,
        3,
        0,
        1,
    ]
