"""End-to-end pipeline tests. Expected results are derived from the train/test split that each pipeline writes."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from affinity.plans import experiments
from affinity.queries import experiments as queries
from affinity.queries.experiments_sql import PREPARED_REVIEWS
from affinity.queries.ingestion import unpack_raw_files
from affinity.queries.ingestion_sql import LOADED_RATINGS
from tests import brute_force
from tests.support import run_sql


def read_stored_split(base_dir):
    tables = (
        pq.read_table(base_dir / fold, columns=["user_id", "item_id", "rating"])
        for fold in ("train", "test")
    )
    return [
        [tuple(record.values()) for record in table.to_pylist()] for table in tables
    ]


def assert_user_results(user_results, train, test, recommendations_col):
    assert {row.user_id: row.row_count for row in user_results} == Counter(
        row[0] for row in train + test
    )
    for row in user_results:
        assert row.test_items == sorted(
            item for user, item, _ in test if user == row.user_id
        )
        assert len(row.test_items) < row.row_count
        assert row.hits == len(set(row[recommendations_col]) & set(row.test_items))


def get_written_stages(reports):
    return [
        report["name"] for report in reports("stage") if report["outcome"] == "written"
    ]


def test_prepare_resumes_after_stop_and_rebuilds_for_new_files(
    spark, folders, tmp_path, reports
):
    raw_dir = unpack_raw_files(spark, folders["awkward"])
    experiments.prepare(spark, raw_dir, str(tmp_path), stop_after="core")
    assert get_written_stages(reports) == ["cleaned", "core"]
    row_count = experiments.prepare(spark, raw_dir, str(tmp_path)).count()
    assert get_written_stages(reports) == ["cleaned", "core", "encoded"]

    with open(f"{raw_dir}/late.json", "w") as file:
        file.write('{"reviewerID": "u", "asin": "p", "overall": 1}')
    assert experiments.prepare(spark, raw_dir, str(tmp_path)).count() == row_count + 1


def test_prepare_detects_changed_input_of_same_size(spark, tmp_path, reports):
    def write_raw_file(dir_name, rating, mtime):
        (tmp_path / dir_name).mkdir(exist_ok=True)
        (tmp_path / dir_name / "a.json").write_text(
            f'{{"reviewerID": "u", "asin": "p", "overall": {rating}}}'
        )
        os.utime(tmp_path / dir_name / "a.json", (mtime, mtime))

    def prepare_and_get_rating(dir_name):
        base_dir = str(tmp_path / "base")
        return (
            experiments.prepare(
                spark,
                str(tmp_path / dir_name),
                base_dir,
                min_rows=1,
                stop_after="cleaned",
            )
            .first()
            .rating
        )

    write_raw_file("one", 1, 1_000)
    write_raw_file("other", 5, 1_000)
    assert [
        prepare_and_get_rating("one"),
        prepare_and_get_rating("other"),
        prepare_and_get_rating("other"),
    ] == [1, 5, 5]
    assert get_written_stages(reports) == ["cleaned"] * 2
    write_raw_file("other", 3, 2_000)
    assert prepare_and_get_rating("other") == 3


def test_changing_restart_probability_rebuilds_only_recommendations(
    spark, folders, tmp_path, reports
):
    raw_dir = unpack_raw_files(spark, folders["awkward"])
    score_totals = []
    written_stages = []
    for restart in (0.15, 0.6):
        experiments.hybrid_experiment(spark, raw_dir, str(tmp_path), restart=restart)
        score_totals.append(
            sum(pq.read_table(tmp_path / "pagerank_lists")["score"].to_pylist())
        )
        written_stages.append(get_written_stages(reports))
    assert written_stages[1] == [*written_stages[0], "pagerank_lists", "hybrid_lists"]
    assert 0 < score_totals[1] < score_totals[0] / 2


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_embedding_experiment(spark, folders, tmp_path, data):
    user_results = experiments.embedding_experiment(
        spark, unpack_raw_files(spark, folders[data]), str(tmp_path)
    ).collect()
    train, test = read_stored_split(tmp_path)
    assert_user_results(user_results, train, test, "recommended_items")
    item_counts = Counter(row[1] for row in train)
    hits = 0
    random_baseline_hits = 0
    items = set(item_counts)
    most_rated = {item for item, _ in item_counts.most_common(20)}
    for row in user_results:
        unseen = items - {item for user, item, _ in train if user == row.user_id}
        assert (
            len(row.recommended_items)
            == len(set(row.recommended_items) & unseen)
            == min(5, len(unseen))
        )
        long_tail_test_items = unseen & set(row.test_items) - most_rated
        hits += len(long_tail_test_items.intersection(row.recommended_items))
        random_baseline_hits += sum(
            min(1, 5 / len(unseen)) for _ in long_tail_test_items
        )
    if len(items) >= 100:
        assert hits > 5 * random_baseline_hits


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_split_first_experiment(spark, folders, tmp_path, data):
    user_results = experiments.split_first_experiment(
        spark, unpack_raw_files(spark, folders[data]), str(tmp_path)
    ).collect()
    user_keys = sorted({row[0] for row in run_sql(folders[data], LOADED_RATINGS)[1]})
    assert sorted(row[:2] for row in user_results) == list(
        enumerate(user_keys, start=1)
    )
    train, test = read_stored_split(tmp_path)
    assert_user_results(user_results, train, test, "ppr_items")

    core_rows = brute_force.k_core(train, k=5, rounds=10)
    assert Counter({row.user_id: row.core_rows for row in user_results}) == Counter(
        row[0] for row in core_rows
    )
    expected = brute_force.pagerank_lists(
        core_rows, [row[0] for row in test], seen=train
    )
    assert (
        {row.user_id: row.ppr_items for row in user_results if row.ppr_items}
        == expected
        != {}
    )
    assert spark.read.json(str(tmp_path / "recommendations")).count() == sum(
        map(len, expected.values())
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.raw_to_hybrid_job,
        queries.raw_to_embedding_job,
        queries.split_before_core_job,
    ],
)
def test_empty_input_returns_no_users(spark, folders, query):
    assert query(spark, folders["empty"]).count() == 0
