import math
from collections import Counter, defaultdict

import pytest

from affinity.operators.sampling import sample_rows, split_by_chance, split_by_fraction
from affinity.plans.preparation import split_ratings
from affinity.queries import datasets, ingestion
from affinity.sources.tables import load_table, table_path
from tests.support import to_multiset, read_table_rows

ALL_DATASETS = ["medium", "awkward", "empty"]


@pytest.mark.parametrize("operator", [sample_rows, split_by_chance, split_by_fraction])
def test_sampling_depends_on_seed_but_not_row_order(spark, folders, operator):
    df = load_table(spark, folders["awkward"], "interactions")
    baseline = to_multiset(operator(df, 0.3, 1))
    assert (
        to_multiset(operator(df.repartition(5).sortWithinPartitions("vote"), 0.3, 1))
        == baseline
    )
    assert to_multiset(operator(df, 0.3, 2)) != baseline


@pytest.mark.parametrize("operator", [sample_rows, split_by_chance, split_by_fraction])
def test_rejects_fraction_above_one(spark, folders, operator):
    with pytest.raises(ValueError, match="between 0 and 1"):
        operator(load_table(spark, folders["empty"], "interactions"), 20)


def test_samples_are_nested_and_have_expected_sizes(spark, folders):
    reviews = Counter(read_table_rows(folders["medium"], "reviews"))
    samples = defaultdict(Counter)
    for percent, *row in ingestion.sample_reviews(spark, folders["medium"]).collect():
        samples[percent][tuple(row)] += 1
    assert samples[5] <= samples[20] <= reviews
    for percent in (5, 20):
        expected = reviews.total() * percent / 100
        assert abs(samples[percent].total() - expected) < 4 * math.sqrt(expected)


def test_sampling_and_splitting_are_independent_with_same_seed(spark):
    df = spark.range(20_000).selectExpr("id % 20 AS user_id", "id AS item_id")
    fold_counts = Counter(
        row.fold for row in split_by_chance(sample_rows(df, 0.2)).collect()
    )
    assert fold_counts["test"] / fold_counts.total() == pytest.approx(0.2, abs=0.03)


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_split_by_chance_preserves_rows_and_includes_every_user_in_train(
    spark, folders, data
):
    rows = read_table_rows(folders[data], "interactions")
    split_rows = datasets.train_test_split_job(spark, folders[data]).collect()
    assert Counter(row[:4] for row in split_rows) == Counter(row[:4] for row in rows)
    assert {row.user_id for row in split_rows if row.fold == "train"} == {
        row[0] for row in rows
    }

    distinct_counts_by_user = Counter(row[0] for row in set(rows))
    expected = 0.2 * len(rows) - sum(
        1 - 0.8**count for count in distinct_counts_by_user.values()
    )
    stddev = math.sqrt(
        0.16 * sum(occurrences**2 for occurrences in Counter(rows).values())
    )
    assert abs(sum(row.fold == "test" for row in split_rows) - expected) <= 4 * stddev


def test_split_by_chance_reassigns_only_one_duplicate_to_train(spark):
    duplicates_df = spark.range(250_000).selectExpr("1 AS user_id", "2 AS item_id")
    assert dict(
        split_by_chance(duplicates_df, 1.0).groupBy("fold").count().collect()
    ) == {"train": 1, "test": 249_999}


def test_split_ratings_writes_both_folds_with_all_columns(
    spark, folders, tmp_path, reports
):
    split_ratings(spark, table_path(folders["awkward"], "interactions"), str(tmp_path))
    train, test = (
        to_multiset(spark.read.parquet(str(tmp_path / fold)))
        for fold in ("train", "test")
    )
    assert train + test == Counter(read_table_rows(folders["awkward"], "interactions"))
    assert [report["rows"] for report in reports("stored")] == [
        train.total(),
        test.total(),
    ]


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_split_by_fraction_produces_exact_counts_per_user(
    spark, folders, large_plans, data
):
    rows = [
        row[:4]
        for row in read_table_rows(folders[data], "reviews")
        if None not in row[:3]
    ]
    split_rows = datasets.split_by_fraction(spark, folders[data]).collect()
    assert Counter(row[:4] for row in split_rows) == Counter(rows)
    expected = Counter(
        {
            user: 4 * count // 5
            for user, count in Counter(row[0] for row in rows).items()
        }
    )
    assert (
        Counter(row.reviewer_id for row in split_rows if row.fold == "train")
        == expected
    )


def test_split_by_fraction_randomizes_duplicates_independently(spark):
    df = spark.range(3_000).selectExpr(
        "id AS user_id", "explode(array(1, 1, 1, 1, 2)) AS item_id"
    )
    singleton_test_count = (
        split_by_fraction(df).where("fold = 'test' AND item_id = 2").count()
    )
    assert singleton_test_count == pytest.approx(600, abs=90)
