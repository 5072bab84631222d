"""Test that operators return exact results and mitigate skew when one key holds a third of the rows."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from affinity.lineage import checkpoint_and_count
from affinity.operators.edge_index import EdgeIndex
from affinity.operators.graph import normalize_weights
from affinity.operators.numbering import number_rows, add_running_total
from affinity.operators.skew import (
    BROADCAST_VALUES,
    join_lookup_table,
    repeat_rows,
    with_join_hint,
    collect_sorted_lists,
    top_k_per_group,
)
from affinity.session import temporary_settings
from affinity.sources.tables import create_local_df
from tests.support import to_multiset, get_executed_plan, largest_partition_fraction

# Adaptive query execution (AQE) thresholds, scaled down to match the test data.
SMALL_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_edges(spark, num_edges=30_000):
    ids_df = spark.range(num_edges, numPartitions=8)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS src", "id AS dst", "1D AS weight"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations(spark, large_plans, how):
    edges_df = make_skewed_edges(spark)
    joined_df = join_lookup_table(
        edges_df, edges_df.where("src != 5").groupBy("src").count(), "src", how
    )
    with temporary_settings(spark, SMALL_THRESHOLDS):
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("src").agg(F.sum("dst"))
        )


def test_normalize_weights_uses_skew_join(spark, large_plans):
    with temporary_settings(spark, SMALL_THRESHOLDS):
        assert "skew=true" in get_executed_plan(
            normalize_weights(make_skewed_edges(spark))
        )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(make_skewed_edges(spark), ["src"], [F.desc("dst")], 2)
    assert "Partial" in get_executed_plan(top_k_df).split("Exchange")[-1]
    assert to_multiset(top_k_df.where("src = 0").select("dst", "rank_pos")) == Counter(
        [(29_997, 1), (29_994, 2)]
    )


@pytest.mark.parametrize(
    ("values", "broadcast"), [(10, True), (BROADCAST_VALUES + 1, False)]
)
def test_join_hint_broadcasts_only_within_threshold(spark, values, broadcast):
    plan = get_executed_plan(
        spark.range(100)
        .hint("merge")
        .join(with_join_hint(spark.range(10), values), "id")
    )
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_repeat_rows_indexes_each_copy(spark):
    repeat_counts = {
        "none": 0,
        "one": 1,
        "chunk": 10,
        "over": 11,
        "two chunks": 20,
        "hot": 995,
    }
    repeated_df = repeat_rows(
        create_local_df(spark, repeat_counts.items(), "name string, n int"),
        "n",
        "nth",
        chunk=10,
    )
    assert to_multiset(repeated_df) == Counter(
        (name, n, nth) for name, n in repeat_counts.items() for nth in range(n)
    )
    assert largest_partition_fraction(repeated_df) < 0.6


def test_collect_sorted_lists_range_partitions_hot_key_and_preserves_values(
    spark, large_plans
):
    edges_df = make_skewed_edges(spark, 3_000).selectExpr(
        "src", "pmod(hash(dst), 400) AS dst"
    )
    expected = defaultdict(list)
    for src, dst in sorted(edges_df.collect()):
        expected[src].append(dst)
    adjacency_df = collect_sorted_lists(edges_df, "src", "dst", "neighbors", chunk=100)
    assert dict(adjacency_df.collect()) == expected
    assert "rangepartitioning" in get_executed_plan(adjacency_df)


def test_number_rows_is_consecutive_across_partitions(spark, large_plans):
    numbered_df = number_rows(
        make_skewed_edges(spark, 3_000), ["src", F.desc("dst")], "position"
    )
    rows = sorted(numbered_df.collect(), key=lambda row: (row.src, -row.dst))
    assert [row.position for row in rows] == list(range(3_000))
    assert largest_partition_fraction(numbered_df) < 0.25


def test_running_total_accumulates_across_partitions(spark, large_plans):
    amounts_df = make_skewed_edges(spark, 3_000).selectExpr(
        "src", "dst", "dst * 4294967296 AS amount"
    )
    rows = sorted(
        add_running_total(amounts_df, ["src", "dst"], "amount", "before").collect()
    )
    assert [row.before for row in rows] == list(
        accumulate((row.amount for row in rows[:-1]), initial=0)
    )


def test_edge_index_salts_hot_key_and_sends_one_message_per_edge(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr("affinity.operators.edge_index.MOST_EDGES_PER_TASK", 1_500)
    with EdgeIndex(*checkpoint_and_count(make_skewed_edges(spark))) as index:
        assert largest_partition_fraction(index.edges) < 0.15
        messages_df = index.send(
            spark.range(997).selectExpr("id AS src", "id + 1 AS message")
        )
        assert to_multiset(messages_df.select("dst", "message")) == to_multiset(
            make_skewed_edges(spark).selectExpr("dst", "src + 1")
        )
