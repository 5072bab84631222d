from collections import Counter

import pytest

from affinity.operators.graph import Graph, build_adjacency_pages, find_graph_problems
from affinity.plans.increments import merge_ratings
from affinity.queries import graphs
from affinity.queries.graphs_sql import TRANSITION_PROBABILITIES
from affinity.sources.tables import create_local_df
from tests.support import assert_same_rows, to_multiset, run_sql


def make_ratings_df(spark, *rows):
    return create_local_df(spark, rows, "user_id bigint, item_id bigint, rating double")


def read_stored_graph(spark, graph_dir):
    return Graph(
        spark.read.parquet(str(graph_dir / "vertices")),
        spark.read.parquet(str(graph_dir / "edges")),
    )


def test_merging_a_batch_is_idempotent(spark, tmp_path, reports):
    merge_ratings(
        make_ratings_df(spark, (1, 1, 4.0), (2, 2, 5.0)), str(tmp_path), "first"
    )
    batch_df = make_ratings_df(spark, (1, 3, 1.0), (1, 3, 1.0), (2, 2, 5.0))
    expected = Counter(
        [
            ("user", 1, 1, 4.0, 0.8, "rescaled"),
            ("user", 1, 3, 1.0, 0.2, "new"),
            ("user", 2, 2, 5.0, 1.0, "kept"),
        ]
        + [
            ("item", 1, 1, 4.0, 1.0, "kept"),
            ("item", 1, 3, 1.0, 1.0, "new"),
            ("item", 2, 2, 5.0, 1.0, "kept"),
        ]
    )
    assert to_multiset(merge_ratings(batch_df, str(tmp_path), "second")) == expected
    assert to_multiset(merge_ratings(batch_df, str(tmp_path), "second")) == expected
    assert [report["edges_written"] for report in reports("graph merged")] == [4, 3, 0]


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_adjacency_pages_contain_each_neighbor_once(spark, folders, data):
    _, expected = run_sql(
        folders[data],
        f"SELECT src, dst, sum(weight) FROM ({TRANSITION_PROBABILITIES}) GROUP BY ALL",
    )
    pages_df = graphs.adjacency_pages(spark, folders[data])
    assert_same_rows(
        pages_df.selectExpr("src", "inline(neighbors)").collect(), expected
    )


def test_high_degree_vertex_is_split_into_small_pages(spark):
    pages = build_adjacency_pages(
        spark.range(5_000).selectExpr("0L AS src", "id AS dst", "1D AS weight"), 100
    ).collect()
    assert sorted(page.page_no for page in pages) == list(range(50))
    assert all(page.page_weight == len(page.neighbors) < 150 for page in pages)
