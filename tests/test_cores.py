from collections import Counter
from itertools import count

import pytest

from affinity.operators.cleaning import select_complete_ratings
from affinity.operators.cores import (
    _h_index,
    compute_core_numbers,
    summarize_core_rounds,
    k_core,
)
from affinity.queries import cores
from affinity.sources.tables import load_table, create_local_df
from tests import brute_force
from tests.support import to_multiset, read_table_rows


def make_path_graph_df(spark, num_edges):
    return create_local_df(
        spark,
        [(n // 2, (n + 1) // 2) for n in range(num_edges)],
        "user_id bigint, item_id bigint",
    )


def test_k_core_reports_convergence(spark):
    partial_result = k_core(make_path_graph_df(spark, 9), k=2, rounds=1)
    assert (
        partial_result.row_counts,
        partial_result.converged,
        partial_result.rows.count(),
    ) == ([6], False, 6)
    converged_result = k_core(make_path_graph_df(spark, 9), k=2)
    assert (
        converged_result.row_counts,
        converged_result.converged,
        converged_result.rows.count(),
    ) == ([6, 2, 0, 0], True, 0)


def test_round_summary_runs_to_convergence_for_empty_core(spark):
    item_summary_df = (
        summarize_core_rounds(make_path_graph_df(spark, 3), k=5)
        .where("kind = 'item'")
        .drop("kind")
    )
    assert to_multiset(item_summary_df) == Counter(
        (n, 0, 0, None, None, None, None, n == 2) for n in (1, 2)
    )


@pytest.mark.parametrize(("k", "rounds"), [(0, 1), (2, 0)])
def test_k_core_rejects_invalid_parameters(spark, k, rounds):
    with pytest.raises(ValueError, match="at least 1"):
        k_core(make_path_graph_df(spark, 3), k, rounds)


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_core_numbers_match_peeling_for_every_k(spark, folders, both_plans, data):
    edges = read_table_rows(folders[data], "interactions", "user_id", "item_id")
    degrees = Counter(
        vertex for edge in edges for vertex in zip(("user", "item"), edge)
    )
    core_numbers = {}
    for k in count(1):
        edges = brute_force.k_core(edges, k)
        if not edges:
            break
        core_numbers |= {
            vertex: k for edge in edges for vertex in zip(("user", "item"), edge)
        }
    expected = Counter(
        (*vertex, degrees[vertex], core_numbers[vertex]) for vertex in degrees
    )
    assert to_multiset(cores.core_numbers(spark, folders[data])) == expected


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_sampled_sweep_uses_same_sample_for_every_k(spark, folders, data):
    ratings_df = select_complete_ratings(load_table(spark, folders[data], "reviews"))
    total_rows = ratings_df.count()
    sample = ratings_df.sample(0.3, 42).collect()
    assert len(sample) == pytest.approx(0.3 * total_rows, abs=2 * total_rows**0.5)
    expected = Counter()
    for k in (2, 3, 4, 5):
        core_rows = brute_force.k_core(sample, k, rounds=5)
        core_counts = (
            len({row[0] for row in core_rows}),
            len({row[1] for row in core_rows}),
            len(core_rows),
        )
        expected[k, total_rows, len(sample), *core_counts, k == 2] = 1
    assert to_multiset(cores.k_core_sweep_sampled(spark, folders[data])) == expected


def test_tuned_job_reports_trials_and_rounds(spark, folders, reports):
    stored_df = cores.k_core_tuned_job(spark, folders["small"])
    assert reports("input")[0]["rows"] == len(
        read_table_rows(folders["small"], "reviews")
    )
    assert [trial["k"] for trial in reports("core trial")] == [2, 3, 4, 5]
    assert reports("core")[0]["rows_after_each_round"][-1] == stored_df.count()


def test_converged_vertices_are_not_recomputed_for_large_graphs(
    spark, large_plans, monkeypatch
):
    message_counts = []

    def h_index_spy(messages_df, kind):
        message_counts.append(messages_df.count())
        return _h_index(messages_df, kind)

    monkeypatch.setattr("affinity.operators.cores._h_index", h_index_spy)
    biclique_df = spark.range(100).selectExpr(
        "100 + id DIV 10 AS user_id", "100 + id % 10 AS item_id"
    )
    core_numbers_df = compute_core_numbers(
        make_path_graph_df(spark, 10).union(biclique_df)
    )
    assert to_multiset(core_numbers_df.selectExpr("id >= 100", "core_number")) == {
        (False, 1): 11,
        (True, 10): 20,
    }
    assert message_counts[:2] == [110, 110] and 0 < max(message_counts[2:]) <= 4
