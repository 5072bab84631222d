"""Personalized PageRank from a single source vertex.

In each round, a vertex sums ``score(src) * weight`` over its incoming edges and scales the result
by ``1 - restart``; `restart` is then added to the source. Weights are used as given, and score
that reaches a dangling vertex or one missing from the vertex table is not redistributed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from affinity.functions.expressions import bigint_literal, double_literal, alias_exprs
from affinity.lineage import checkpoint, checkpoint_and_count, checkpoint_measured
from affinity.operators.edge_index import EdgeIndex
from affinity.operators.graph import Graph
from affinity.operators.ranking import descending_score_order
from affinity.operators.skew import join_lookup_table, global_top_k

RESTART_PROBABILITY = 0.15
DEFAULT_SOURCE = 10
ROUNDS_PER_CHECKPOINT = 5

TRACE_SCHEMA = "round_no int, total_change double, max_change double, total_score double, reached bigint"


class RoundStats(NamedTuple):
    """Score changes and totals for one PageRank round."""

    round_no: int
    total_change: float
    max_change: float
    total_score: float
    reached: int


@dataclass(frozen=True)
class PageRankResult:
    """The graph's vertices with their `score`, per-round statistics and convergence status."""

    scores: DataFrame
    trace: list[RoundStats]
    converged: bool


@dataclass(frozen=True)
class PageRankApproximation:
    """The graph's vertices with their `score`, and a bound on the total absolute error."""

    scores: DataFrame
    rounds: int
    error_bound: float


def choose_source(
    vertices: DataFrame, preferred: int | None = DEFAULT_SOURCE
) -> int | None:
    """Return `preferred` if it is a user vertex, otherwise the lowest user vertex id, or None if there are no users."""
    source_expr = f"coalesce(min(IF(vertex_id = {bigint_literal(preferred)}, vertex_id, NULL)), min(vertex_id))"
    return vertices.where("kind = 'user'").selectExpr(source_expr).first()[0]


def find_first_user_with_edges(graph: Graph) -> int | None:
    """Return the lowest user vertex id with an outgoing edge, if any."""
    src_vertices = graph.edges.selectExpr("src AS vertex_id").distinct()
    return choose_source(
        graph.vertices.join(src_vertices, "vertex_id", "left_semi"), preferred=None
    )


def describe_source(graph: Graph, source: int | None) -> DataFrame:
    """Return one row indicating whether `source` exists, is a user and has outgoing edges."""
    source_vertex = graph.vertices.where(
        f"vertex_id = {bigint_literal(source)}"
    ).select("kind")
    outgoing_edges = graph.edges.where(f"src = {bigint_literal(source)}").selectExpr(
        "'edge' AS kind"
    )
    return source_vertex.union(outgoing_edges).selectExpr(
        f"{bigint_literal(source)} AS source",
        "count_if(kind != 'edge') > 0 AS exists",
        "count_if(kind = 'user') > 0 AS is_user",
        "count_if(kind = 'edge') > 0 AS has_edges",
    )


def personalized_pagerank(
    graph: Graph,
    source: int | None,
    restart: float = RESTART_PROBABILITY,
    rounds: int = 20,
    tolerance: float = 1e-6,
    stop_on: Literal["max_change", "total_change"] = "max_change",
) -> PageRankResult:
    """Run PageRank for up to `rounds` rounds, stopping once the `stop_on` metric is below `tolerance`.

    The source starts with a score of 1. If it is not in the vertex table, all scores are 0.
    """
    validate_restart(restart)
    trace: list[RoundStats] = []
    converged = False
    scores = _start(graph, source)
    with _build_edge_index(graph) as index:
        while not converged and len(trace) < rounds:
            steps = range(1, min(ROUNDS_PER_CHECKPOINT, rounds - len(trace)) + 1)
            # Keep a score column per round, so one checkpoint suffices whichever round converges.
            history = scores.selectExpr("src", "score AS score_0")
            for step in steps:
                agg_exprs = {
                    f"score_{previous_step}": _previous_score_expr(
                        f"score_{previous_step}"
                    )
                    for previous_step in range(step)
                }
                agg_exprs[f"score_{step}"] = _next_score_expr(
                    f"score_{step - 1}", source, restart
                )
                history = _propagate_scores(index, history, agg_exprs)
            metric_exprs = {
                name: expr
                for step in steps
                for name, expr in _round_metric_exprs(step).items()
            }
            history, metrics = checkpoint_measured(history, **metric_exprs)

            for step in steps:
                trace.append(
                    RoundStats(
                        len(trace) + 1,
                        *(metrics[name] for name in _round_metric_exprs(step)),
                    )
                )
                converged = getattr(trace[-1], stop_on) < tolerance
                if converged:
                    break
            scores = history.selectExpr("src", f"score_{step} AS score")
    return PageRankResult(_with_scores(graph.vertices, scores), trace, converged)


def run_pagerank_to_convergence(
    graph: Graph,
    source: int | None,
    max_error: float = 1e-4,
    restart: float = RESTART_PROBABILITY,
    max_rounds: int = 1_000,
    save_state: Callable[
        [int, DataFrame], DataFrame
    ] = lambda completed_rounds, state: checkpoint(state),
) -> PageRankApproximation:
    """Run PageRank until the total absolute error bound is within `max_error` or `max_rounds` is reached.

    Every few rounds, the state is passed to `save_state`, which returns the persisted DataFrame.
    The state is passed unevaluated, so returning a copy saved by an earlier run skips those rounds.

    The graph must be normalized and built from bidirectional edges. Its transition matrix then has
    real eigenvalues, and second-order Richardson iteration needs about a third as many rounds as
    power iteration.
    """
    validate_restart(restart)
    damping = 1 - restart
    relaxation = double_literal(2 / (1 + math.sqrt(1 - damping**2)))
    power_step_expr = _next_score_expr("guess", source, restart)
    agg_exprs = {
        "guess": f"{relaxation} * {power_step_expr} + (1 - {relaxation}) * {_previous_score_expr('last_guess')}",
        "last_guess": _previous_score_expr("guess"),
        "score": f"greatest({power_step_expr}, 0D)",
        # A power iteration step is a contraction by `damping`, which bounds its result's distance from the fixed point.
        "error": f"abs({power_step_expr} - {_previous_score_expr('guess')}) * {double_literal(damping / restart)}",
    }
    state = _start(graph, source).selectExpr(
        "*", "score AS guess", "score AS last_guess"
    )
    completed_rounds, error_bound = 0, math.inf
    with _build_edge_index(graph) as index:
        while error_bound > max_error and completed_rounds < max_rounds:
            for _ in range(ROUNDS_PER_CHECKPOINT):
                state = _propagate_scores(
                    index, state.select("src", "guess", "last_guess"), agg_exprs
                )
            completed_rounds += ROUNDS_PER_CHECKPOINT
            state = save_state(completed_rounds, state)
            error_bound = state.selectExpr("coalesce(sum(error), 0D)").first()[0]
    return PageRankApproximation(
        _with_scores(graph.vertices, state), completed_rounds, error_bound
    )


def get_top_vertices(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` vertices by score, with `rank_pos`."""
    return global_top_k(scores, descending_score_order("float(score)", "vertex_id"), k)


def get_top_items(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` item vertices by score, with `rank_pos`."""
    return get_top_vertices(scores.where("kind = 'item'"), k)


def flag_seen(items: DataFrame, edges: DataFrame, source: int | None) -> DataFrame:
    """Add a `seen` flag indicating whether there is an edge from `source` to the vertex."""
    neighbors = (
        edges.where(f"src = {bigint_literal(source)}")
        .selectExpr("dst AS vertex_id", "true AS seen")
        .distinct()
    )
    return items.join(neighbors, "vertex_id", "left").selectExpr(
        *items.columns, "coalesce(seen, false) AS seen"
    )


def validate_restart(restart: float) -> None:
    if not 0 < restart <= 1:
        raise ValueError(
            f"the restart share must be above 0 and at most 1, got {restart}"
        )


def _build_edge_index(graph: Graph) -> EdgeIndex:
    vertex_ids = graph.vertices.selectExpr("vertex_id AS dst")
    merged = (
        graph.edges.where("weight != 0")
        .groupBy("src", "dst")
        .agg(*alias_exprs(weight="sum(weight)"))
    )
    valid_edges = join_lookup_table(merged, vertex_ids, "dst", "left_semi").selectExpr(
        "src", "dst", "weight", "0D AS own"
    )
    # Zero-weight self-loops carry each vertex's previous scores forward, which avoids a join per round.
    self_loops = vertex_ids.selectExpr("dst AS src", "dst", "0D AS weight", "1D AS own")
    return EdgeIndex(*checkpoint_and_count(valid_edges.union(self_loops)))


def _start(graph: Graph, source: int | None) -> DataFrame:
    return graph.vertices.where(f"vertex_id = {bigint_literal(source)}").selectExpr(
        "vertex_id AS src", "1D AS score"
    )


def _with_scores(vertices: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each vertex's `score` from `scores` (keyed by `src`), defaulting to 0 for unreached vertices."""
    vertex_scores = scores.selectExpr("src AS vertex_id", "score")
    return vertices.join(vertex_scores, "vertex_id", "left").selectExpr(
        *vertices.columns, "coalesce(score, 0D) AS score"
    )


def _propagate_scores(
    index: EdgeIndex, state: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    return (
        index.send(state)
        .groupBy("dst")
        .agg(*alias_exprs(**agg_exprs))
        .withColumnRenamed("dst", "src")
    )


def _previous_score_expr(column: str) -> str:
    return f"sum(own * {column})"


def _next_score_expr(column: str, source: int | None, restart: float) -> str:
    return f"({double_literal(1 - restart)} * sum(weight * {column}) + IF(dst = {bigint_literal(source)}, {double_literal(restart)}, 0D))"


def _round_metric_exprs(step: int) -> dict[str, str]:
    change_expr = f"abs(score_{step} - score_{step - 1})"
    return {
        f"total_change_{step}": f"coalesce(sum({change_expr}), 0D)",
        f"max_change_{step}": f"coalesce(max({change_expr}), 0D)",
        f"total_score_{step}": f"coalesce(sum(score_{step}), 0D)",
        f"reached_{step}": f"count_if(score_{step} > 0)",
    }
