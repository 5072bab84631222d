"""The bipartite user-item graph, with edges in both directions.

Users and items share one vertex id space: a user's vertex id is its `user_id`, and an item's is
its `item_id` plus an offset greater than every user id.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from affinity.functions.expressions import (
    EPSILON,
    double_literal,
    engagement_weight,
    alias_exprs,
    rating_weight,
)
from affinity.operators.degrees import ID_KEYS, unpivot_keys
from affinity.operators.skew import join_lookup_table, collect_sorted_lists

WEIGHT_SUM_TOLERANCE = 1e-6


class Graph(NamedTuple):
    """Vertices (`vertex_id`, `kind`) and directed edges (`src`, `dst`, `weight`)."""

    vertices: DataFrame
    edges: DataFrame


def get_item_offset(*rating_dfs: DataFrame) -> int:
    """Return the vertex id of item 0: the maximum user id across all inputs, plus one."""
    users = reduce(DataFrame.union, (df.select("user_id") for df in rating_dfs))
    return users.selectExpr("coalesce(max(user_id) + 1, 0)").first()[0]


def build_vertices(ratings: DataFrame, offset: int) -> DataFrame:
    """Return one row per user and per item, with its `vertex_id`, `kind` and original `id`."""
    keys = unpivot_keys(ratings).distinct()
    return keys.selectExpr(
        f"key + IF(kind = 'item', {offset}L, 0L) AS vertex_id", "kind", "key AS id"
    )


def decode_vertex_ids(df: DataFrame, offset: int) -> DataFrame:
    """Replace `vertex_id` with the corresponding `kind` and original `id`."""
    return df.selectExpr(
        f"IF(vertex_id < {offset}L, 'user', 'item') AS kind",
        f"IF(vertex_id < {offset}L, vertex_id, vertex_id - {offset}L) AS id",
        *(column for column in df.columns if column != "vertex_id"),
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate on user, item and rating. Different ratings for the same pair are kept."""
    return ratings.select(*ID_KEYS, "rating").distinct()


def build_bidirectional_edges(
    ratings: DataFrame, offset: int, weight_expr: str
) -> DataFrame:
    """Build an edge in each direction per row, weighted by SQL `weight_expr`. Repeated pairs yield parallel edges."""
    edges = ratings.selectExpr(
        "bigint(user_id) AS a", f"item_id + {offset}L AS b", f"{weight_expr} AS weight"
    )
    return edges.selectExpr("stack(2, a, b, b, a) AS (src, dst)", "weight")


def build_merged_edges(ratings: DataFrame, offset: int, weight_expr: str) -> DataFrame:
    """Build an edge in each direction per pair, weighted by the sum of its positive row weights."""
    positive_weights = ratings.selectExpr(*ID_KEYS, f"{weight_expr} AS weight").where(
        "weight > 0"
    )
    return build_bidirectional_edges(
        positive_weights.groupBy(*ID_KEYS).agg(*alias_exprs(weight="sum(weight)")),
        offset,
        "weight",
    )


def normalize_weights(edges: DataFrame, slack: float = 0.0) -> DataFrame:
    """Divide each weight by the total outgoing weight of its `src` plus `slack`. A zero denominator yields null."""
    totals = edges.groupBy("src").agg(*alias_exprs(total="sum(weight)"))
    normalized_expr = f"try_divide(weight, total + {double_literal(slack)}) AS weight"
    return join_lookup_table(edges, totals, "src").selectExpr(
        "src", "dst", normalized_expr
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge and apply :func:`normalize_weights`. Parallel edges are not merged."""
    return normalize_weights(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )


def build_rating_graph(
    ratings: DataFrame, offset: int, distinct: bool = False
) -> Graph:
    """Build a graph in which each vertex's outgoing weights are proportional to the ratings and sum to 1.

    If `distinct` is set, identical ratings for the same pair are deduplicated first.
    """
    edge_ratings = deduplicate_ratings(ratings) if distinct else ratings
    edges = normalize_weights(
        build_bidirectional_edges(edge_ratings, offset, rating_weight())
    )
    return Graph(build_vertices(ratings, offset).drop("id"), edges)


def build_pagerank_graph(
    ratings: DataFrame, offset: int, distinct: bool = True
) -> Graph:
    """Build the PageRank graph: all vertices, with edges for positive ratings only; see :func:`build_rating_graph`."""
    edges = build_rating_graph(ratings.where("rating > 0"), offset, distinct).edges
    return Graph(build_vertices(ratings, offset).drop("id"), edges)


def find_graph_problems(graph: Graph) -> DataFrame:
    """Return one row per invalid vertex and `problem`: 'unlisted', 'no_out_edges', 'null_weight' or 'bad_sum'."""
    endpoints = graph.edges.selectExpr(
        "stack(2, src, true, weight, dst, false, NULL) AS (vertex_id, leaves, weight)"
    )
    vertex_refs = endpoints.unionByName(
        graph.vertices.select("vertex_id", "kind"), allowMissingColumns=True
    )
    agg_exprs = alias_exprs(
        kind="CASE max(kind = 'user') WHEN true THEN 'user' WHEN false THEN 'item' END",
        out_edges="count_if(leaves)",
        weighted_edges="count(weight)",
        weight_sum="sum(weight)",
    )
    checks_expr = f"""stack(4,
        'unlisted', kind IS NULL,
        'no_out_edges', out_edges = 0,
        'null_weight', weighted_edges < out_edges,
        'bad_sum', abs(weight_sum - 1) > {double_literal(WEIGHT_SUM_TOLERANCE)}) AS (problem, applies)"""
    check_results = (
        vertex_refs.groupBy("vertex_id").agg(*agg_exprs).selectExpr("*", checks_expr)
    )
    return check_results.where("applies").select(
        "vertex_id", "problem", "kind", "out_edges", "weight_sum"
    )


def build_adjacency_lists(ratings: DataFrame, offset: int) -> DataFrame:
    """Return each vertex's `degree` and its `neighbors` in ascending order, with one entry per rating.

    This format is for export only and no operator reads it, as a high-degree vertex becomes one
    very large row. See :func:`build_adjacency_pages` for rows of bounded size.
    """
    adjacency_lists = collect_sorted_lists(
        build_bidirectional_edges(ratings, offset, "1D"), "src", "dst", "neighbors"
    )
    return adjacency_lists.selectExpr("*", "bigint(size(neighbors)) AS degree")


def compute_transition_probabilities(
    ratings: DataFrame, offset: int, weight_expr: str = engagement_weight()
) -> DataFrame:
    """Return edges weighted by random walk transition probability, or 0 if all of a vertex's ratings are 0."""
    return normalize_weights(
        build_bidirectional_edges(ratings, offset, weight_expr), slack=EPSILON
    )


def build_weighted_adjacency_lists(
    ratings: DataFrame, offset: int, weight_expr: str = engagement_weight()
) -> DataFrame:
    """Collect :func:`compute_transition_probabilities` into a `neighbors` array per vertex, sorted by dst and weight."""
    return collect_sorted_lists(
        compute_transition_probabilities(ratings, offset, weight_expr),
        "src",
        "struct(dst, weight)",
        "neighbors",
    )


def build_adjacency_pages(edges: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Split adjacency lists into pages of about `page_size` neighbors, so high-degree vertices span many rows.

    Parallel edges are merged. Each neighbor is assigned to page ``pmod(xxhash64(dst), page_count)``.
    `page_weight` supports two-stage sampling: first a page, then a neighbor within it.
    """
    merged = edges.groupBy("src", "dst").agg(*alias_exprs(weight="sum(weight)"))
    page_counts = merged.groupBy("src").agg(
        *alias_exprs(page_count=f"ceil(count(*) / {page_size})")
    )
    paged = join_lookup_table(merged, page_counts, "src").selectExpr(
        "*", "pmod(xxhash64(dst), page_count) AS page_no"
    )
    agg_exprs = alias_exprs(
        page_weight="sum(weight)",
        neighbors="sort_array(collect_list(struct(dst, weight)))",
    )
    return paged.groupBy("src", "page_no", "page_count").agg(*agg_exprs)
