"""DuckDB reference queries for :mod:`affinity.queries.graphs`."""

ITEM_OFFSET = "(SELECT max(user_id) + 1 FROM interactions)"


def bidirectional_edges_sql(
    ratings_table: str, weight_expr: str, offset_expr: str = ITEM_OFFSET
) -> str:
    """Build SQL that emits a user-to-item and an item-to-user edge for each row of `ratings_table`."""
    return f"""
    SELECT user_id AS src, item_id + {offset_expr} AS dst, {weight_expr} AS weight FROM {ratings_table}
    UNION ALL SELECT item_id + {offset_expr}, user_id, {weight_expr} FROM {ratings_table}
    """


def normalize_edges_sql(edges_sql: str) -> str:
    """Build SQL that divides each edge weight by its source vertex's total outgoing weight."""
    return f"SELECT src, dst, weight / nullif(sum(weight) OVER (PARTITION BY src), 0) AS weight FROM ({edges_sql})"


def symmetrize_edges_sql(edges_sql: str) -> str:
    """Build SQL that adds the reverse of each edge and normalizes the weights."""
    return normalize_edges_sql(
        f"SELECT unnest([e.src, e.dst]) AS src, unnest([e.dst, e.src]) AS dst, weight FROM ({edges_sql}) e"
    )


TYPED_VERTICES = f"""
SELECT user_id AS vertex_id, 'user' AS kind, user_id AS id FROM interactions
UNION SELECT item_id + {ITEM_OFFSET}, 'item', item_id FROM interactions
"""

RATING_EDGES = normalize_edges_sql(
    bidirectional_edges_sql("interactions", "rating / 5")
)

_SHARED_OFFSET = (
    "(SELECT max(user_id) + 1 FROM (FROM interactions UNION ALL FROM holdout))"
)

FOLD_EDGES = f"""
WITH train AS (SELECT DISTINCT user_id, item_id, rating FROM interactions),
test AS (SELECT DISTINCT user_id, item_id, rating FROM holdout)
SELECT 'train' AS fold, * FROM ({normalize_edges_sql(bidirectional_edges_sql("train", "rating / 5", _SHARED_OFFSET))})
UNION ALL SELECT 'test', * FROM ({normalize_edges_sql(bidirectional_edges_sql("test", "rating / 5", _SHARED_OFFSET))})
"""

MERGED_EDGES = """
WITH triples AS (
    SELECT user_id, item_id, rating, bool_and(delivered) AS is_new
    FROM (SELECT *, false AS delivered FROM interactions UNION ALL SELECT *, true FROM holdout)
    GROUP BY ALL
),
edges AS (SELECT *, unnest(['user', 'item']) AS src_kind, unnest([user_id, item_id]) AS src FROM triples)
SELECT src_kind, user_id, item_id, rating, rating / nullif(sum(rating) OVER leaving, 0) AS weight,
    CASE WHEN is_new THEN 'new' WHEN bool_or(is_new) OVER leaving THEN 'rescaled' ELSE 'kept' END AS status
FROM edges
WINDOW leaving AS (PARTITION BY src_kind, src)
"""

GRAPH_VIOLATIONS = """
WITH ids AS (SELECT vertex_id FROM graph_vertices UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges),
facts AS (
    SELECT vertex_id, kind, count(src) AS out_edges, count(weight) AS weighted, sum(weight) AS weight_sum
    FROM ids LEFT JOIN graph_vertices USING (vertex_id) LEFT JOIN graph_edges ON src = vertex_id
    GROUP BY ALL
),
problems AS (
    SELECT *, 'unlisted' AS problem FROM facts WHERE kind IS NULL
    UNION ALL SELECT *, 'no_out_edges' FROM facts WHERE out_edges = 0
    UNION ALL SELECT *, 'null_weight' FROM facts WHERE weighted < out_edges
    UNION ALL SELECT *, 'bad_sum' FROM facts WHERE abs(weight_sum - 1) > 1e-6
)
SELECT vertex_id, problem, kind, out_edges, weight_sum FROM problems
"""

SYMMETRIZED_EDGES = symmetrize_edges_sql("SELECT * FROM graph_edges")

ADJACENCY_LISTS = f"""
SELECT src, list(dst ORDER BY dst) AS neighbors, count(*) AS degree FROM ({bidirectional_edges_sql("interactions", "1")}) GROUP BY src
"""

_ENGAGEMENT_WEIGHT = (
    "rating / 5 * (1 + 0.3 * ln(1e0 + vote)) * CASE WHEN verified THEN 1.2 ELSE 1 END"
)

TRANSITION_PROBABILITIES = f"""
SELECT src, dst, weight / (sum(weight) OVER (PARTITION BY src) + 1e-9) AS weight
FROM ({bidirectional_edges_sql("interactions", _ENGAGEMENT_WEIGHT)})
"""

WEIGHTED_ADJACENCY_LISTS = f"""
SELECT src, list(struct_pack(dst, weight) ORDER BY dst, weight) AS neighbors FROM ({TRANSITION_PROBABILITIES}) GROUP BY src
"""
