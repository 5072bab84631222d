"""DuckDB reference queries for the deterministic results in :mod:`affinity.queries.embeddings`."""

VECTORS_BY_KIND = """
SELECT CASE WHEN vertex_id <= last_user THEN 'user' ELSE 'item' END AS kind,
    CASE WHEN vertex_id <= last_user THEN vertex_id ELSE vertex_id - last_user - 1 END AS id, embedding
FROM (SELECT *, (SELECT max(vertex_id) FROM graph_vertices WHERE kind = 'user') AS last_user FROM vertex_vectors)
WHERE last_user IS NOT NULL
"""

TOP_POPULAR_ITEMS = """
WITH pool AS (
    SELECT vertex_id FROM graph_vertices JOIN graph_edges ON dst = vertex_id
    WHERE kind = 'item' GROUP BY vertex_id ORDER BY count(*) DESC, vertex_id LIMIT 5000
),
users AS (SELECT * FROM graph_vertices JOIN vertex_vectors USING (vertex_id) WHERE kind = 'user'),
items AS (SELECT * FROM pool JOIN vertex_vectors USING (vertex_id)),
pairs AS (
    SELECT users.vertex_id AS src, items.vertex_id AS dst,
        coalesce(list_dot_product(users.embedding::DOUBLE[], items.embedding::DOUBLE[]), 0) AS score
    FROM users, items
)
SELECT src AS user_vertex_id, dst AS item_vertex_id, score,
    row_number() OVER (PARTITION BY src ORDER BY score::FLOAT DESC, dst)::INTEGER AS rank_pos
FROM pairs ANTI JOIN graph_edges USING (src, dst)
QUALIFY rank_pos <= 5
"""
