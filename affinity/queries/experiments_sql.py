"""DuckDB reference queries for the results in :mod:`affinity.queries.experiments` that need no train/test split."""

from affinity.queries.cores_sql import core_rows
from affinity.queries.datasets_sql import ids_by_frequency_sql
from affinity.queries.graphs_sql import (
    normalize_edges_sql,
    symmetrize_edges_sql,
    bidirectional_edges_sql,
)
from affinity.queries.ingestion_sql import LOADED_RATINGS, LOADED_REVIEWS
from affinity.queries.pagerank_sql import TOP_10_ITEMS, single_source_pagerank_sql

_KEYED_REVIEWS = (
    f"SELECT * RENAME (user_id AS reviewer_id, item_id AS asin) FROM ({LOADED_REVIEWS})"
)

PREPARED_REVIEWS = f"""
SELECT user_id, item_id, rating, unix_time, verified, vote, review_text, summary
FROM ({ids_by_frequency_sql(core_rows(_KEYED_REVIEWS, k=2, rounds=10))})
"""

_ENCODED_RATINGS = f"""
SELECT *, dense_rank() OVER (ORDER BY reviewer_id) AS user_id, dense_rank() OVER (ORDER BY asin) AS item_id
FROM ({core_rows(LOADED_RATINGS, k=2, rounds=10)})
"""
_OFFSET = "(SELECT max(user_id) + 1 FROM numbered)"
_VERTICES = f"""
SELECT DISTINCT * FROM (
    SELECT user_id AS vertex_id, 'user' AS kind, reviewer_id AS text_key FROM numbered
    UNION ALL SELECT item_id + {_OFFSET}, 'item', asin FROM numbered
)
"""
_EDGES = normalize_edges_sql(
    bidirectional_edges_sql(
        "(SELECT * FROM numbered WHERE overall > 0)", "overall", _OFFSET
    )
)

NAMED_VERTEX_SCORES = f"""
WITH numbered AS MATERIALIZED ({_ENCODED_RATINGS})
SELECT * FROM ({single_source_pagerank_sql(_VERTICES, _EDGES, 10, "max_change < 1e-6")} SELECT * FROM scores)
"""

TOP_PRODUCTS = f"""
WITH numbered AS MATERIALIZED ({_ENCODED_RATINGS})
SELECT * FROM (
    {single_source_pagerank_sql(_VERTICES, symmetrize_edges_sql(_EDGES), 20, "total_change < 1e-6")}
    SELECT (SELECT text_key FROM listed JOIN origin USING (vertex_id)) AS reviewer_id, rank_pos, text_key AS asin, score
    FROM ({TOP_10_ITEMS})
)
"""
