"""DuckDB SQL equivalents of the queries in :mod:`affinity.queries.pagerank`."""

from affinity.queries.evaluation_sql import (
    mean_metrics_sql,
    top_k_per_user_sql,
    user_metrics_sql,
)
from affinity.queries.graphs_sql import (
    ITEM_OFFSET,
    TYPED_VERTICES,
    normalize_edges_sql,
    symmetrize_edges_sql,
    bidirectional_edges_sql,
)

DEFAULT_SOURCE = "SELECT vertex_id FROM listed WHERE kind = 'user' ORDER BY vertex_id != 10, vertex_id LIMIT 1"


def single_source_pagerank_sql(
    vertices_sql: str,
    edges_sql: str,
    max_iterations: int,
    stop_condition: str = "false",
    source_sql: str = DEFAULT_SOURCE,
) -> str:
    """Build personalized PageRank CTEs, ending in `trace` (one row per iteration) and the final `scores`."""
    return f"""
    WITH RECURSIVE listed AS MATERIALIZED ({vertices_sql}),
    links AS MATERIALIZED ({edges_sql}),
    origin AS MATERIALIZED ({source_sql}),
    history AS (
        SELECT 0 AS round_no, vertex_id, home, home AS score, 0e0 AS change
        FROM (SELECT vertex_id, (vertex_id IN (FROM origin))::DOUBLE AS home FROM listed)
        UNION ALL
        SELECT round_no + 1, vertex_id, home, next_score, abs(next_score - score)
        FROM (
            SELECT history.*, 0.85 * coalesce(received, 0) + 0.15 * home AS next_score
            FROM history LEFT JOIN (
                SELECT dst, sum(score * weight) AS received FROM history JOIN links ON src = vertex_id GROUP BY dst
            ) ON dst = vertex_id
            WHERE round_no < {max_iterations}
        )
    ),
    trace AS (
        SELECT round_no, coalesce(sum(change), 0) AS total_change, coalesce(max(change), 0) AS max_change,
            coalesce(sum(score), 0) AS total_score, count(*) FILTER (score > 0) AS reached
        FROM (SELECT unnest(generate_series(1, {max_iterations}))::INTEGER AS round_no) LEFT JOIN history USING (round_no)
        GROUP BY round_no
    ),
    scores AS (
        SELECT listed.*, score FROM listed JOIN history USING (vertex_id)
        WHERE round_no = (SELECT coalesce(min(round_no), {max_iterations}) FROM trace WHERE {stop_condition})
    )
    """


TOP_10_ITEMS = """
SELECT *, row_number() OVER (ORDER BY score::FLOAT DESC, vertex_id)::INTEGER AS rank_pos
FROM scores WHERE kind = 'item' QUALIFY rank_pos <= 10
"""

_VERTICES = "SELECT * FROM graph_vertices"
_EDGES = "SELECT * FROM graph_edges"

SYMMETRIC_TOP_ITEMS = f"""
{single_source_pagerank_sql(_VERTICES, symmetrize_edges_sql(f"{_EDGES} WHERE weight > 0"), 20, "total_change < 1e-6")}
SELECT rank_pos, vertex_id, score, vertex_id IN (SELECT dst FROM graph_edges WHERE src IN (FROM origin)) AS seen
FROM ({TOP_10_ITEMS})
"""

VERTEX_SCORES = f"{single_source_pagerank_sql(_VERTICES, _EDGES, 20, 'max_change < 1e-6')} SELECT * FROM scores"

_FIRST_CONNECTED_USER = """
SELECT vertex_id FROM listed WHERE kind = 'user' AND vertex_id IN (SELECT src FROM links) ORDER BY vertex_id LIMIT 1
"""

QUICK_TOP_ITEMS = f"""
{single_source_pagerank_sql(_VERTICES, _EDGES, 10, "max_change < 1e-4", _FIRST_CONNECTED_USER)}
SELECT (FROM origin) AS source_id, rank_pos, vertex_id, score FROM ({TOP_10_ITEMS}) WHERE EXISTS (FROM origin)
"""

CONVERGENCE_TRACE = (
    f"{single_source_pagerank_sql(_VERTICES, _EDGES, 20)} SELECT * FROM trace"
)

_TRANSITION_EDGES = normalize_edges_sql(
    bidirectional_edges_sql(
        "(SELECT DISTINCT user_id, item_id, rating FROM interactions WHERE rating > 0)",
        "rating",
    )
)

_REACHED_UNSEEN_ITEMS = """
SELECT * FROM (SELECT (FROM origin) AS user_id, id AS item_id, score FROM scores WHERE kind = 'item' AND score > 0)
ANTI JOIN interactions USING (user_id, item_id)
"""

UNSEEN_TOP_ITEMS = f"""
{single_source_pagerank_sql(TYPED_VERTICES, _TRANSITION_EDGES, 10, "max_change < 1e-6")}
{top_k_per_user_sql(_REACHED_UNSEEN_ITEMS, 10, "score::FLOAT")}
"""


def pruned_scores_sql(
    scores_per_vertex: int = 100,
    sources: str = f"SELECT user_id FROM holdout WHERE user_id < {ITEM_OFFSET}",
) -> str:
    """Build SQL for the top PageRank scores retained per vertex after each of 12 iterations."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({_TRANSITION_EDGES}),
    origins AS MATERIALIZED (SELECT DISTINCT src AS source FROM links WHERE src IN ({sources})),
    history AS (
        SELECT 0 AS round_no, source AS vertex_id, source, 1e0 AS score FROM origins
        UNION ALL
        SELECT * FROM (
            SELECT round_no + 1, vertex_id, source, sum(part) AS score
            FROM (
                SELECT round_no, dst AS vertex_id, source, 0.85 * score * weight AS part
                FROM history JOIN links ON src = history.vertex_id
                UNION ALL SELECT (SELECT max(round_no) FROM history), source, source, 0.15 FROM origins
            )
            WHERE round_no < 12
            GROUP BY round_no, vertex_id, source
        ) QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY score::FLOAT DESC, source) <= {scores_per_vertex}
    )
    SELECT * FROM history
    """


def pagerank_lists(iterations: int = 12, scores_per_vertex: int = 100) -> str:
    """Build SQL for the top five unseen items per test user."""
    unseen_sql = f"""
    SELECT * FROM (
        SELECT source AS user_id, vertex_id - {ITEM_OFFSET} AS item_id, score FROM ({pruned_scores_sql(scores_per_vertex)})
        WHERE round_no = {iterations} AND vertex_id >= {ITEM_OFFSET}
    ) ANTI JOIN interactions USING (user_id, item_id)
    """
    return top_k_per_user_sql(unseen_sql, score="score::FLOAT")


RETAINED_SCORES = f"""
SELECT CASE WHEN vertex_id < {ITEM_OFFSET} THEN 'user' ELSE 'item' END AS kind,
    CASE WHEN vertex_id < {ITEM_OFFSET} THEN vertex_id ELSE vertex_id - {ITEM_OFFSET} END AS id,
    source AS source_user_id, score
FROM ({pruned_scores_sql()}) WHERE round_no = 12
"""

SPREAD_BY_ROUND = f"""
SELECT round_no, count(DISTINCT vertex_id) AS vertex_count, count(score) AS score_count,
    coalesce(sum(score), 0) AS total_score
FROM (SELECT unnest(generate_series(1, 12))::INTEGER AS round_no) LEFT JOIN ({pruned_scores_sql()}) USING (round_no)
GROUP BY round_no
"""

PAGERANK_RECOMMENDATIONS = pagerank_lists()

PAGERANK_METRICS = f"""
WITH lists AS MATERIALIZED ({PAGERANK_RECOMMENDATIONS})
SELECT (SELECT count(*) FROM lists) AS recommendation_count, * FROM ({mean_metrics_sql(user_metrics_sql("FROM lists"))})
"""

PAGERANK_METRICS_BY_SETTING = " UNION ALL ".join(
    f"SELECT {iterations} AS round_count, {scores_per_vertex} AS per_vertex, * "
    f"FROM ({mean_metrics_sql(user_metrics_sql(pagerank_lists(iterations, scores_per_vertex)))})"
    for iterations in (8, 12)
    for scores_per_vertex in (20, 100)
)

RELATED_ITEMS = f"""
SELECT source - {ITEM_OFFSET} AS item_id, vertex_id - {ITEM_OFFSET} AS related_item_id, score,
    row_number() OVER (PARTITION BY source ORDER BY score::FLOAT DESC, vertex_id)::INTEGER AS rank_pos
FROM ({pruned_scores_sql(sources=f"SELECT item_id + {ITEM_OFFSET} FROM interactions")})
WHERE round_no = 12 AND vertex_id >= {ITEM_OFFSET} AND vertex_id != source
QUALIFY rank_pos <= 5
"""
