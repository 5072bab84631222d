"""DuckDB reference queries for :mod:`affinity.queries.datasets`."""

from affinity.queries.cores_sql import COMPLETE_RATINGS, COMPLETE_REVIEWS
from affinity.queries.ingestion_sql import LOADED_RATINGS


def ids_by_frequency_sql(source_sql: str) -> str:
    """Build SQL that adds 0-based `user_id` and `item_id` columns in descending frequency order."""
    return f"""
    SELECT * EXCLUDE (user_rows, item_rows),
        dense_rank() OVER (ORDER BY user_rows DESC, reviewer_id) - 1 AS user_id,
        dense_rank() OVER (ORDER BY item_rows DESC, asin) - 1 AS item_id
    FROM (
        SELECT *, count(*) OVER (PARTITION BY reviewer_id) AS user_rows, count(*) OVER (PARTITION BY asin) AS item_rows
        FROM ({source_sql})
    )
    """


def _key_counts_sql(source_sql: str) -> str:
    return f"""
    SELECT kind, text_key, count(*) AS n
    FROM (SELECT unnest(['user', 'item']) AS kind, unnest([reviewer_id, asin]) AS text_key FROM ({source_sql}))
    GROUP BY ALL
    """


ALPHABETICAL_IDS = f"""
SELECT *, dense_rank() OVER (ORDER BY reviewer_id) AS user_id, dense_rank() OVER (ORDER BY asin) AS item_id
FROM ({COMPLETE_RATINGS})
"""

FREQUENCY_IDS = ids_by_frequency_sql(COMPLETE_REVIEWS)

MERGED_DICTIONARY = f"""
WITH known AS ({_key_counts_sql(COMPLETE_RATINGS)}),
delivered AS ({_key_counts_sql(LOADED_RATINGS)}),
merged AS (
    SELECT *, false AS is_new FROM known
    UNION ALL SELECT *, true FROM delivered ANTI JOIN known USING (kind, text_key)
)
SELECT kind, text_key, row_number() OVER (PARTITION BY kind ORDER BY is_new, n DESC, text_key) - 1 AS id, is_new
FROM merged
"""
