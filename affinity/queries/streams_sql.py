"""DuckDB SQL equivalents of the final output tables in :mod:`affinity.queries.streams`."""

from affinity.queries.evaluation_sql import SERVED_RECOMMENDATIONS
from affinity.queries.ingestion_sql import CLEAN_REVIEWS

ACTIVITY_COUNTS = f"""
SELECT kind, text_key, count(*) AS row_count, count(*) >= 5 AS active
FROM (SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS text_key FROM ({CLEAN_REVIEWS}))
GROUP BY kind, text_key
"""

ITEM_ACTIVITY = """
SELECT item_id, count(*) AS row_count, avg(rating * ln(1e0 + vote)) AS mean_popularity, max(unix_time) AS latest_time,
    coalesce(avg(verified::INTEGER), 0) AS verified_share
FROM interactions GROUP BY item_id
"""

TOP_ITEMS_BY_WINDOW = """
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY row_count DESC, item_id)::INTEGER AS rank_pos
FROM (
    SELECT floor(unix_time / 2592000)::BIGINT * 2592000 AS window_start, item_id, count(*) AS row_count
    FROM interactions WHERE unix_time IS NOT NULL GROUP BY ALL
)
QUALIFY rank_pos <= 10
"""

RECOMMENDATION_HITS = f"""
SELECT user_id, item_id, rank_pos, count(*) AS row_count, min(unix_time) AS first_time
FROM ({SERVED_RECOMMENDATIONS}) JOIN holdout USING (user_id, item_id)
GROUP BY ALL
"""
