"""DuckDB reference queries for :mod:`affinity.queries.evaluation`."""


def top_k_per_user_sql(scores: str, k: int = 5, score: str = "score") -> str:
    """Build SQL that selects each user's top `k` rows from `scores` and adds `rank_pos`."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {score} DESC NULLS LAST, item_id)::INTEGER AS rank_pos
    FROM ({scores}) QUALIFY rank_pos <= {k}
    """


def user_metrics_sql(
    recommendations_sql: str,
    k: int = 5,
    recall_over: str = "truth_rows",
    ap_over: str = "truth_rows",
) -> str:
    """Build SQL for the `precision`, `recall` and `ap` of each user with recommendations and holdout rows."""
    return f"""
    SELECT user_id, list(item_id ORDER BY rank_pos) AS pred_items, truth_rows, sum(hit)::INTEGER AS hits,
        sum(hit) / {k} AS precision, sum(hit) / {recall_over} AS recall,
        sum(hit * hits_so_far / rank_pos) / least({ap_over}, {k}) AS ap
    FROM (
        SELECT user_id, item_id, rank_pos, coalesce(held, 0) AS hit,
            count(held) OVER (PARTITION BY user_id ORDER BY rank_pos) AS hits_so_far
        FROM ({recommendations_sql}) LEFT JOIN (SELECT DISTINCT user_id, item_id, 1 AS held FROM holdout) USING (user_id, item_id)
        WHERE rank_pos <= {k}
    )
    JOIN (
        SELECT user_id, count(*) AS truth_rows, count(DISTINCT item_id) AS truth_items FROM holdout GROUP BY user_id
    ) USING (user_id)
    GROUP BY user_id, truth_rows, truth_items
    """


def mean_metrics_sql(metrics_sql: str, k: str = "5") -> str:
    """Build SQL that counts users and averages the per-user metrics from :func:`user_metrics_sql`."""
    return f"""
    SELECT count(*) AS user_count, avg(precision) AS precision_at_{k}, avg(recall) AS recall_at_{k},
        avg(ap) AS map_at_{k}
    FROM ({metrics_sql})
    """


POPULAR_ITEMS = """
SELECT item_id, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, item_id)::INTEGER AS rank_pos
FROM interactions GROUP BY item_id QUALIFY rank_pos <= 5000
"""

UNSEEN_CANDIDATES = (
    "SELECT * FROM scored_pairs ANTI JOIN interactions USING (user_id, item_id)"
)

TOP_UNSEEN_ITEMS = top_k_per_user_sql(UNSEEN_CANDIDATES)

GROUND_TRUTH_LISTS = """
SELECT user_id, list(item_id ORDER BY item_id) AS actual_items,
    list(DISTINCT item_id ORDER BY item_id) AS distinct_items, count(*) AS truth_rows
FROM holdout GROUP BY user_id
"""

HOLDOUT_SUMMARY = """
WITH classified AS (
    SELECT CASE
        WHEN user_id NOT IN (SELECT user_id FROM interactions) THEN 'cold_user'
        WHEN item_id NOT IN (SELECT item_id FROM interactions) THEN 'cold_item'
        WHEN EXISTS (FROM interactions i WHERE i.user_id = h.user_id AND i.item_id = h.item_id) THEN 'seen_pair'
        ELSE 'open' END AS row_class
    FROM holdout h
)
SELECT count(*) AS user_count, avg(n) AS mean_size, stddev_samp(n) AS stddev_size,
    min(n) AS min_size, max(n) AS max_size, count(*) FILTER (n >= 3) AS users_with_three,
    (SELECT count(*) FROM classified WHERE row_class = 'cold_user') AS cold_user_rows,
    (SELECT count(*) FROM classified WHERE row_class = 'cold_item') AS cold_item_rows,
    (SELECT count(*) FROM classified WHERE row_class = 'seen_pair') AS seen_pair_rows,
    (SELECT count(*) FROM classified WHERE row_class = 'open') AS open_rows
FROM (SELECT count(*) AS n FROM holdout GROUP BY user_id)
"""

USER_OVERLAP = """
SELECT count(*) AS recommendation_count, count(DISTINCT user_id) AS recommended_users,
    (SELECT count(DISTINCT user_id) FROM holdout) AS truth_users,
    count(DISTINCT user_id) FILTER (tested) AS shared_users, count(*) FILTER (tested) > 0 AS passed
FROM (SELECT user_id, user_id IN (SELECT user_id FROM holdout) AS tested FROM scored_pairs)
"""

SERVED_RECOMMENDATIONS = top_k_per_user_sql("SELECT * FROM scored_pairs")

USER_METRICS = f"""
SELECT user_id, pred_items, truth_rows, hits, precision AS precision_at_5, recall AS recall_at_5, ap AS ap_at_5
FROM ({user_metrics_sql(SERVED_RECOMMENDATIONS)})
"""

MEAN_METRICS = mean_metrics_sql(user_metrics_sql(SERVED_RECOMMENDATIONS))

_HIT_USERS = f"SELECT * FROM ({user_metrics_sql(SERVED_RECOMMENDATIONS, recall_over='truth_items')}) WHERE hits > 0"

HIT_USER_METRICS = " UNION ALL ".join(
    f"SELECT {min_rows} AS min_truth_rows, * FROM ({mean_metrics_sql(f'{_HIT_USERS} AND truth_rows >= {min_rows}')})"
    for min_rows in (1, 3)
)

_TOP_10_RECOMMENDATIONS = top_k_per_user_sql("SELECT * FROM scored_pairs", 10)

METRICS_BY_CUTOFF = " UNION ALL ".join(
    f"SELECT {k} AS k, * FROM ({mean_metrics_sql(user_metrics_sql(_TOP_10_RECOMMENDATIONS, k, 'truth_items', 'truth_items'), 'k')})"
    for k in range(1, 11)
)

_POPULARITY_SCORES = f"""
SELECT * FROM (
    SELECT user_id, item_id, -rank_pos AS score
    FROM (
        SELECT user_id, unnest(generate_series(1, count(item_id) + 5)) AS rank_pos
        FROM (SELECT DISTINCT user_id FROM holdout) LEFT JOIN interactions USING (user_id) GROUP BY user_id
    ) JOIN ({POPULAR_ITEMS}) USING (rank_pos)
) ANTI JOIN interactions USING (user_id, item_id)
"""

POPULARITY_METRICS = mean_metrics_sql(
    user_metrics_sql(top_k_per_user_sql(_POPULARITY_SCORES))
)
