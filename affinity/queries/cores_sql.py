"""DuckDB reference queries for :mod:`affinity.queries.cores`."""

COMPLETE_REVIEWS = "SELECT * FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL"

COMPLETE_RATINGS = (
    f"SELECT reviewer_id, asin, overall, unix_review_time FROM ({COMPLETE_REVIEWS})"
)


def core_history_sql(
    source_sql: str,
    k: int,
    rounds: int | None,
    user_col: str = "reviewer_id",
    item_col: str = "asin",
) -> str:
    """Build SQL for the rows remaining after each k-core round, from round 0 to convergence or the round limit."""
    return f"""
    WITH RECURSIVE history AS (
        SELECT *, 0 AS round_no, -1::BIGINT AS rows_before, count(*) OVER () AS rows_after FROM ({source_sql})
        UNION ALL
        SELECT * REPLACE (round_no + 1 AS round_no, rows_after AS rows_before, count(*) OVER () AS rows_after)
        FROM (
            SELECT * FROM (
                SELECT * FROM history
                WHERE rows_before != rows_after AND round_no IS DISTINCT FROM {rounds or "NULL"}
                QUALIFY count(*) OVER (PARTITION BY {user_col}) >= {k}
            ) QUALIFY count(*) OVER (PARTITION BY {item_col}) >= {k}
        )
    )
    SELECT * FROM history
    """


def core_rows(
    source_sql: str,
    k: int,
    rounds: int | None,
    user_col: str = "reviewer_id",
    item_col: str = "asin",
) -> str:
    """Build SQL for the rows remaining after the final round of :func:`core_history_sql`."""
    return f"""
    SELECT * EXCLUDE (round_no, rows_before, rows_after) FROM ({core_history_sql(source_sql, k, rounds, user_col, item_col)})
    WHERE rows_before = rows_after OR round_no = {rounds or "NULL"}
    """


DEGREES = """
SELECT 'user' AS kind, user_id AS id, count(*) AS degree FROM interactions GROUP BY user_id
UNION ALL SELECT 'item', item_id, count(*) FROM interactions GROUP BY item_id
"""

_DEGREE_STATS = """
avg(degree) AS mean_degree, stddev_samp(degree) AS stddev_degree, min(degree) AS min_degree, max(degree) AS max_degree
"""

DEGREE_SUMMARY = f"""
SELECT kind, count(degree) AS key_count, coalesce(sum(degree), 0)::BIGINT AS row_count, {_DEGREE_STATS}
FROM (SELECT unnest(['user', 'item']) AS kind) LEFT JOIN ({DEGREES}) USING (kind)
GROUP BY kind
"""

DEGREE_DISTRIBUTION = f"""
WITH histogram AS (SELECT kind, degree, count(*) AS key_count FROM ({DEGREES}) GROUP BY ALL)
SELECT a.kind, a.degree, a.key_count,
    sum(b.key_count)::BIGINT AS keys_at_least, sum(b.key_count * b.degree)::BIGINT AS rows_at_least
FROM histogram a JOIN histogram b ON a.kind = b.kind AND b.degree >= a.degree
GROUP BY ALL
"""

TWO_CORE = core_rows(COMPLETE_RATINGS, k=2, rounds=10)

# A larger k never retains more rows of a sample, so the smallest k is always selected.
TUNED_CORE = f"SELECT *, 2 AS k FROM ({core_rows(f'{COMPLETE_REVIEWS} AND verified IS NOT FALSE', k=2, rounds=10)})"

FIVE_CORE = core_rows(COMPLETE_RATINGS, k=5, rounds=None)

CORE_ROUNDS = f"""
WITH kept AS MATERIALIZED ({core_history_sql(COMPLETE_RATINGS, k=5, rounds=10)}),
started AS (
    SELECT 1 AS round_no, count(*) AS rows_before FROM kept WHERE kept.round_no = 0
    UNION SELECT round_no + 1, rows_after FROM kept WHERE rows_before != rows_after AND round_no < 10
),
degrees AS (
    SELECT round_no, 'user' AS kind, count(*) AS degree FROM kept GROUP BY round_no, reviewer_id
    UNION ALL SELECT round_no, 'item', count(*) FROM kept GROUP BY round_no, asin
)
SELECT round_no, kind, coalesce(sum(degree), 0)::BIGINT AS row_count, count(degree) AS key_count, {_DEGREE_STATS},
    coalesce(sum(degree), 0) = rows_before AS converged
FROM (SELECT *, unnest(['user', 'item']) AS kind FROM started) LEFT JOIN degrees USING (round_no, kind)
GROUP BY round_no, kind, rows_before
"""

_CORE_SIZES = " UNION ALL ".join(f"""
    SELECT {k} AS k, count(DISTINCT reviewer_id) AS user_count, count(DISTINCT asin) AS item_count,
        count(*) AS row_count
    FROM ({core_rows(COMPLETE_RATINGS, k, rounds=5)})
    """ for k in (2, 3, 4, 5))

CORE_SWEEP = f"""
SELECT *, rank() OVER (ORDER BY user_count * item_count DESC, row_count DESC, k) = 1 AS best_by_area,
    rank() OVER (ORDER BY row_count DESC, k) = 1 AS best_by_rows
FROM ({_CORE_SIZES})
"""
