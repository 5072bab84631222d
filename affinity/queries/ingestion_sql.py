"""DuckDB SQL equivalents of the queries in :mod:`affinity.queries.ingestion`."""

from affinity.queries.cores_sql import COMPLETE_RATINGS, COMPLETE_REVIEWS, core_rows

JSON_OBJECTS = """
SELECT json_text AS line FROM review_lines
WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
"""
_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_NUMERIC_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"
_TEXT_TYPES = f"{_NUMERIC_TYPES}, 'VARCHAR'"


def _json_field_sql(name: str, json_types: str, sql_type: str = "VARCHAR") -> str:
    value_expr = f"TRY_CAST(json_extract_string(line, '$.{name}') AS {sql_type})"
    return (
        f"CASE WHEN json_type(line, '$.{name}') IN ({json_types}) THEN {value_expr} END"
    )


def _clean_reviews_sql(reviews_sql: str) -> str:
    return rf"""
    SELECT reviewer_id AS user_id, asin AS item_id, overall AS rating, unix_review_time AS unix_time, verified,
        coalesce(CASE WHEN regexp_full_match(replace(r.vote, ',', ''), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(replace(r.vote, ',', '') AS INTEGER) END, 0) AS vote,
        review_text, summary
    FROM ({reviews_sql}) r
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL AND verified IS NOT FALSE
    """


PARSED_LINES = f"""
WITH objects AS MATERIALIZED ({JSON_OBJECTS})
SELECT {_json_field_sql("reviewerID", _TEXT_TYPES)} AS reviewer_id,
    {_json_field_sql("asin", _TEXT_TYPES)} AS asin,
    {_json_field_sql("overall", _NUMERIC_TYPES, "DOUBLE")} AS overall,
    {_json_field_sql("unixReviewTime", _INTEGER_TYPES, "BIGINT")} AS unix_review_time,
    {_json_field_sql("verified", "'BOOLEAN'", "BOOLEAN")} AS verified,
    {_json_field_sql("vote", _TEXT_TYPES)} AS vote,
    {_json_field_sql("reviewText", _TEXT_TYPES)} AS review_text,
    {_json_field_sql("summary", _TEXT_TYPES)} AS summary
FROM objects
"""

LOADED_RATINGS = f"""
SELECT reviewer_id, asin, overall, unix_review_time FROM ({PARSED_LINES})
WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL
"""

CLEAN_REVIEWS = _clean_reviews_sql("SELECT * FROM reviews")

CLEAN_LINES = _clean_reviews_sql(PARSED_LINES)

LOADED_REVIEWS = f"""
SELECT * FROM ({CLEAN_LINES})
QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY item_id) >= 5
"""

FIELD_TYPES = f"""
WITH objects AS MATERIALIZED ({JSON_OBJECTS}),
kinds AS (
    SELECT field.key AS field_name,
        CASE WHEN field.type IN ({_INTEGER_TYPES}) THEN 'integer'
            WHEN field.type = 'DOUBLE' THEN 'float'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS value_kind,
        count(*) AS line_count
    FROM objects, json_each(line) AS field
    GROUP BY ALL
),
types AS (
    SELECT field_name,
        CASE WHEN bool_and(value_kind = 'integer') THEN 'long'
            WHEN bool_and(value_kind IN ('integer', 'float')) THEN 'double'
            WHEN bool_and(value_kind = 'boolean') THEN 'boolean'
            WHEN bool_and(value_kind = 'object') THEN 'struct'
            WHEN bool_and(value_kind = 'array') THEN 'array' END AS only_type
    FROM kinds WHERE value_kind != 'null' GROUP BY field_name
)
SELECT field_name, value_kind, line_count, coalesce(only_type, 'string') AS inferred_type
FROM kinds LEFT JOIN types USING (field_name)
"""

LINE_CLASS_COUNTS = rf"""
WITH classified AS (
    SELECT file_name, CASE
        WHEN regexp_full_match(json_text, '[ \t]*') THEN 'blank'
        WHEN NOT json_valid(json_text) THEN 'malformed'
        WHEN json_type(json_text) != 'OBJECT' THEN 'malformed'
        WHEN json_type(json_text, '$.reviewerID') != 'NULL' AND json_type(json_text, '$.asin') != 'NULL'
            AND json_type(json_text, '$.overall') IN ({_NUMERIC_TYPES}) THEN 'usable'
        ELSE 'incomplete' END AS line_class
    FROM review_lines
)
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (line_class = 'blank') AS blank_lines,
    count(*) FILTER (line_class = 'malformed') AS malformed_lines,
    count(*) FILTER (line_class = 'incomplete') AS incomplete_lines,
    count(*) FILTER (line_class = 'usable') AS usable_lines
FROM classified GROUP BY file_name
"""

_COUNT_AGGREGATES = "count(*) AS row_count, count(DISTINCT reviewer_id) AS user_count, count(DISTINCT asin) AS item_count"

DATASET_COUNTS = f"SELECT {_COUNT_AGGREGATES} FROM ({COMPLETE_RATINGS})"

CLEANING_FUNNEL = f"""
WITH complete AS ({COMPLETE_REVIEWS}),
trusted AS (SELECT * FROM complete WHERE verified IS NOT FALSE),
active AS (
    SELECT * FROM trusted
    QUALIFY count(*) OVER (PARTITION BY reviewer_id) >= 5 AND count(*) OVER (PARTITION BY asin) >= 5
)
SELECT 1 AS stage_no, 'raw' AS stage, {_COUNT_AGGREGATES} FROM reviews
UNION ALL SELECT 2, 'complete', {_COUNT_AGGREGATES} FROM complete
UNION ALL SELECT 3, 'verified', {_COUNT_AGGREGATES} FROM trusted
UNION ALL SELECT 4, 'active', {_COUNT_AGGREGATES} FROM active
UNION ALL SELECT 5, 'core', {_COUNT_AGGREGATES} FROM ({core_rows("SELECT * FROM active", k=2, rounds=10)})
"""


def _column_stats_sql(name: str, number: str = "NULL", text: str = "NULL") -> str:
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, count(DISTINCT {name}) AS distinct_count,
        avg({number}::DOUBLE) AS mean_value, stddev_samp({number}::DOUBLE) AS stddev_value,
        min({number}::DOUBLE) AS min_value, max({number}::DOUBLE) AS max_value,
        min({text}::VARCHAR) AS min_text, max({text}::VARCHAR) AS max_text
    FROM ({COMPLETE_RATINGS})
    """


COLUMN_SUMMARY = " UNION ALL ".join(
    [_column_stats_sql(name, text=name) for name in ("reviewer_id", "asin")]
    + [_column_stats_sql(name, number=name) for name in ("overall", "unix_review_time")]
)
