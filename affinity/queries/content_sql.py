"""DuckDB reference queries for :mod:`affinity.queries.content`."""

from affinity.queries.evaluation_sql import (
    UNSEEN_CANDIDATES,
    mean_metrics_sql,
    top_k_per_user_sql,
    user_metrics_sql,
)
from affinity.queries.pagerank_sql import PAGERANK_RECOMMENDATIONS


def _min_max_scale_sql(expr: str, window: str = "()") -> str:
    return f"({expr} - min({expr}) OVER {window}) / (max({expr}) OVER {window} - min({expr}) OVER {window} + 1e-9)"


ITEM_SIGNALS = f"""
SELECT *, {_min_max_scale_sql("popularity")} AS pop_norm, coalesce({_min_max_scale_sql("recency")}, 0) AS rec_norm,
    {_min_max_scale_sql("verified_share")} AS ver_norm
FROM (
    SELECT item_id, coalesce(mean / nullif(max(mean) OVER (), 0), 0) AS popularity,
        latest / nullif(max(latest) OVER (), 0) AS recency, verified_share
    FROM (
        SELECT item_id, avg(rating * ln(1e0 + vote)) AS mean, max(unix_time) AS latest,
            coalesce(avg(verified::INTEGER), 0) AS verified_share
        FROM interactions GROUP BY item_id
    )
)
"""

_ITEM_COUNT = "(SELECT count(DISTINCT item_id) FROM interactions)"

_TOKENS = r"""
SELECT item_id, unnest(string_split(rtrim(text, ' '), ' ')) AS term
FROM (
    SELECT item_id, regexp_replace(lower(replace(body, 'İ', 'i' || chr(775))), '[\t\n\v\f\r]', ' ', 'g') AS text
    FROM (SELECT *, concat_ws(' ', summary, review_text) AS body FROM interactions)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY unix_time DESC NULLS LAST, user_id DESC, body DESC) = 1
)
WHERE text = '' OR rtrim(text, ' ') != ''
"""


def _tf_idf_sql(tokens_sql: str) -> str:
    return f"""
    SELECT *, term_count * ln(({_ITEM_COUNT} + 1) / (item_count + 1)) AS weight
    FROM (
        SELECT item_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS item_count
        FROM ({tokens_sql}) GROUP BY item_id, term
    )
    """


TERM_WEIGHTS = _tf_idf_sql(_TOKENS)


def _multiply_uint32_sql(expr: str, factor: int) -> str:
    return f"(({expr})::UBIGINT * {factor}::UBIGINT % 4294967296)::UBIGINT"


def _rotate_left_sql(expr: str, bits: int) -> str:
    return f"((({expr}) << {bits}) % 4294967296 + (({expr}) >> {32 - bits}))"


def _murmur3_mix_sql(word: str) -> str:
    return _multiply_uint32_sql(
        _rotate_left_sql(_multiply_uint32_sql(word, 0xCC9E2D51), 15), 0x1B873593
    )


# MurmurHash3 (x86, 32-bit, seed 42) of each term's bytes, modulo 100. The last word holds the tail bytes.
_BYTE = "('0x0' || substr(hex(term), 8 * w + 2 * b + 1, 2))::UBIGINT"
_TERM_BUCKETS = f"""
WITH unpacked AS (
    SELECT term, [list_sum([{_BYTE} << (8 * b) FOR b IN range(4)]) FOR w IN range(strlen(term) // 4 + 1)] AS words
    FROM (SELECT DISTINCT term FROM tokens)
),
scrambled AS (SELECT term, [{_murmur3_mix_sql("word")} FOR word IN words] AS words FROM unpacked),
body AS (
    SELECT term, words[-1] AS tail, list_reduce(
        list_prepend(42::UBIGINT, array_pop_back(words)),
        lambda h, word: (({_rotate_left_sql("xor(h, word)", 13)} * 5 + {0xE6546B64}) % 4294967296)::UBIGINT
    ) AS h FROM scrambled
),
closed AS (SELECT term, xor(xor(h, tail), strlen(term)::UBIGINT) AS h FROM body),
mixed AS (SELECT term, {_multiply_uint32_sql("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM closed),
remixed AS (SELECT term, {_multiply_uint32_sql("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed),
hashed AS (SELECT term, xor(h, h >> 16)::BIGINT AS h FROM remixed)
SELECT term, ((h - (h >> 31) * 4294967296) % 100 + 100) % 100 AS bucket FROM hashed
"""

TEXT_VECTORS = f"""
WITH tokens AS MATERIALIZED ({_TOKENS}),
weights AS ({_tf_idf_sql(f"SELECT item_id, bucket AS term FROM tokens JOIN ({_TERM_BUCKETS}) USING (term)")})
SELECT item_id, list(coalesce(weight, 0) ORDER BY term) AS text_features
FROM (SELECT item_id, unnest(range(100)) AS term FROM (SELECT DISTINCT item_id FROM interactions))
LEFT JOIN weights USING (item_id, term)
GROUP BY item_id
"""

FEATURE_VECTORS = f"""
SELECT item_id, [pop_norm, rec_norm, ver_norm] || text_features AS features
FROM ({ITEM_SIGNALS}) JOIN ({TEXT_VECTORS}) USING (item_id)
"""

_PROFILES = """
SELECT user_id, any_value(total) AS rating_total,
    CASE WHEN any_value(total) > 0 THEN list(weighted / total ORDER BY place) END AS profile
FROM (
    SELECT user_id, place, sum(rating) AS total, sum(rating * feature) AS weighted
    FROM interactions
    JOIN (SELECT item_id, unnest(range(103)) AS place, unnest(features) AS feature FROM vectors) USING (item_id)
    GROUP BY user_id, place
)
GROUP BY user_id
"""

USER_PROFILES = f"WITH vectors AS ({FEATURE_VECTORS}) {_PROFILES}"


def _content_scores_sql(pairs_sql: str) -> str:
    return f"""
    WITH vectors AS MATERIALIZED ({FEATURE_VECTORS})
    SELECT pairs.*, coalesce(list_sum([profile[i] * features[i] FOR i IN range(1, 104)]), 0) AS content_score
    FROM ({pairs_sql}) pairs JOIN ({_PROFILES}) USING (user_id) JOIN vectors USING (item_id)
    """


def _scale_candidates_sql(pairs_sql: str) -> str:
    return f"""
    SELECT *, {_min_max_scale_sql("score", "per_user")} AS score_norm, {_min_max_scale_sql("content_score", "per_user")} AS content_norm
    FROM ({_content_scores_sql(pairs_sql)}) WINDOW per_user AS (PARTITION BY user_id)
    """


def _hybrid_rerank_sql(scaled_sql: str, score_percent: int = 70) -> str:
    final_score_expr = f"{score_percent}e-2 * score_norm + {100 - score_percent}e-2 * content_norm AS final_score"
    return top_k_per_user_sql(
        f"SELECT *, {final_score_expr} FROM ({scaled_sql})",
        score="round(final_score, 6)",
    )


CONTENT_SCORES = _content_scores_sql("SELECT user_id, item_id FROM scored_pairs")

_OUTSIDE_CANDIDATES = _scale_candidates_sql(
    f"{UNSEEN_CANDIDATES} WHERE score IS NOT NULL"
)

RERANKED_CANDIDATES = f"""
SELECT user_id, item_id, score_norm, content_norm, final_score, rank_pos FROM ({_hybrid_rerank_sql(_OUTSIDE_CANDIDATES)})
"""

METRICS_BY_BLEND = f"WITH scaled AS MATERIALIZED ({_OUTSIDE_CANDIDATES}) " + " UNION ALL ".join(
    f"SELECT {percent} AS score_percent, * FROM ({mean_metrics_sql(user_metrics_sql(_hybrid_rerank_sql('FROM scaled', percent)))})"
    for percent in range(0, 101, 10)
)

HYBRID_RECOMMENDATIONS = f"""
SELECT user_id, item_id, score AS graph_score, content_score, final_score, rank_pos
FROM ({_hybrid_rerank_sql(_scale_candidates_sql(f"SELECT user_id, item_id, score FROM ({PAGERANK_RECOMMENDATIONS})"))})
"""
