"""User and item degrees (row counts). Duplicate rows and repeated pairs are all counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from affinity.functions.expressions import alias_exprs
from affinity.sources.tables import create_local_df

VERTEX_KINDS = ("user", "item")
ID_KEYS = ("user_id", "item_id")
TEXT_KEYS = ("reviewer_id", "asin")

DEGREE_STATISTICS = {
    "key_count": "count(key)",
    "row_count": "coalesce(sum(degree), 0)",
    "mean_degree": "avg(degree)",
    "stddev_degree": "stddev_samp(degree)",
    "min_degree": "min(degree)",
    "max_degree": "max(degree)",
}


def get_key_columns(df: DataFrame) -> tuple[str, str]:
    """Return the user and item key column names for cleaned or raw reviews."""
    for key_columns in (ID_KEYS, TEXT_KEYS):
        if set(key_columns) <= set(df.columns):
            return key_columns
    raise ValueError(
        f"expected the columns {ID_KEYS} or {TEXT_KEYS}, found {df.columns}"
    )


def unpivot_keys(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each row's user and item keys into two (`kind`, `key`) rows in a single pass."""
    user_column, item_column = get_key_columns(df)
    return df.selectExpr(
        f"stack(2, 'user', {user_column}, 'item', {item_column}) AS (kind, key)",
        *extra_columns,
    )


def count_pairs(df: DataFrame) -> DataFrame:
    """Return the row count of each (`user_id`, `item_id`) pair as `rows`."""
    user_column, item_column = get_key_columns(df)
    return df.groupBy(user_column, item_column).count().toDF(*ID_KEYS, "rows")


def compute_degrees(df: DataFrame) -> DataFrame:
    """Compute the `degree` of each (`kind`, `key`)."""
    return unpivot_keys(df).groupBy("kind", "key").agg(*alias_exprs(degree="count(*)"))


def summarize_degrees(df: DataFrame) -> DataFrame:
    """Return the degree count, sum, mean, standard deviation, min and max, always with one row per kind."""
    kinds = create_local_df(
        df.sparkSession, [[kind] for kind in VERTEX_KINDS], "kind string"
    )
    padded = compute_degrees(df).unionByName(kinds, allowMissingColumns=True)
    return padded.groupBy("kind").agg(*alias_exprs(**DEGREE_STATISTICS))


def compute_degree_distribution(df: DataFrame) -> DataFrame:
    """Return the degree histogram per kind, with cumulative key and row counts at or above each degree."""
    histogram = (
        compute_degrees(df)
        .groupBy("kind", "degree")
        .agg(*alias_exprs(key_count="count(*)"))
    )
    # n rows have fewer than sqrt(2n) distinct degrees, so this window stays small.
    descending_window = "OVER (PARTITION BY kind ORDER BY degree DESC)"
    return histogram.selectExpr(
        "*",
        f"sum(key_count) {descending_window} AS keys_at_least",
        f"sum(key_count * degree) {descending_window} AS rows_at_least",
    )


def summarize_degrees_by_level(pairs: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Compute :func:`summarize_degrees` for nested subsets of :func:`count_pairs` in a single pass.

    A pair belongs to the `levels` below its `gone_at`, or to all levels if `gone_at` is null.
    """
    levels_expr = f"array({', '.join(map(str, levels))})"
    by_drop_level = (
        unpivot_keys(pairs, "gone_at", "rows")
        .groupBy("kind", "key", "gone_at")
        .agg(*alias_exprs(rows="sum(rows)"))
    )
    remaining = by_drop_level.selectExpr("*", f"explode({levels_expr}) AS level").where(
        "gone_at IS NULL OR level < gone_at"
    )
    degrees = remaining.groupBy("level", "kind", "key").agg(
        *alias_exprs(degree="sum(rows)")
    )
    groups = [(level, kind) for level in levels for kind in VERTEX_KINDS]
    padding = create_local_df(pairs.sparkSession, groups, "level int, kind string")
    padded = degrees.unionByName(padding, allowMissingColumns=True)
    return padded.groupBy("level", "kind").agg(*alias_exprs(**DEGREE_STATISTICS))


def count_by_level(pairs: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Count users, items and rows per level; see :func:`summarize_degrees_by_level`."""
    count_exprs = alias_exprs(
        user_count="max(IF(kind = 'user', key_count, 0))",
        item_count="max(IF(kind = 'item', key_count, 0))",
        row_count="max(row_count)",
    )
    return summarize_degrees_by_level(pairs, levels).groupBy("level").agg(*count_exprs)
