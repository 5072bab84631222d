"""Skew-tolerant joins, rankings and row expansions for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.expressions import alias_exprs
from affinity.lineage import checkpoint_and_count

# Maximum number of values in a broadcast table (about 100 MB). The table must be counted first.
BROADCAST_VALUES = 12_500_000
# Maximum number of rows that one task explodes from a single row or sorts into a single array.
CHUNK_SIZE = 100_000

SortOrder = Sequence[Column | str]


def can_broadcast(spark: SparkSession, value_count: int) -> bool:
    """Return whether `value_count` is within the broadcast limit and the session has broadcast joins enabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return value_count <= BROADCAST_VALUES and not broadcast_disabled


def with_join_hint(table: DataFrame, value_count: int) -> DataFrame:
    """Hint a broadcast join if a table of `value_count` values can be broadcast, otherwise a sort-merge join.

    Spark greatly underestimates the size of tables that contain arrays or exploded rows.
    """
    return table.hint(
        "broadcast" if can_broadcast(table.sparkSession, value_count) else "merge"
    )


def with_join_hint_by_key(table: DataFrame, key: str) -> DataFrame:
    """Measure a materialized table and apply :func:`with_join_hint`.

    The size includes the length of `key`, which may be a string that a broadcast stores twice.
    """
    row_size_expr = (
        f"{len(table.columns)} + coalesce(octet_length(string({key})), 0) DIV 4"
    )
    return with_join_hint(
        table, table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
    )


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with unique join keys.

    Adaptive query execution broadcasts the table if it is small at runtime, and otherwise splits the
    skewed partitions of `rows`. It can only split a join that has two shuffles of its own, and a plain
    join shares them with an adjacent aggregate or window. Null-safe equality partitions on a
    different expression, which prevents that reuse.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank_pos`.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles at most
    `k` rows per task. This applies for `k` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_pos", position).where(f"rank_pos <= {k}")


def global_top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows overall, with a 1-based `rank_pos`. Only those rows are ranked in a single task."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).withColumn("rank_pos", position)


def repeat_rows(
    rows: DataFrame, count_expr: str, number: str, chunk: int = CHUNK_SIZE
) -> DataFrame:
    """Repeat each row `count_expr` times, with a 0-based copy index in the column named by `number`.

    A row repeated more than `chunk` times is exploded across multiple tasks.
    """
    rows = rows.selectExpr("*", f"bigint({count_expr}) AS _times")
    single_chunk_rows = rows.where(f"_times BETWEEN 1 AND {chunk}").selectExpr(
        "*", "0L AS _first"
    )
    multi_chunk_rows = (
        rows.where(f"_times > {chunk}")
        .selectExpr("*", f"explode(sequence(0L, _times - 1, {chunk}L)) AS _first")
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_times", "_first"
        )
    )
    index_expr = (
        f"explode(sequence(_first, least(_first + {chunk}, _times) - 1)) AS {number}"
    )
    return (
        single_chunk_rows.unionByName(multi_chunk_rows)
        .selectExpr("*", index_expr)
        .drop("_times", "_first")
    )


def collect_sorted_lists(
    rows: DataFrame, key: str, value_expr: str, name: str, chunk: int = CHUNK_SIZE
) -> DataFrame:
    """Collect the SQL expression `value_expr` into an ascending array column `name` per `key`, for exports.

    A key with more than `chunk` rows is range-partitioned and sorted across multiple tasks. Only the
    resulting sorted arrays are brought together and concatenated into its output row.
    """
    values = rows.selectExpr(key, f"{value_expr} AS _value")
    collect_exprs = alias_exprs(**{name: "sort_array(collect_list(_value))"})
    hot_keys, hot_key_count = checkpoint_and_count(
        rows.groupBy(key).count().where(f"count > {chunk}").select(key)
    )
    if not hot_key_count:
        return values.groupBy(key).agg(*collect_exprs)

    partitioned = join_lookup_table(
        values, hot_keys, key, "left_semi"
    ).repartitionByRange(key, "_value")
    partial_lists = (
        partitioned.withColumn("_part", F.spark_partition_id())
        .groupBy(key, "_part")
        .agg(*collect_exprs)
    )
    concat_expr = f"flatten(sort_array(collect_list(struct(_part, {name}))).{name})"
    hot_key_lists = partial_lists.groupBy(key).agg(*alias_exprs(**{name: concat_expr}))
    return (
        join_lookup_table(values, hot_keys, key, "left_anti")
        .groupBy(key)
        .agg(*collect_exprs)
        .union(hot_key_lists)
    )
