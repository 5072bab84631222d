"""Streaming jobs that read from a landing directory.

Each job stores its table and checkpoint under `output`. By default it processes all available files
and stops; the next call resumes from the checkpoint. With a trigger `interval` such as ``"1 minute"``
it keeps running. Reviews can arrive years late and must still be counted, so there is no watermark;
the state holds one small entry per key. Each micro-batch upserts totals rather than increments,
so retries after a failure are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from affinity.functions.expressions import alias_exprs
from affinity.lineage import checkpoint
from affinity.operators.cleaning import clean_reviews, filter_trusted_reviews
from affinity.operators.content import item_activity
from affinity.operators.degrees import ID_KEYS, compute_degrees
from affinity.operators.ranking import (
    LIST_LENGTH,
    descending_score_order,
    top_k_per_user,
)
from affinity.operators.skew import top_k_per_group
from affinity.reporting import report
from affinity.sources.files import require_disjoint_paths
from affinity.sources.keyed_table import KeyedTable
from affinity.sources.raw import parse_reviews
from affinity.sources.stages import StageStore
from affinity.sources.tables import RATING_SCHEMA, SCHEMAS

SECONDS_PER_DAY = 86_400
# Split a backlog into micro-batches of this size, so a failure reprocesses at most one batch.
MAX_BYTES_PER_TRIGGER = 256 * 2**30

HIT_SCHEMA = "user_id bigint, item_id bigint, rank_pos int, row_count bigint, first_time bigint, last_batch bigint"


def stream_reviews(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> DataFrame:
    """Clean JSON-lines files as they arrive and append the reviews to ``<output>/rows`` exactly once."""
    require_disjoint_paths(spark, output, landing)
    lines_df = _read_landing_stream(spark, landing, "text", "value string").selectExpr(
        "value AS json_text"
    )
    cleaned_df = clean_reviews(parse_reviews(lines_df))
    _run_streaming_query(
        cleaned_df.writeStream.format("parquet").option("path", f"{output}/rows"),
        output,
        interval,
    )
    return spark.read.schema(cleaned_df.schema).parquet(f"{output}/rows")


def stream_activity(
    spark: SparkSession,
    landing: str,
    output: str,
    min_rows: int = 5,
    interval: str | None = None,
) -> DataFrame:
    """Maintain trusted review counts for each user and item, flagging those with at least `min_rows` as active."""
    require_disjoint_paths(spark, output, landing)
    counts_df = compute_degrees(
        filter_trusted_reviews(
            _read_landing_stream(spark, landing, "parquet", SCHEMAS["reviews"])
        )
    )
    activity_df = counts_df.selectExpr(
        "kind",
        "key AS text_key",
        "degree AS row_count",
        f"degree >= {min_rows} AS active",
    )
    return _upsert_aggregate(activity_df, ["kind", "text_key"], output, interval)


def stream_signals(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain each item's row count, popularity, latest review time and verified share."""
    require_disjoint_paths(spark, output, landing)
    signals_df = item_activity(
        _read_landing_stream(spark, landing, "parquet", RATING_SCHEMA)
    )
    return _upsert_aggregate(signals_df, ["item_id"], output, interval)


def stream_charts(
    spark: SparkSession,
    landing: str,
    output: str,
    days: int = 30,
    size: int = 10,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the `size` most-rated items per tumbling window of `days` days; late ratings update past windows."""
    require_disjoint_paths(spark, output, landing)
    ratings_df = _read_landing_stream(spark, landing, "parquet", RATING_SCHEMA).where(
        "unix_time IS NOT NULL"
    )
    windowed_df = ratings_df.selectExpr(
        f"unix_time - pmod(unix_time, {days * SECONDS_PER_DAY}) AS window_start",
        "item_id",
    )
    counts_df = windowed_df.groupBy("window_start", "item_id").agg(
        *alias_exprs(row_count="count(*)")
    )
    schema = f"{counts_df.schema.toNullable().toDDL()}, rank_pos int"
    rankings_table = KeyedTable(spark, output, schema, ["window_start", "rank_pos"])

    def select_top_items(df: DataFrame) -> DataFrame:
        return top_k_per_group(
            df, ["window_start"], descending_score_order("row_count", "item_id"), size
        )

    def upsert_rankings(updates_df: DataFrame, batch_id: int) -> int:
        # Counts only increase, so the new top k must come from the existing top k or the top k updated items.
        top_updates_df = checkpoint(select_top_items(updates_df))
        existing_df = rankings_table.read_matching(top_updates_df, ["window_start"])
        grouped_candidates = existing_df.unionByName(top_updates_df).groupBy(
            "window_start", "item_id"
        )
        return rankings_table.upsert(
            select_top_items(
                grouped_candidates.agg(*alias_exprs(row_count="max(row_count)"))
            )
        )

    _run_foreach_batch(counts_df, upsert_rankings, output, interval)
    return rankings_table.read()


def stream_hits(
    spark: SparkSession,
    landing: str,
    scores: str,
    output: str,
    k: int = LIST_LENGTH,
    interval: str | None = None,
) -> DataFrame:
    """Track recommendation hits by joining incoming ratings to the served recommendations.

    The top-k lists are computed from `scores` on the first run and then reused. The output table is the
    only state: each row records the last batch ID applied to it, so retried batches aren't double-counted.
    """
    require_disjoint_paths(spark, output, landing, scores)
    served_df = StageStore(spark, output).run(
        "served",
        lambda: top_k_per_user(spark.read.parquet(scores), k).drop("score"),
        k=k,
    )
    join_keys = list(ID_KEYS)
    hits_table = KeyedTable(spark, output, HIT_SCHEMA, join_keys)

    def upsert_hits(ratings_df: DataFrame, batch_id: int) -> int:
        # Aggregate before the join so that heavily duplicated keys don't skew a single task.
        batch_counts_df = ratings_df.groupBy(*join_keys).agg(
            *alias_exprs(row_count="count(*)", first_time="min(unix_time)")
        )
        batch_hits_df = checkpoint(
            batch_counts_df.join(served_df, join_keys).selectExpr(
                "*", f"{batch_id}L AS last_batch"
            )
        )
        existing_df = hits_table.read_matching(batch_hits_df, join_keys)
        unapplied_df = batch_hits_df.join(
            existing_df.where(f"last_batch = {batch_id}"), join_keys, "left_anti"
        )
        agg_exprs = alias_exprs(
            row_count="sum(row_count)",
            first_time="min(first_time)",
            last_batch="max(last_batch)",
        )
        return hits_table.upsert(
            existing_df.unionByName(unapplied_df)
            .groupBy(*join_keys, "rank_pos")
            .agg(*agg_exprs)
        )

    _run_foreach_batch(
        _read_landing_stream(spark, landing, "parquet", RATING_SCHEMA),
        upsert_hits,
        output,
        interval,
    )
    return hits_table.read().drop("last_batch")


def _read_landing_stream(
    spark: SparkSession, landing: str, file_format: str, schema: str
) -> DataFrame:
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER
    ).load(landing)


def _upsert_aggregate(
    aggregate_df: DataFrame, keys: list[str], output: str, interval: str | None
) -> DataFrame:
    """Upsert a streaming aggregate into a table with one row per key."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        output,
        aggregate_df.schema.toNullable().toDDL(),
        keys,
    )
    _run_foreach_batch(
        aggregate_df,
        lambda updates_df, batch_id: table.upsert(updates_df),
        output,
        interval,
    )
    return table.read()


def _run_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, int], int],
    output: str,
    interval: str | None,
) -> None:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report(
            "batch",
            folder=output,
            batch_id=batch_id,
            rows_written=write_fn(batch_df, batch_id),
        )

    _run_streaming_query(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        interval,
    )


def _run_streaming_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
