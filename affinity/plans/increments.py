"""Idempotent jobs that merge an incremental batch into stored id dictionaries and graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.expressions import alias_exprs
from affinity.lineage import checkpoint
from affinity.operators.cleaning import filter_complete_reviews
from affinity.operators.encoding import build_new_entries
from affinity.operators.graph import deduplicate_ratings
from affinity.operators.skew import join_lookup_table
from affinity.plans.preparation import read_ratings
from affinity.reporting import report
from affinity.sources.keyed_table import KeyedTable

DICTIONARY_SCHEMA = "kind string, text_key string, id bigint, added_by string"
EDGE_SCHEMA = "src_kind string, src bigint, dst bigint, rating double, weight double, added_by string, scaled_by string"
SOURCE_KEYS = ["src_kind", "src"]
EDGE_KEYS = [*SOURCE_KEYS, "dst", "rating"]


def extend_dictionary(
    spark: SparkSession, reviews: str, dictionary: str, delivery: str
) -> DataFrame:
    """Assign the next available ids in a stored dictionary to the new users and items in a Parquet batch."""
    return merge_keys(
        filter_complete_reviews(spark.read.parquet(reviews)), dictionary, delivery
    )


def extend_graph(
    spark: SparkSession, ratings: str, graph: str, delivery: str
) -> DataFrame:
    """Add a Parquet batch of encoded ratings to a stored graph and renormalize the affected edge weights."""
    return merge_ratings(read_ratings(spark, ratings), graph, delivery)


def merge_keys(reviews: DataFrame, path: str, delivery: str) -> DataFrame:
    """Merge the keys of `reviews` into the dictionary at `path`, creating it if it doesn't exist.

    Existing ids never change. Returns the dictionary, with `is_new` marking the keys added by the
    batch named by `delivery`.
    """
    table = KeyedTable(
        reviews.sparkSession, path, DICTIONARY_SCHEMA, ["kind", "text_key"]
    )
    inserted_count = table.upsert(
        build_new_entries(table.read(), reviews).withColumn("added_by", F.lit(delivery))
    )
    report("dictionary merged", delivery=delivery, new_keys=inserted_count)
    return table.read().select(
        "kind", "text_key", "id", (F.col("added_by") == delivery).alias("is_new")
    )


def merge_ratings(ratings: DataFrame, path: str, delivery: str) -> DataFrame:
    """Merge `ratings` into the graph at `path`, creating it if it doesn't exist.

    Edges store user and item ids without an offset, so new users never shift item ids. Only the
    outgoing edges of vertices with a new edge are recomputed. Returns all edges, with a `status` of
    'new', 'rescaled' or 'kept' showing how the batch named by `delivery` affected them.
    """
    table = KeyedTable(ratings.sparkSession, path, EDGE_SCHEMA, EDGE_KEYS)
    bidirectional_expr = "stack(2, 'user', user_id, item_id, 'item', item_id, user_id) AS (src_kind, src, dst)"
    existing_edges = table.read().select(*EDGE_KEYS, "added_by")
    existing_ratings = existing_edges.where("src_kind = 'user'").selectExpr(
        "src AS user_id", "dst AS item_id", "rating"
    )
    new_ratings = checkpoint(
        deduplicate_ratings(ratings).join(
            existing_ratings, existing_ratings.columns, "left_anti"
        )
    )

    new_edges = new_ratings.selectExpr(bidirectional_expr, "rating").withColumn(
        "added_by", F.lit(delivery)
    )
    affected_edges = join_lookup_table(
        existing_edges,
        new_edges.select(*SOURCE_KEYS).distinct(),
        SOURCE_KEYS,
        "left_semi",
    ).unionByName(new_edges)
    totals = affected_edges.groupBy(*SOURCE_KEYS).agg(*alias_exprs(total="sum(rating)"))
    weighted_edges = join_lookup_table(affected_edges, totals, SOURCE_KEYS).selectExpr(
        "*", "try_divide(rating, total) AS weight"
    )
    upserted_count = table.upsert(
        weighted_edges.drop("total").withColumn("scaled_by", F.lit(delivery))
    )
    report("graph merged", delivery=delivery, edges_written=upserted_count)

    status = F.when(F.col("added_by") == delivery, "new").when(
        F.col("scaled_by") == delivery, "rescaled"
    )
    return (
        table.read()
        .withColumn("status", status.otherwise("kept"))
        .selectExpr(
            "src_kind",
            "IF(src_kind = 'user', src, dst) AS user_id",
            "IF(src_kind = 'user', dst, src) AS item_id",
            "rating",
            "weight",
            "status",
        )
    )
