"""Schemas and readers for input Parquet tables, and writers for Parquet and JSON job outputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from affinity.reporting import report

RATING_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, unix_time bigint, "
    "verified boolean, vote int, review_text string, summary string"
)

SCHEMAS = {
    "review_lines": "line_id bigint, file_name string, json_text string",
    "reviews": (
        "reviewer_id string, asin string, overall double, unix_review_time bigint, "
        "verified boolean, vote string, review_text string, summary string"
    ),
    "interactions": RATING_SCHEMA,
    "holdout": RATING_SCHEMA,
    "scored_pairs": "user_id bigint, item_id bigint, score double",
    "graph_vertices": "vertex_id bigint, kind string",
    "graph_edges": "src bigint, dst bigint, weight double",
    "vertex_vectors": "vertex_id bigint, embedding array<float>",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def fold_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the training and test ratings in a data directory."""
    return table_path(data_dir, "interactions"), table_path(data_dir, "holdout")


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` from a data directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting `path`, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_report(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Write `df` with :func:`materialize_parquet` and log the output row count."""
    materialized_df = materialize_parquet(df, path)
    report("stored", table=table_name, folder=path, rows=materialized_df.count())
    return materialized_df


def export_json(df: DataFrame, path: str, sort_columns: Sequence[str]) -> DataFrame:
    """Write `df` as globally sorted JSON-lines files, overwriting `path`, and read it back."""
    df.orderBy(*sort_columns).write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of settings) as a local relation, which needs no Spark tasks to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
