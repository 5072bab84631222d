"""Read, write and parse raw JSON-lines review files, which may contain malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from affinity.functions.json_text import (
    parse_with_envelope,
    is_single_json_value,
    extract_text_field,
)

# Raw review schemas and the mapping from JSON field names to output column names.
RAW_RATING_SCHEMA = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("overall", DoubleType()),
        StructField("unixReviewTime", LongType()),
    ]
)
RAW_REVIEW_SCHEMA = StructType(
    [
        *RAW_RATING_SCHEMA,
        StructField("verified", BooleanType()),
        StructField("vote", StringType()),
        StructField("reviewText", StringType()),
        StructField("summary", StringType()),
    ]
)
COLUMN_RENAMES = {
    "reviewerID": "reviewer_id",
    "unixReviewTime": "unix_review_time",
    "reviewText": "review_text",
}


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `json_text` column as raw text files in a new directory."""
    lines_df.select("json_text").write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a raw file or directory as `line_id`, `file_name` and `json_text`.

    Line IDs are unique within a single read but not consecutive.
    """
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS file_name",
        "value AS json_text",
    )


def with_parsed_record(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a `record` struct parsed with `schema`, which is null unless the line is a single JSON object."""
    # Wrap the expression in a generator to parse each line once; a plain column would be re-parsed by each filter.
    parsed_df = lines_df.selectExpr(
        "*", f"inline(array({parse_with_envelope('json_text', schema)}))"
    )
    return parsed_df.selectExpr(
        *lines_df.columns,
        f"IF(closed AND {is_single_json_value('json_text')}, record, NULL) AS record",
    )


def parse_reviews(
    lines_df: DataFrame, schema: StructType = RAW_REVIEW_SCHEMA
) -> DataFrame:
    """Parse `json_text` in a batch or streaming DataFrame, dropping lines that aren't JSON objects.

    Missing fields and type mismatches become null, except that numbers in string fields are read as strings.
    """
    select_exprs = []
    for field in schema:
        value_expr = f"record.`{field.name}`"
        if field.dataType == StringType():
            value_expr = extract_text_field("json_text", field.name, value_expr)
        select_exprs.append(
            f"{value_expr} AS `{COLUMN_RENAMES.get(field.name, field.name)}`"
        )
    return (
        with_parsed_record(lines_df.select("json_text"), schema)
        .where("record IS NOT NULL")
        .selectExpr(*select_exprs)
    )


def read_reviews(
    spark: SparkSession, path: str, schema: StructType = RAW_REVIEW_SCHEMA
) -> DataFrame:
    """Read a raw file or directory with an explicit schema, dropping malformed lines."""
    return parse_reviews(read_lines(spark, path), schema)


def read_all_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read every field of a raw file or directory for exploration; schema inference costs an extra pass."""
    return spark.read.json(path, mode="DROPMALFORMED", recursiveFileLookup=True)
