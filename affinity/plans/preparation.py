"""Jobs that turn raw review files into encoded training and test ratings, one stage per job."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from affinity.lineage import checkpoint
from affinity.operators.cleaning import (
    VALUE_COLUMN_RENAMES,
    filter_by_min_activity,
    clean_reviews,
    filter_complete_reviews,
    filter_trusted_reviews,
)
from affinity.operators.cores import sweep_k_core, k_core
from affinity.operators.encoding import IdOrder, encode_ids
from affinity.operators.profiling import classify_lines, count_line_classes
from affinity.operators.sampling import (
    SEED,
    select_fold,
    sample_rows,
    split_by_chance,
    split_by_fraction,
)
from affinity.reporting import report, report_rows
from affinity.sources.files import require_disjoint_paths
from affinity.sources.raw import (
    RAW_RATING_SCHEMA,
    RAW_REVIEW_SCHEMA,
    read_all_fields,
    read_lines,
    read_reviews,
)
from affinity.sources.tables import materialize_and_report

FOLDS = ("train", "test")


def load_ratings(
    spark: SparkSession, raw: str, output: str, sample: float = 1.0
) -> DataFrame:
    """Read a directory of JSON Lines files and write the user, item, rating and timestamp of each complete review."""
    require_disjoint_paths(spark, output, raw)
    return materialize_and_report(
        extract_ratings(spark, raw, sample), output, "cleaned"
    )


def load_reviews(
    spark: SparkSession,
    raw: str,
    output: str,
    min_rows: int = 5,
    sample: float = 1.0,
    min_item_rows: int | None = None,
) -> DataFrame:
    """Write the cleaned reviews of active users and items, including votes and text.

    Incomplete and explicitly unverified reviews are dropped. Users need at least `min_rows` reviews;
    the same threshold applies to items unless `min_item_rows` is given.
    """
    require_disjoint_paths(spark, output, raw)
    return materialize_and_report(
        extract_active_reviews(spark, raw, min_rows, sample, min_item_rows),
        output,
        "cleaned",
    )


def load_all_fields(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Write all raw fields with an inferred schema and no cleaning, for exploring an unfamiliar dataset."""
    require_disjoint_paths(spark, output, raw)
    df = read_all_fields(spark, raw)
    report("reading", folder=raw, schema=df.schema.simpleString())
    return materialize_and_report(df, output, "all fields")


def audit_raw_files(spark: SparkSession, raw: str, quarantine: str) -> DataFrame:
    """Count blank, malformed, incomplete and usable lines per raw file, and quarantine the invalid ones."""
    require_disjoint_paths(spark, quarantine, raw)
    return audit_lines(read_lines(spark, raw), quarantine)


def filter_core(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = 2,
    rounds: int | None = 10,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run the k-core filter for up to `rounds` rounds and write the remaining ratings."""
    require_disjoint_paths(spark, output, source)
    df = _read_input(spark, source, columns)
    return materialize_and_report(run_k_core_with_report(df, k, rounds), output, "core")


def filter_tuned_core(
    spark: SparkSession,
    source: str,
    output: str,
    k_values: Sequence[int] = (2, 3, 4, 5),
    rounds: int | None = 10,
    trial_share: float = 0.2,
    trial_rounds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Select the k that retains the most rows of a sample, then write that k-core of the trusted reviews."""
    require_disjoint_paths(spark, output, source)
    trusted_df = filter_trusted_reviews(_read_input(spark, source))
    trials_df = sweep_k_core(
        trusted_df.sample(trial_share, seed), k_values, trial_rounds
    )
    k = next(
        trial.k
        for trial in report_rows("core trial", trials_df.orderBy("k"))
        if trial.best_by_rows
    )
    return materialize_and_report(
        run_k_core_with_report(trusted_df, k, rounds).selectExpr("*", f"{k} AS k"),
        output,
        "core",
    )


def encode_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    order: IdOrder = "frequency",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Assign integer ids to users and items and write the ratings with both the ids and the original keys."""
    require_disjoint_paths(spark, output, source)
    return materialize_and_report(
        encode_ids(_read_input(spark, source, columns), order), output, "encoded"
    )


def split_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    test_share: float = 0.2,
    method: Literal["chance", "fraction"] = "chance",
    seed: int = SEED,
) -> DataFrame:
    """Split ratings into ``train`` and ``test`` folds and write them under `output`."""
    require_disjoint_paths(spark, output, source)
    split_fn = {"chance": split_by_chance, "fraction": split_by_fraction}[method]
    split_df = split_fn(spark.read.parquet(source), test_share, seed)
    return union_folds(
        {
            fold: materialize_and_report(
                select_fold(split_df, fold), f"{output}/{fold}", fold
            )
            for fold in FOLDS
        }
    )


def extract_ratings(spark: SparkSession, raw: str, sample: float = 1.0) -> DataFrame:
    """Read the complete ratings from raw files for :func:`load_ratings`."""
    report("reading", folder=raw, schema=RAW_RATING_SCHEMA.simpleString())
    return filter_complete_reviews(
        sample_rows(read_reviews(spark, raw, RAW_RATING_SCHEMA), sample)
    )


def extract_active_reviews(
    spark: SparkSession,
    raw: str,
    min_rows: int = 5,
    sample: float = 1.0,
    min_item_rows: int | None = None,
) -> DataFrame:
    """Read and clean raw reviews, then apply the activity filter, for :func:`load_reviews`."""
    report("reading", folder=raw, schema=RAW_REVIEW_SCHEMA.simpleString())
    cleaned_df = clean_reviews(
        sample_rows(read_reviews(spark, raw, RAW_REVIEW_SCHEMA), sample)
    )
    # Checkpoint because the filter scans its input twice and JSON parsing is the expensive step.
    return filter_by_min_activity(
        checkpoint(cleaned_df),
        min_rows,
        min_rows if min_item_rows is None else min_item_rows,
    )


def audit_lines(lines_df: DataFrame, quarantine: str) -> DataFrame:
    """Run the :func:`audit_raw_files` audit on a DataFrame of `line_id`, `file_name` and `json_text`."""
    reject_condition = "line_class IN ('malformed', 'incomplete')"
    rejected_text_expr = f"IF({reject_condition}, json_text, NULL) AS json_text"
    classified_df = checkpoint(
        classify_lines(lines_df).selectExpr(
            "line_id", "file_name", rejected_text_expr, "line_class"
        )
    )
    materialize_and_report(
        classified_df.where(reject_condition), quarantine, "quarantine"
    )
    return count_line_classes(classified_df)


def run_k_core_with_report(df: DataFrame, k: int, rounds: int | None) -> DataFrame:
    """Run the k-core filter, report the row count after each round and return the remaining rows."""
    result = k_core(df, k, rounds)
    report(
        "core", k=k, rows_after_each_round=result.row_counts, converged=result.converged
    )
    return result.rows


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read encoded ratings, renaming any raw value columns to their cleaned names."""
    return spark.read.parquet(path).withColumnsRenamed(VALUE_COLUMN_RENAMES)


def union_folds(folds: dict[str, DataFrame]) -> DataFrame:
    """Union the train and test folds, labeling each row with a `fold` column."""
    train_df, test_df = (
        folds[fold].selectExpr("*", f"'{fold}' AS fold") for fold in FOLDS
    )
    return train_df.union(test_df)


def _read_input(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(source)
    report("input", folder=source, rows=df.count())
    return filter_complete_reviews(df).select(*(columns or ["*"]))
