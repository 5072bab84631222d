"""Replay an existing table through a streaming job to backfill its state and output table."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame

from affinity.functions.expressions import row_hash_uniform
from affinity.operators.sampling import SEED
from affinity.sources.files import Location


def replay(
    df: DataFrame,
    work_dir: str,
    job: Callable[..., DataFrame],
    num_batches: int = 3,
    file_format: Literal["parquet", "text"] = "parquet",
) -> DataFrame:
    """Deliver `df` to ``<work_dir>/landing`` in hash-partitioned batches and run `job` after each.

    The job stops after each batch and resumes from its checkpoint under
    ``<work_dir>/output``, as it would on a schedule. Returns the job's final output table.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one arrival")
    spark = df.sparkSession
    batch_expr = f"floor({row_hash_uniform('arrival', SEED, df.columns)} * {num_batches}) AS arrival"
    df.selectExpr("*", batch_expr).write.format(file_format).partitionBy(
        "arrival"
    ).save(f"{work_dir}/outbox")

    landing_dir = f"{work_dir}/landing"
    Location(spark, landing_dir).make_folder()
    for batch_index in range(num_batches):
        partition_dir = Location(spark, f"{work_dir}/outbox/arrival={batch_index}")
        if partition_dir.exists():
            partition_dir.move_to(
                Location(spark, f"{landing_dir}/arrival-{batch_index}")
            )
        result_df = job(spark, landing=landing_dir, output=f"{work_dir}/output")
    return result_df
