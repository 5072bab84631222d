"""Reliable checkpoints that truncate the lineage of iterative plans and survive executor loss."""

import threading
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation

from affinity.functions.expressions import alias_exprs
from affinity.session import ensure_checkpoint_dir, temporary_settings

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}

_PLANNING_LOCK = threading.Lock()
_CHECKPOINTED_DFS: WeakSet[DataFrame] = WeakSet()
_PRESERVE_PARTITIONING_DFS: WeakSet[DataFrame] = WeakSet()
_INTERMEDIATE_CHECKPOINTS: ContextVar[list[DataFrame]] = ContextVar("by_products")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory.

    Shuffle files upstream of a checkpoint are never read again, so Spark is configured to delete them
    immediately. A long loop would otherwise fill executor disks until garbage collection runs.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # A query captures this setting when it is defined, so enable it only for that step.
    with _PLANNING_LOCK, temporary_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        query_df = rows.selectExpr("*")
        if rows in _PRESERVE_PARTITIONING_DFS:
            with temporary_settings(rows.sparkSession, DISABLE_AQE_CONF):
                query_df._jdf.queryExecution().executedPlan()
    checkpointed_df = query_df.checkpoint()
    _CHECKPOINTED_DFS.add(checkpointed_df)
    _INTERMEDIATE_CHECKPOINTS.get([]).append(checkpointed_df)
    return checkpointed_df


def preserve_partitioning(rows: DataFrame) -> DataFrame:
    """Mark `rows` so that :func:`checkpoint` preserves its output partitioning.

    This requires disabling AQE, so the plan must not rely on AQE to split skewed partitions.
    """
    _PRESERVE_PARTITIONING_DFS.add(rows)
    return rows


def checkpoint_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `build_fn`, then call :func:`release_checkpoints` on its intermediate checkpoints."""
    intermediate_dfs: list[DataFrame] = []
    token = _INTERMEDIATE_CHECKPOINTS.set(intermediate_dfs)
    try:
        df = build_fn()
    finally:
        _INTERMEDIATE_CHECKPOINTS.reset(token)
    checkpointed_df = checkpoint(df)
    release_checkpoints(*intermediate_dfs)
    return checkpointed_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files that :func:`checkpoint` wrote for DataFrames that will not be read again.

    Spark would keep them at least until garbage collection. Other DataFrames are ignored, including those
    derived from a checkpoint.
    """
    for df in dfs:
        if df in _CHECKPOINTED_DFS:
            _CHECKPOINTED_DFS.discard(df)
            spark = df.sparkSession
            checkpoint_uri = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_uri)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_measured(
    rows: DataFrame, /, keep: str = "true", **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows matching the `keep` predicate, and compute metrics over all rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *alias_exprs(**aggregates)).where(keep)
    )
    return checkpointed_df, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_measured(rows, total="count(*)")
    return checkpointed_df, metrics["total"]
