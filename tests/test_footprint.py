"""Tests for the disk usage and shuffle volume of long-running jobs. The ratings and review texts are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from affinity.lineage import checkpoint, release_checkpoints
from affinity.sources.tables import RATING_SCHEMA, create_local_df

RATINGS = [
    (n % 40, n * 7 % 23, 1.0 + n % 5, n, True, n % 3, f"word{n % 9}", None)
    for n in range(160)
]


@pytest.fixture
def ratings(spark):
    return create_local_df(spark, RATINGS, RATING_SCHEMA)


class CheckpointTracker:
    """Track a module's checkpoints, keeping references so that garbage collection cannot clean them up."""

    def __init__(self, monkeypatch, module):
        self.saved, self.most = [], 0
        monkeypatch.setattr(module, "checkpoint", self._checkpoint)

    def _checkpoint(self, df):
        self.saved.append(checkpoint(df))
        self.most = max(self.most, len(self.on_disk()))
        return self.saved[-1]

    def on_disk(self):
        return [df for df in self.saved if is_on_disk(df)]


def is_on_disk(checkpointed_df):
    return Path(
        urlparse(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        ).path
    ).exists()


def test_release_deletes_only_the_given_managed_checkpoint(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_checkpoint = checkpoint(input_df)
    unmanaged_checkpoint = input_df.checkpoint()
    second_checkpoint = checkpoint(first_checkpoint)
    release_checkpoints(
        input_df,
        unmanaged_checkpoint,
        first_checkpoint,
        first_checkpoint,
        second_checkpoint.select("id"),
    )
    assert not is_on_disk(first_checkpoint)
    assert [
        df.count() for df in (input_df, unmanaged_checkpoint, second_checkpoint)
    ] == [5, 5, 5]


@pytest.fixture
def saved_columns(ratings, monkeypatch):
    """Provide a function that returns the column names of all the test's checkpoints still on disk."""
    checkpoints = []
    original_checkpoint = type(ratings).checkpoint

    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(type(ratings), "checkpoint", checkpoint_spy)
    return lambda: {
        column for df in checkpoints if is_on_disk(df) for column in df.columns
    }
