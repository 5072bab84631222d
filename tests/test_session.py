from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from affinity.lineage import checkpoint, checkpoint_measured
from affinity.reporting import MAX_REPORT_ROWS, report_rows
from affinity.session import new_scratch_dir, ensure_checkpoint_dir, choose_task_count


def make_session_without_checkpoint_dir(master):
    context = Mock(
        master=master, defaultParallelism=100, **{"getCheckpointDir.return_value": None}
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark, "job")
    second_dir = new_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir") + "/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = ensure_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize(
    ("rows", "tasks"), [(0, 1), (25, 3), (5_000, 100), (1_000_000, 1_000)]
)
def test_task_count_scales_with_row_count(rows, tasks):
    assert (
        choose_task_count(
            make_session_without_checkpoint_dir("yarn"),
            rows,
            fewest_rows=10,
            most_rows=1_000,
        )
        == tasks
    )


def test_checkpoint_metrics_include_filtered_out_rows(spark):
    checkpointed_df, metrics = checkpoint_measured(
        spark.range(10), keep="id < 2", total="sum(id)"
    )
    assert (checkpointed_df.count(), metrics) == (2, {"total": 45})


def test_checkpoint_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    checkpoint(spark.range(10).distinct())
    assert spark.conf.getAll == original_conf


def test_report_rows_rejects_input_above_row_limit(spark):
    with pytest.raises(ValueError, match="too many rows"):
        report_rows("everything", spark.range(MAX_REPORT_ROWS + 1))
