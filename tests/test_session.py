"""Tests for scratch paths, the checkpoint directory and concurrent job execution."""

from types import SimpleNamespace

import pytest

from tidegauge.session import (
    CHECKPOINT_DIR_SETTING,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in first_path


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
