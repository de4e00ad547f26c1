"""Test checkpoint and scratch directory resolution and concurrent actions."""

from unittest.mock import Mock

import pytest

from menumood import workspace


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert workspace.new_scratch_path(spark, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session("yarn"))


def test_local_sessions_share_one_temp_dir():
    assert workspace.get_checkpoint_dir(
        session("local[2]")
    ) == workspace.get_checkpoint_dir(session("local"))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
