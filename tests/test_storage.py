"""Tests for resolving the scratch directory that stores intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from sitegauge.storage import materialize, get_scratch_root


def session_without_checkpoints(master, configured_dir=None):
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_root_uses_configured_checkpoint_dir():
    spark = session_without_checkpoints("yarn", "hdfs:///work/")
    assert get_scratch_root(spark) == "hdfs:///work"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work/")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session_without_checkpoints("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_scratch_root(session_without_checkpoints("local[2]"))).is_dir()


def test_materialize_writes_under_scratch_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_scratch_root(spark).removeprefix("file:") in file for file in files
    )
