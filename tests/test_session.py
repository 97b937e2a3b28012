"""Tests for checkpoint storage that survives executor loss, and for parallel Spark actions."""

from unittest.mock import Mock

import pytest

from wardledger.session import (
    in_parallel,
    materialize,
    new_scratch_path,
    get_checkpoint_folder,
)


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_under_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path, second_path = (
        new_scratch_path(cluster_session, "raw") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/raw-") and first_path != second_path


def test_checkpoint_dir_is_required_outside_local_mode():
    assert get_checkpoint_folder(make_mock_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_mock_session("yarn", {}))


def test_materialize_uses_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_all_parallel_actions_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        in_parallel(spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
