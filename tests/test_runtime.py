from __future__ import annotations

import gc
import weakref
from unittest.mock import Mock

import pytest

from hailscope.runtime import (
    run_concurrently,
    scratch_dir,
    session_setting,
    shared_root,
)


def create_session(master, folder):
    session = Mock()
    session.conf.get.return_value = folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dirs_are_unique_and_under_shared_root():
    cluster_session = create_session("yarn", "hdfs:///shared/")
    first_dir = scratch_dir(cluster_session)
    second_dir = scratch_dir(cluster_session)
    assert first_dir.startswith("hdfs:///shared/hailscope-")
    assert first_dir != second_dir


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(create_session("yarn", None))


def test_local_session_gets_default_checkpoint_dir():
    local_session = create_session("local[2]", None)
    checkpoint_dir = shared_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_session_setting_is_restored_after_last_override_exits(spark):
    first, second = (
        session_setting(spark, "hailscope.example", "on") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("hailscope.example") == "on"
    assert spark.conf.get("hailscope.example", None) is None


def test_session_setting_releases_session_reference_on_exit():
    session = create_session("local[2]", None)
    with session_setting(session, "hailscope.example", "on"):
        session_ref = weakref.ref(session)
    del session
    gc.collect()
    assert session_ref() is None
