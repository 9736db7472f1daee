"""Tests for shared scratch storage, scoped Spark configuration and concurrent jobs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from sluicebox import session


def make_session_without_shared_storage(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_and_checkpoints_use_configured_directory(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_DIR))
    assert Path(session.scratch_folder(spark, "x")).parent == shared_dir

    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    assert session.checkpoint(spark.range(3)).count() == 3
    assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_only_local_session_falls_back_to_temp_directory():
    assert Path(
        session.shared_folder(make_session_without_shared_storage("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.shared_folder(make_session_without_shared_storage("yarn"))


def test_default_settings_are_scoped_to_outermost_context_and_preserve_user_config(
    spark, configure
):
    default_key = "spark.sql.files.openCostInBytes"
    user_key = "spark.sql.files.maxPartitionBytes"
    configure({user_key: "9m"})
    with session.default_settings(spark, {default_key: "1k", user_key: "1k"}):
        with session.default_settings(spark, {default_key: "1k"}):
            pass
        assert (spark.conf.get(default_key), spark.conf.get(user_key)) == ("1k", "9m")
    assert (spark.conf.get(default_key, None), spark.conf.get(user_key)) == (None, "9m")


def test_job_error_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.map_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]
