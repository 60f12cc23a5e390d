"""Tests for shared intermediate storage and concurrent Spark actions."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from funnelworks import runtime


@pytest.fixture
def shared(spark, tmp_path):
    """Return a session with ``tmp_path`` configured as the shared checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_materialize_writes_to_configured_checkpoint_dir(shared, tmp_path):
    df = runtime.materialize(shared.range(5))
    assert df.count() == 5
    assert all(str(tmp_path) in file for file in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_spark)


def test_temporary_intermediates_cleans_up_only_own_files_across_threads(
    shared, tmp_path
):
    runtime.materialize(shared.range(1))
    Path(tmp_path, "of another job").mkdir()
    existing_paths = set(tmp_path.iterdir())
    with pytest.raises(ZeroDivisionError), runtime.temporary_intermediates(shared):
        materialize_job = partial(runtime.materialize, shared.range(2))
        runtime.run_concurrently(
            shared, {"one": materialize_job, "other": materialize_job}
        )
        assert len(set(tmp_path.iterdir()) - existing_paths) == 2
        raise ZeroDivisionError
    assert set(tmp_path.iterdir()) == existing_paths


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    other_job = Mock()
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, {"failing": lambda: 1 / 0, "other": lambda: other_job()}
        )
    other_job.assert_called_once()


def test_once_memoizes_result_across_concurrent_jobs(spark):
    expensive_fn = Mock(side_effect=lambda: spark.range(3).count())
    memoized_fn = runtime.once(lambda: expensive_fn())
    assert runtime.run_concurrently(
        spark, dict.fromkeys("abc", memoized_fn)
    ) == dict.fromkeys("abc", 3)
    expensive_fn.assert_called_once()
