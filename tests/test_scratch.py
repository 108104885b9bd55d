"""Tests for caching and for scratch storage in the cluster's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from careledger.runtime.scratch import cached, materialize, create_scratch_folder
from tests.compare import assert_rows
from tests.sessions import Stopped, largest_task_share


def test_materialized_dataframe_is_read_from_checkpoint_dir(spark):
    df = materialize(spark.range(2), "numbers")
    assert_rows(df, [(0,), (1,)])
    assert df.inputFiles() and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    # Stub the session, since a real cluster session cannot be started here.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "numbers")


def test_cached_batch_is_unpersisted_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(Stopped), cached(df):
        assert df.storageLevel.useDisk
        raise Stopped
    assert not df.storageLevel.useDisk


def test_small_cached_batch_runs_in_single_task(spark):
    with cached(spark.range(100, numPartitions=20)) as df:
        assert df.count() == 100 and largest_task_share(df) == 1


def test_scratch_cleanup_removes_only_its_own_folder(spark):
    unrelated_df = materialize(spark.range(1), "kept")
    with create_scratch_folder(spark, "batch") as scratch:
        materialize(spark.range(1), "numbers", scratch)
        assert scratch.holds("numbers")
    assert not Path(scratch.path).exists()
    assert_rows(unrelated_df, [(0,)])
