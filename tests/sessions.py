"""Test helpers for Spark session configuration, fault injection and execution metrics."""

import io
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators import joins
from careledger.runtime.folders import Folder


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_for_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans on small inputs and set a non-UTC session time zone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, settings):
        patch.setattr(joins, "MIN_PIECE_ROWS", 10)
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield


@contextmanager
def stopping_at_commit(number: int, after_it: bool = False) -> Iterator[None]:
    """Raise ``Stopped`` just before warehouse commit ``number`` (1-based), or just after if ``after_it`` is set."""
    original_publish = Folder.publish_text
    attempts = []

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        attempts.append(name)
        if len(attempts) != number or after_it:
            original_publish(folder, name, text)
        if len(attempts) == number:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_with_failure)
        yield


def make_unreadable(data_dir: Path, *tables: str) -> None:
    """Zero out the raw tables' existing Parquet files so reads fail, preserving file size and timestamps."""
    for file in [
        file for table in tables for file in data_dir.glob(f"{table}.parquet/*.parquet")
    ]:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def lose_shuffle_output(spark: SparkSession) -> None:
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    prior_jobs = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def largest_task_share(result: DataFrame) -> float:
    """Return the fraction of rows in the result's largest partition."""
    partition_id_col = F.spark_partition_id().alias("task")
    partition_ids = result.select("*", partition_id_col).toArrow()["task"].to_pandas()
    return partition_ids.value_counts(normalize=True).max()
