"""Working storage that outlives an executor: folders under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from careledger.runtime.folders import Folder, TemporaryFolder

CACHED_ROWS_PER_TASK = 250_000


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty temporary folder that is accessible to all executors."""
    return TemporaryFolder(
        Folder(spark, _get_shared_root(spark)), f"careledger-{label}"
    )


def materialize(
    rows: DataFrame, label: str, within: TemporaryFolder | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using a new scratch folder unless ``within`` is given.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    folder = within or create_scratch_folder(rows.sparkSession, "rows")
    path = f"{folder.path}/{label}"
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly, so the planner knows the batch size when choosing join strategies, and
    a small batch can be coalesced into a few tasks instead of writing one small file per shuffle partition.
    """
    rows.persist()
    try:
        yield rows.coalesce(rows.count() // CACHED_ROWS_PER_TASK + 1)
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="careledger-"))
    return sc.getCheckpointDir()
