"""Tests that warehouse table writes are atomic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careledger.sources import upkeep
from careledger.sources.warehouse import Warehouse
from tests.builders import day, pairs
from tests.compare import assert_rows
from tests.sessions import Stopped, count_shuffled_rows

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")


def test_replace_overwrites_table_without_affecting_existing_readers(
    spark, warehouse, target
):
    previous_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(5, 6))
    assert_rows(Warehouse(spark, target).read("numbers"), [(5,)])
    assert_rows(previous_df, [(0,), (1,), (2,)])


def test_aborted_transaction_rolls_back(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    with pytest.raises(Stopped), warehouse.transaction() as txn:
        txn.replace_all({"first": spark.range(7, 8), "second": spark.range(2)})
        txn.bookmarks["job"] = 1
        assert_rows(txn.read("first"), [(7,)])
        raise Stopped
    assert_rows(warehouse.read("first"), [(0,)])
    assert not warehouse.holds("second") and not warehouse.snapshot().bookmarks


def test_failed_write_rolls_back_other_writes_in_transaction(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(
        PySparkException, match="made-up failure"
    ), warehouse.transaction() as txn:
        txn.replace_all({"sound": spark.range(1), "failing": failing_df})
    assert not warehouse.holds("sound")


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse, target):
    with pytest.raises(FileExistsError), warehouse.transaction() as txn:
        txn.replace("numbers", spark.range(1))
        Warehouse(spark, target).replace("numbers", spark.range(9, 10))
    assert_rows(warehouse.read("numbers"), [(9,)])


def test_compaction_preserves_all_appended_rows(spark, warehouse, target):
    for i in range(4):
        with warehouse.transaction() as txn:
            assert_rows(txn.append("log", spark.range(i, i + 1)), [(i,)])
    assert_rows(spark.table("log"), [(i,) for i in range(4)])
    assert_rows(
        upkeep.compact_tables(spark, target, max_appends=3).select(
            "table_name", "folders"
        ),
        [("log", 1)],
    )
    assert_rows(warehouse.read("log"), [(i,) for i in range(4)])


def test_replace_partition_does_not_rewrite_other_partitions(spark, warehouse):
    with warehouse.transaction() as txn:
        old_df = txn.replace(
            "table",
            pairs(spark, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], pa.date32()),
            "key",
        )
    with warehouse.transaction() as txn:
        txn.replace_partition(
            "table", pairs(spark, [(JANUARY, 8), (FEBRUARY, 9)], pa.date32()), FEBRUARY
        )
    assert_rows(warehouse.read("table"), [(JANUARY, 1), (FEBRUARY, 9), (None, 3)])
    assert {path for path in old_df.inputFiles() if "2025-02" not in path} < set(
        warehouse.read("table").inputFiles()
    )

    with warehouse.transaction() as txn:
        txn.replace_partition("table", pairs(spark, [], pa.date32()), JANUARY)
    assert_rows(warehouse.read("table"), [(FEBRUARY, 9), (None, 3)])
    assert_rows(spark.table("table"), [(FEBRUARY, 9), (None, 3)])


def test_retention_bounds_storage_across_repeated_overwrites(spark, target):
    warehouse = Warehouse(spark, target, retained_commits=1)
    for size in range(1, 5):
        warehouse.replace("refreshed", spark.range(size))
        assert spark.table("refreshed").count() == size and len(
            list(Path(target).glob("refreshed/*"))
        ) == min(size, 2)
    assert len(spark.catalog.listTables(pattern="refreshed*")) == 2


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(spark, target):
    old_df = Warehouse(spark, target).replace("numbers", spark.range(1))
    warehouse = Warehouse(spark, target, retained_commits=0)
    warehouse.replace("numbers", spark.range(2))
    warehouse.replace("months", pairs(spark, [(JANUARY, 1)], pa.date32()), "key")
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        Path(old_df.inputFiles()[0]).parent.name
    ]
    assert_rows(old_df, [(0,)])


def test_stored_tables_can_be_queried_by_name_in_any_catalog(spark, tmp_path):
    target = str(tmp_path / "finance's marts")
    Warehouse(spark, target).replace("stored_numbers", spark.range(4))
    assert_rows(spark.newSession().sql("SELECT sum(id) FROM stored_numbers"), [(6,)])
    spark.sql("DROP VIEW stored_numbers")
    upkeep.register_tables(spark, target)
    assert_rows(spark.sql("SELECT sum(id) FROM stored_numbers"), [(6,)])


def test_unknown_table_error_lists_available_tables(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(LookupError, match="no table 'number'.*'numbers'"):
        warehouse.read("number")


def test_partitioned_write_avoids_shuffle_and_uses_zstd(spark, warehouse, target):
    month = F.when(F.col("id") % 2 == 0, JANUARY).when(F.col("id") % 4 == 1, FEBRUARY)
    df = spark.range(1000).withColumn("month", month)
    assert (
        count_shuffled_rows(spark, lambda: warehouse.replace("dated", df, "month")) == 0
    )
    assert_rows(
        spark.table("dated").groupBy("month").count(),
        [(JANUARY, 500), (FEBRUARY, 250), (None, 250)],
    )
    files = Path(target).glob("dated/*/month=*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
