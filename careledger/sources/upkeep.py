"""Maintenance tasks for the warehouse at ``target``. Run them between jobs, as it supports one writer at a time."""

from pyspark.sql import DataFrame, SparkSession

from careledger.sources.warehouse import Warehouse


def compact_tables(
    spark: SparkSession, target: str, max_appends: int = 50
) -> DataFrame:
    """Compact each unpartitioned table with more than ``max_appends`` folders, and return the size of every table."""
    warehouse = Warehouse(spark, target)
    for name, table in warehouse.snapshot().tables.items():
        if not table.partition_column and len(table.folders) > max_appends:
            warehouse.compact(name)
    snapshot = warehouse.snapshot()
    sizes = [
        (name, len(table.folders), snapshot.size(name))
        for name, table in snapshot.tables.items()
    ]
    return spark.createDataFrame(sizes, "table_name string, folders int, bytes long")


def list_expired_folders(spark: SparkSession, target: str) -> DataFrame:
    """List the write folders from earlier runs that are past retention, for storage cleanup to delete."""
    return spark.createDataFrame(
        [(path,) for path in Warehouse(spark, target).unused_folders()], "path string"
    )


def register_tables(spark: SparkSession, target: str) -> DataFrame:
    """Register the stored tables in a catalog that does not have them yet, and list the database's views."""
    Warehouse(spark, target).publish_names()
    return spark.sql("SHOW VIEWS")
