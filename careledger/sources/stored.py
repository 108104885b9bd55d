"""Metadata for locating a stored table's Parquet files, reading them and registering them in the Spark catalog."""

from dataclasses import dataclass, field
from itertools import groupby
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from careledger.operators.joins import union_tables
from careledger.runtime.folders import Folder

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Table:
    """Metadata for a table made up of all rows in ``folders``, which are relative to the warehouse root."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    partition_column: str | None = None
    bucket_column: str | None = None
    buckets: int = 0

    @property
    def columns(self) -> StructType:
        """The table's schema."""
        return StructType.fromJson(self.schema).toNullable()

    @property
    def column_list(self) -> str:
        """The table's quoted, comma-separated column names, for a SELECT clause."""
        return ", ".join(f"`{name}`" for name in self.columns.names)

    def read(self, root: Folder) -> DataFrame:
        """Read the table, exposing its partitioning and bucketing to the query planner."""
        spark = root.spark
        if self.bucket_column:
            # Spark reads bucketing metadata only from the catalog. The entry can be dropped once the scan is planned.
            temp_table = f"careledger_{uuid4().hex}"
            self.register(root, temp_table)
            try:
                return spark.table(temp_table)
            finally:
                spark.sql(f"DROP TABLE {temp_table}")
        paths = sorted(f"{root.path}/{folder}" for folder in self.folders)
        if not (self.partition_column and paths):
            return spark.read.schema(self.columns).parquet(*paths)
        scans = [
            spark.read.schema(self.columns)
            .option("basePath", base_path)
            .parquet(*partitions)
            for base_path, partitions in groupby(paths, dirname)
        ]
        return union_tables(*scans).select(*self.columns.names)

    def register(self, root: Folder, name: str) -> None:
        """Register the files in the Spark catalog as an external table, so dropping it does not delete them.

        Multiple folders are registered as partitions. An appended table gets the extra partition column ``write_id``.
        """
        create_sql = f"CREATE TABLE IF NOT EXISTS {name}"
        columns_ddl = self.columns.toDDL()
        if len(self.folders) == 1 and not self.partition_column:
            bucket_clause = (
                f"CLUSTERED BY ({self.bucket_column}) INTO {self.buckets} BUCKETS"
                if self.buckets
                else ""
            )
            root.spark.sql(
                f"{create_sql} ({columns_ddl}) USING parquet {bucket_clause} {location_clause(root / self.folders[0])}"
            )
            return
        column = self.partition_column or "write_id"
        columns_ddl += "" if self.partition_column else ", write_id STRING"
        root.spark.sql(
            f"{create_sql} ({columns_ddl}) USING parquet PARTITIONED BY ({column}) {location_clause(root)}"
        )
        partitions = [
            f"PARTITION ({column} = {_value(folder)}) {location_clause(root / folder)}"
            for folder in self.folders
        ]
        if partitions:
            root.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )


def location_clause(folder: Folder) -> str:
    """Return the SQL LOCATION clause for a table or database stored in ``folder``."""
    return f"LOCATION {_literal(folder.absolute_path())}"


def _value(folder: str) -> str:
    value = basename(folder).rpartition("=")[2]
    return "NULL" if value == NULL_PARTITION else _literal(value)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
