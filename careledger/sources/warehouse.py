"""Atomic commits for Parquet tables, so that readers never see a partial write.

Overwriting a folder in place destroys the old table before the new one is complete. Instead, every
write goes to a new folder, and a small commit file then records which folders make up each table::

    <root>/<table>/write-<id>/part-*.parquet
    <root>/_commits/<number>.json

A job that stops before committing leaves the tables unchanged. After the commit, each table's view in the
Spark catalog is pointed at the new files. A warehouse supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from copy import deepcopy
from dataclasses import asdict
from datetime import date
from functools import partial
from posixpath import dirname
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.runtime.folders import Folder, UniqueFolder
from careledger.runtime.scratch import materialize, create_scratch_folder
from careledger.runtime.sizing import get_shuffle_partitions
from careledger.runtime.threads import run_concurrently
from careledger.sources.stored import Table

# Superseded files are retained for this many further commits, so that in-flight queries can finish reading them.
RETAINED_COMMITS = 2

# Ids account for most of a table's size, and Spark's default codec compresses them poorly.
COMPRESSION = "zstd"


class Snapshot:
    """The tables and views as of one commit. Reads are isolated from later commits."""

    def __init__(self, root: Folder, commit: Mapping):
        self.spark = root.spark
        self.root = root
        self.tables = {
            name: Table(**table) for name, table in commit.get("tables", {}).items()
        }
        self.views: dict[str, str] = commit.get("views", {})
        """SQL queries by view name. ``{name}`` is a placeholder for a stored table or an earlier view."""
        self.bookmarks: dict[str, object] = commit.get("bookmarks", {})
        """State that each job saves for its next run, such as its last batch. Committed atomically with the data."""

    def holds(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return name in self.tables or name in self.views

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        if not self.holds(name):
            raise LookupError(
                f"{self.root.path} has no table {name!r}; it has {sorted(self.tables | self.views)}"
            )
        if name in self.tables:
            return self.tables[name].read(self.root)
        dependencies = {
            table for _, table, _, _ in Formatter().parse(self.views[name]) if table
        }
        return self.spark.sql(
            self.views[name], **{table: self.read(table) for table in dependencies}
        )

    def size(self, name: str) -> int:
        """Return a table's size in bytes."""
        return sum((self.root / folder).size() for folder in self.tables[name].folders)

    def writes(self) -> set[str]:
        """Return the paths of the write folders that the tables reference, fully or in part."""
        return {
            f"{self.root.path}/{dirname(folder) if table.partition_column else folder}"
            for table in self.tables.values()
            for folder in table.folders
        }


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Reads within the transaction see its uncommitted writes."""

    def __init__(
        self,
        root: Folder,
        commit: Mapping,
        own_writes: list[UniqueFolder],
        exit_stack: ExitStack,
    ):
        super().__init__(root, deepcopy(commit))
        self.before = Snapshot(root, commit)
        """The snapshot at the start of the transaction."""
        self._own_writes = own_writes
        self._at_end = exit_stack

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in a scratch folder that is removed when the transaction ends."""
        return materialize(
            df,
            "rows",
            self._at_end.enter_context(create_scratch_folder(self.spark, "batch")),
        )

    def replace(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by a date column, and return the stored rows.

        Partitioning adds no shuffle: each task writes one file per date in its data.
        """
        self._put(
            name,
            Table(
                df.schema.jsonValue(),
                self._write(name, df, partition_column),
                partition_column,
            ),
        )
        return self.read(name)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_columns: Mapping[str, str] | None = None,
    ) -> None:
        """Replace tables that do not depend on each other, all at the same time."""
        get_partition_column = (partition_columns or {}).get
        run_concurrently(
            self.spark,
            *[
                partial(self.replace, name, df, get_partition_column(name))
                for name, df in tables.items()
            ],
        )

    def replace_bucketed(self, name: str, df: DataFrame, column: str) -> None:
        """Overwrite a table with one bucket per shuffle partition, so that joins on ``column`` do not shuffle it."""
        folder = self._new_folder(name)
        num_buckets = get_shuffle_partitions(self.spark)
        temp_table = f"careledger_{folder.name.replace('-', '_')}"
        writer = df.hint("rebalance", column).write.bucketBy(num_buckets, column)
        writer.saveAsTable(
            temp_table,
            format="parquet",
            path=folder.absolute_path(),
            compression=COMPRESSION,
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        self._put(
            name,
            Table(
                df.schema.jsonValue(),
                [f"{name}/{folder.name}"],
                None,
                column,
                num_buckets,
            ),
        )

    def replace_partition(self, name: str, df: DataFrame, value: date) -> None:
        """Overwrite one partition with the matching rows of ``df``. Other partitions are untouched."""
        table = self.tables[name]
        column = table.partition_column
        other_partitions = [
            folder
            for folder in table.folders
            if not folder.endswith(f"/{column}={value}")
        ]
        table.folders = other_partitions + self._write(
            name, df.filter(F.col(column) == value).hint("rebalance", column), column
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored."""
        appended = Table(df.schema.jsonValue(), self._write(name, df))
        self.tables.setdefault(name, Table(appended.schema)).folders.extend(
            appended.folders
        )
        return appended.read(self.root)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. The query references stored tables and earlier views as ``{name}``."""
        self.tables.pop(name, None)
        self.views[name] = query

    def _put(self, name: str, table: Table) -> None:
        self.views.pop(name, None)
        self.tables[name] = table

    def _new_folder(self, name: str) -> UniqueFolder:
        self._own_writes.append(folder := UniqueFolder(self.root / name, "write"))
        return folder

    def _write(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> list[str]:
        folder = self._new_folder(name)
        df.write.parquet(
            folder.path, partitionBy=partition_column, compression=COMPRESSION
        )
        if partition_column is None:
            return [f"{name}/{folder.name}"]
        return [
            f"{name}/{folder.name}/{partition}"
            for partition in folder.names(f"{partition_column}=*")
        ]


class Warehouse:
    """The tables stored under ``root``, which defaults to a scratch folder for this application.

    Tables are exposed as views in ``database``, by default the session's current one. A scratch warehouse registers
    views only if it is given a database. Folders written by this instance are deleted ``retained_commits`` commits
    after they are superseded. Folders from earlier runs are never deleted: ``unused_folders`` lists the expired ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        retained_commits: int = RETAINED_COMMITS,
    ):
        if retained_commits < 0:
            raise ValueError(
                f"At least the current commit is retained, so not {retained_commits} more"
            )
        self.root = (
            Folder(spark, root) if root else create_scratch_folder(spark, "warehouse")
        )
        self.database = database or (spark.catalog.currentDatabase() if root else None)
        self.retained_commits = retained_commits
        self._commits = self.root / "_commits"
        self._last_seen: int | None = None
        self._own_writes: list[UniqueFolder] = []
        self._named: dict[str, str] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self.root, self._load(self._latest_number()))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def holds(self, name: str) -> bool:
        """Return whether a table exists in the latest commit."""
        return self.snapshot().holds(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises."""
        commit_number = self._latest_number()
        with ExitStack() as exit_stack:
            txn = Transaction(
                self.root, self._load(commit_number), self._own_writes, exit_stack
            )
            yield txn
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        commit = json.dumps(
            {"tables": tables, "views": txn.views, "bookmarks": txn.bookmarks}
        )
        self._commits.publish_text(_commit_file_name(commit_number + 1), commit)
        self.publish_names()
        self._remove_own_superseded_writes()

    def replace(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> DataFrame:
        """Overwrite one table and return the stored rows."""
        with self.transaction() as txn:
            return txn.replace(name, df, partition_column)

    def publish_names(self) -> None:
        """Point the database's views at the latest commit. Runs after every commit unless the job is interrupted.

        Each table version is registered as an external table, and a view switches between versions atomically.
        """
        if not self.database:
            return
        spark = self.root.spark
        commit_number = self._latest_number()
        previous, current = (
            Snapshot(self.root, self._load(number))
            for number in (commit_number - 1, commit_number)
        )
        versioned_names = self._editions(current)
        view_names = {
            name: f"`{self.database}`.`{name}`"
            for name in current.tables | current.views
        }
        table_queries = {
            name: f"SELECT {table.column_list} FROM {{{name}}}"
            for name, table in current.tables.items()
        }
        for name, template in (table_queries | current.views).items():
            query = template.format(**view_names | versioned_names)
            if self._named.get(name) != query:
                if name in current.tables:
                    current.tables[name].register(self.root, versioned_names[name])
                ddl_command = (
                    "ALTER" if spark.catalog.tableExists(view_names[name]) else "CREATE"
                )
                spark.sql(f"{ddl_command} VIEW {view_names[name]} AS {query}")
                self._named[name] = query
        for stale_table in set(self._editions(previous).values()) - set(
            versioned_names.values()
        ):
            spark.sql(f"DROP TABLE IF EXISTS {stale_table}")

    def compact(self, name: str) -> None:
        """Compact a table's appended folders into one, which makes it cheaper to read."""
        with self.transaction() as txn:
            df, table = txn.read(name), txn.tables.get(name)
            if table and len(table.folders) > 1:
                column = table.partition_column
                txn.replace(
                    name, df.hint("rebalance", column) if column else df, column
                )

    def unused_folders(self) -> list[str]:
        """List the write folders that no retained commit references. They are safe to delete while no job is writing."""
        table_folders = [self.root / name for name in self.root.names("[!_]*")]
        write_paths = {
            f"{folder.path}/{name}"
            for folder in table_folders
            for name in folder.names("write-*")
        }
        return sorted(write_paths - self._retained_writes())

    def _editions(self, snapshot: Snapshot) -> dict[str, str]:
        def hash_metadata(table: Table) -> str:
            return hashlib.sha256(repr(table).encode()).hexdigest()[:16]

        return {
            name: f"`{self.database}`.`{name}__{hash_metadata(table)}`"
            for name, table in snapshot.tables.items()
        }

    def _retained_writes(self) -> set[str]:
        commits = [
            self._load(self._latest_number() - offset)
            for offset in range(self.retained_commits + 1)
        ]
        return {
            path for commit in commits for path in Snapshot(self.root, commit).writes()
        }

    def _remove_own_superseded_writes(self) -> None:
        retained_paths = self._retained_writes()
        for folder in [
            folder for folder in self._own_writes if folder.path not in retained_paths
        ]:
            folder.remove()
            self._own_writes.remove(folder)

    def _latest_number(self) -> int:
        """Return the latest commit number. Streams commit often, so list the commits once and then probe forward."""
        if self._last_seen is None:
            commit_numbers = [
                int(name.removesuffix(".json"))
                for name in self._commits.names("[0-9]*.json")
            ]
            self._last_seen = max(commit_numbers, default=0)
        while self._commits.holds(_commit_file_name(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _load(self, commit_number: int) -> dict:
        return (
            json.loads(self._commits.read_text(_commit_file_name(commit_number)))
            if commit_number > 0
            else {}
        )


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:012d}.json"
