"""Batch processing of change feeds in arrival order."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import union_tables
from careledger.sources.raw import read_files, read_table, list_table_files
from careledger.sources.warehouse import Snapshot, Transaction, Warehouse

DEFAULT_BATCHES = 3


class IncrementalTable(Protocol):
    """A stored table initialized from raw ``snapshots`` and updated incrementally from raw ``feeds``."""

    table: str
    snapshots: ClassVar[tuple[str, ...]]
    feeds: ClassVar[tuple[str, ...]]

    def start(self, transaction: Transaction, *snapshots: DataFrame) -> None:
        """Write the initial state, before the first batch is applied."""

    def apply(self, transaction: Transaction, *batches: DataFrame) -> object:
        """Apply one batch from each feed. Idempotent: reapplying rows has no effect."""

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's current rows."""


def catch_up(
    job: IncrementalTable,
    data_dir: str,
    warehouse: Warehouse,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply the feed files that are new since the last run, and return the job's table.

    The new files form one delivery, split by time into batches of similar size that are committed separately.
    The ``TABLE_files`` manifest lists each delivery's files, so later runs reread neither those files nor the
    snapshots, except to resume an interrupted delivery. A rewritten file counts as new.
    """
    if batches < 1:
        raise ValueError(f"A feed takes at least one batch, not {batches}")
    spark = warehouse.root.spark
    manifest_table = f"{job.table}_files"
    if not warehouse.holds(job.table):
        with warehouse.transaction() as transaction:
            job.start(
                transaction,
                *[read_table(spark, data_dir, name) for name in job.snapshots],
            )

    def process_delivery(
        files: DataFrame, delivery_id: int, batch_bounds: list | None = None
    ) -> None:
        feeds = read_files(files, job.feeds)
        is_new = batch_bounds is None
        batch_bounds = batch_bounds or _compute_batch_bounds(feeds, batches)
        for batch_number, time_range in enumerate(batch_bounds, 1):
            with warehouse.transaction() as transaction:
                if is_new and batch_number == 1:
                    transaction.append(
                        manifest_table, files.withColumn("delivery", F.lit(delivery_id))
                    )
                job.apply(
                    transaction,
                    *[_filter_by_time_range(feed, *time_range) for feed in feeds],
                )
                transaction.bookmarks[manifest_table] = [
                    delivery_id,
                    batch_bounds[batch_number:],
                ]

    new_files = union_tables(
        *[list_table_files(spark, data_dir, name) for name in job.feeds]
    )
    last_delivery_id, pending_bounds = warehouse.snapshot().bookmarks.get(
        manifest_table, (0, [])
    )
    if last_delivery_id:
        manifest = warehouse.read(manifest_table)
        new_files = new_files.join(manifest, new_files.columns, "left_anti")
        if pending_bounds:
            process_delivery(
                manifest.filter(F.col("delivery") == last_delivery_id),
                last_delivery_id,
                pending_bounds,
            )
    if not last_delivery_id or not new_files.isEmpty():
        process_delivery(new_files, last_delivery_id + 1)
    warehouse.publish_names()
    return job.rows(warehouse.snapshot())


def _compute_batch_bounds(
    feeds: Sequence[DataFrame], batches: int
) -> list[tuple[int | None, int | None]]:
    """Return each batch's time range in epoch microseconds. The two outermost bounds are None (unbounded)."""
    if batches == 1:
        return [(None, None)]
    timestamps = reduce(
        DataFrame.union,
        [
            feed.select(F.unix_micros(_get_timestamp_column(feed)).alias("at"))
            for feed in feeds
        ],
    )
    (quantiles,) = timestamps.agg(
        F.percentile_approx("at", [i / batches for i in range(1, batches)])
    ).first()
    return list(pairwise([None, *sorted(set(quantiles or ())), None]))


def _get_timestamp_column(feed: DataFrame) -> Column:
    return F.col("changed_at" if "changed_at" in feed.columns else "received_at")


def _filter_by_time_range(
    feed: DataFrame, lower_bound: int | None, upper_bound: int | None
) -> DataFrame:
    if lower_bound is not None:
        feed = feed.filter(
            _get_timestamp_column(feed) > F.timestamp_micros(F.lit(lower_bound))
        )
    if upper_bound is not None:
        feed = feed.filter(
            _get_timestamp_column(feed) <= F.timestamp_micros(F.lit(upper_bound))
        )
    return feed
