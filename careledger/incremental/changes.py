"""Change data capture (CDC) helpers for feeds with duplicate and out-of-order records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.incremental.keyed import KeyedTable
from careledger.operators.joins import lookup_join, union_tables
from careledger.operators.ordered import top_n_per_key
from careledger.operators.sieve import split_by_bloom_filter
from careledger.runtime.sizing import is_broadcastable
from careledger.sources.warehouse import Snapshot, Transaction


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null key, ordered by log position rather than timestamp."""
    latest = top_n_per_key(
        changes.filter(F.isnotnull(key)), [key], [F.desc("change_id")], 1, "recency"
    )
    return latest.withColumn("is_deleted", F.col("op") == rules.DELETE).drop("recency")


def apply_change_feed(
    snapshot_df: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Apply an entire change feed to a snapshot without persisting the result.

    If the changed keys are too large to broadcast, a Bloom filter limits the shuffle to rows that may match.
    """
    latest = get_latest_changes(changes, key)
    changed_keys = changes.select(key).distinct()
    candidates, *non_candidates = (
        [snapshot_df]
        if is_broadcastable(changed_keys)
        else split_by_bloom_filter(snapshot_df, changes.dropna(subset=key), key)
    )
    unchanged = lookup_join(candidates, changed_keys, [key], "left_anti")
    return union_tables(
        latest.filter(~F.col("is_deleted")).select(*snapshot_df.columns),
        unchanged,
        *non_candidates,
    )


def apply_invoice_additions(invoices: DataFrame, additions: DataFrame) -> DataFrame:
    """Union the invoice snapshot with the feed's events, deduplicating the events by ``event_id``."""
    return invoices.unionByName(
        additions.dropDuplicates(["event_id"]).select(*invoices.columns)
    )


def deduplicate_batch(
    snapshot: Snapshot, batch: DataFrame, key: str, *tables: str
) -> DataFrame:
    """Deduplicate a batch by ``key`` and drop rows whose key already exists in any of ``tables``.

    Feed positions increase over time, so filtering on the batch's key range skips most stored files.
    """
    new_rows = batch.dropDuplicates([key])
    existing_tables = [name for name in tables if snapshot.holds(name)]
    if not existing_tables:
        return new_rows
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    for name in existing_tables:
        new_rows = new_rows.join(
            snapshot.read(name)
            .select(key)
            .filter(F.col(key).between(min_key, max_key)),
            key,
            "left_anti",
        )
    return new_rows.select(*batch.columns)


def append_new_rows(
    txn: Transaction, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Append and return the deduplicated batch rows whose key is not yet in the table."""
    return txn.append(table, deduplicate_batch(txn, batch, key, table))


@dataclass(frozen=True)
class CdcReplica:
    """A replica of a source table, kept in sync with its change feed.

    The replica is a view over ``TABLE_log``, which stores the latest applied ``change_id`` for each changed
    key. Deletes are kept as tombstones, so a late-arriving older change cannot overwrite a newer one.
    """

    table: str
    key: str
    bucketed: bool = True

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(f"{self.table}_log", self.key, bucketed=self.bucketed)

    def seed(self, txn: Transaction, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot and define the replica's view."""
        cdc_defaults = {
            "change_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        self._stored.fill(txn, snapshot_df.withColumns(cdc_defaults))
        select_list = ", ".join(snapshot_df.columns)
        txn.define_view(
            self.table,
            f"SELECT {select_list} FROM {{{self._stored.name}}} WHERE NOT is_deleted",
        )

    def rows_named_in(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the active rows for the non-null keys in ``keys``."""
        return get_active_rows(self._stored.lookup(snapshot, keys.select(self.key)))

    def merge(self, txn: Transaction, changes: DataFrame) -> DataFrame:
        """Merge a batch of changes and return one row per key with an applied change, including deletes."""
        previously_changed = self._stored.lookup(txn, changes.select(self.key)).filter(
            F.isnotnull("change_id")
        )
        applied_change_ids = previously_changed.select(
            self.key, F.col("change_id").alias("decided_by")
        )
        newer_changes = (
            get_latest_changes(changes, self.key)
            .join(applied_change_ids, self.key, "left")
            .filter(F.isnull("decided_by") | (F.col("change_id") > F.col("decided_by")))
        )
        return self._stored.upsert(
            txn, newer_changes.select(*previously_changed.columns)
        )


def get_active_rows(replica_df: DataFrame) -> DataFrame:
    """Drop tombstones and CDC metadata columns from ``CdcReplica`` rows."""
    return replica_df.filter(~F.col("is_deleted")).drop("change_id", "is_deleted")
