"""Incremental tables, each maintained from a single feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.incremental.changes import CdcReplica, append_new_rows
from careledger.incremental.keyed import KeyedTable
from careledger.models.intermediate import as_invoice_groups, merge_invoice_groups
from careledger.models.layers import Layers
from careledger.runtime.threads import run_concurrently
from careledger.service.statuses import select_status_changes, build_status_history
from careledger.sources.warehouse import Snapshot, Transaction

# Null-safe order key: JSON encoding turns a null order ID into a value that joins can match.
ORDER_KEY = "to_json(array(order_id))"


@dataclass(frozen=True)
class CurrentOrders:
    """The current orders table. Changes with a null order ID cannot be applied and go to ``TABLE_quarantine``."""

    table: str = "current_orders"
    snapshots = ("shop_orders",)
    feeds = ("order_changes",)

    @property
    def _mirror(self) -> CdcReplica:
        return CdcReplica(self.table, "order_id")

    def start(self, txn: Transaction, orders: DataFrame) -> None:
        """Load the initial orders snapshot."""
        self._mirror.seed(txn, orders)

    def apply(self, txn: Transaction, changes: DataFrame) -> None:
        """Merge a batch of order changes."""
        run_concurrently(
            txn.spark,
            lambda: self._mirror.merge(txn, changes),
            lambda: append_new_rows(
                txn,
                f"{self.table}_quarantine",
                changes.filter(F.isnull("order_id")),
                "change_id",
            ),
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the current orders."""
        return snapshot.read(self.table)


@dataclass(frozen=True)
class InvoiceRollup:
    """Aggregated invoice groups. Processed events are kept in ``TABLE_events`` to deduplicate redeliveries."""

    table: str = "current_invoice_groups"
    snapshots = ("invoices",)
    feeds = ("invoice_additions",)

    @property
    def groups(self) -> KeyedTable:
        """The invoice groups, keyed by ``ORDER_KEY``. An order has at most one group per day and currency."""
        return KeyedTable(self.table, ORDER_KEY)

    def start(self, txn: Transaction, invoices: DataFrame) -> None:
        """Aggregate the initial invoice snapshot and store the groups."""
        self.groups.fill(txn, Layers.of(invoices=invoices).int_invoices_aggregated)

    def apply(self, txn: Transaction, additions: DataFrame) -> DataFrame:
        """Merge a batch of events into their groups and return all groups for the affected orders.

        Sums and maxima can be merged incrementally, so earlier events are not reprocessed.
        """
        new_events = append_new_rows(txn, f"{self.table}_events", additions, "event_id")
        new_groups = as_invoice_groups(Layers.of(invoices=new_events).int_invoices)
        existing_groups = self.groups.lookup(
            txn, new_groups.selectExpr(ORDER_KEY)
        ).select(*new_groups.columns)
        return self.groups.upsert(
            txn, merge_invoice_groups(existing_groups.unionByName(new_groups))
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the current invoice groups."""
        return snapshot.read(self.table)


@dataclass(frozen=True)
class StatusHistory:
    """Each consultation's status history with validity periods (SCD Type 2).

    A late-arriving change can split a period or shift adjacent ones, so all changes are kept in
    ``TABLE_changes`` and used to rebuild the history of each affected consultation.
    """

    table: str = "consultation_status_history"
    snapshots = ()
    feeds = ("consultation_changes",)

    def start(self, txn: Transaction) -> None:
        """Do nothing: the snapshot does not record when a consultation entered its status."""

    def apply(self, txn: Transaction, changes: DataFrame) -> None:
        """Merge a batch of consultation changes."""
        change_log = KeyedTable(f"{self.table}_changes", "consultation_id")
        status_changes = select_status_changes(changes)
        if txn.holds(change_log.name):
            status_changes = status_changes.unionByName(
                change_log.lookup(txn, status_changes.select("consultation_id"))
            )
        merged_changes = change_log.upsert(
            txn, status_changes.dropDuplicates(["change_id"])
        )
        KeyedTable(self.table, "consultation_id").upsert(
            txn, build_status_history(merged_changes)
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the status history."""
        return snapshot.read(self.table)


@dataclass(frozen=True)
class OrderCurrencies:
    """A narrow lookup table of each order's current and past currencies, used to validate invoices."""

    table: str = "order_currencies"
    snapshots = ("shop_orders",)
    feeds = ("order_changes",)

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(self.table, "order_id")

    def start(self, txn: Transaction, orders: DataFrame) -> None:
        """Load the currencies from the initial orders snapshot."""
        self._stored.fill(txn, _get_distinct_currencies(orders))

    def apply(self, txn: Transaction, changes: DataFrame) -> None:
        """Add the currencies from a batch of order changes, ignoring deletes."""
        batch_currencies = _get_distinct_currencies(
            changes.filter(F.col("op") != rules.DELETE)
        )
        self._stored.upsert(
            txn,
            self.rows_named_in(txn, batch_currencies)
            .union(batch_currencies)
            .distinct(),
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the distinct ``order_id`` and ``order_currency`` pairs."""
        return snapshot.read(self.table)

    def rows_named_in(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the rows for the order IDs in ``keys``."""
        return self._stored.lookup(snapshot, keys.select("order_id"))


def _get_distinct_currencies(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.isnotnull("order_id"))
        .select("order_id", "order_currency")
        .distinct()
    )
