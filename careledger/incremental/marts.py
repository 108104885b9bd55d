"""Incremental marts that recompute only the orders and consultations affected by each batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.incremental.changes import CdcReplica, get_active_rows
from careledger.incremental.keyed import KeyedTable
from careledger.incremental.tables import ORDER_KEY, InvoiceRollup
from careledger.models.layers import Layers
from careledger.models.operations import mart_ops_kpis
from careledger.models.reconciliation import mart_revenue_reconciliation
from careledger.operators.joins import lookup_join, union_tables
from careledger.operators.sieve import split_by_bloom_filter
from careledger.runtime.threads import run_concurrently
from careledger.sources.warehouse import Snapshot, Transaction

# Feeds cannot update an order with a null ID, or a consultation with neither an ID nor a linked order.
_RECONCILIATION_KEY = (
    f"IF(order_id IS NULL AND total_invoice_events IS NULL, NULL, {ORDER_KEY})"
)
# Salt each order's consultations into up to 1024 keys: few enough to list cheaply, enough to spread a skewed catch-all order.
_CONTACT_KEY = "coalesce(string(pmod(hash(consultation_id), 1024)) || ':' || linked_order_id, ':' || consultation_id)"


@dataclass(frozen=True)
class CurrentReconciliation:
    """The incrementally maintained reconciliation mart and its upstream orders and invoice groups.

    Rows are replaced by order ID. Invoice groups with a null order ID are replaced together under one key.
    """

    table: str = "current_revenue_reconciliation"
    snapshots = ("shop_orders", "invoices")
    feeds = ("order_changes", "invoice_additions")

    @property
    def _orders(self) -> CdcReplica:
        return CdcReplica(f"{self.table}_orders", "order_id")

    @property
    def _rollup(self) -> InvoiceRollup:
        return InvoiceRollup(f"{self.table}_invoice_groups")

    @property
    def _mart(self) -> KeyedTable:
        return KeyedTable(self.table, _RECONCILIATION_KEY)

    def start(self, txn: Transaction, orders: DataFrame, invoices: DataFrame) -> None:
        """Load the initial snapshots and build the mart."""
        run_concurrently(
            txn.spark,
            lambda: self._orders.seed(txn, orders),
            lambda: self._rollup.start(txn, invoices),
        )
        self._mart.fill(txn, _build_reconciliation_mart(orders, self._rollup.rows(txn)))

    def apply(
        self, txn: Transaction, order_changes: DataFrame, invoice_additions: DataFrame
    ) -> None:
        """Apply one batch from each feed and recompute the affected mart rows."""
        changed_orders, changed_groups = run_concurrently(
            txn.spark,
            lambda: self._orders.merge(txn, order_changes),
            lambda: self._rollup.apply(txn, invoice_additions),
        )
        affected_order_ids = (
            changed_orders.select("order_id")
            .union(changed_groups.select("order_id"))
            .distinct()
        )
        invoice_groups = self._rollup.groups.lookup(
            txn, affected_order_ids.selectExpr(ORDER_KEY)
        )
        orders = txn.keep(self._orders.rows_named_in(txn, affected_order_ids))
        self._mart.upsert(
            txn,
            _build_reconciliation_mart(orders, invoice_groups),
            clear=affected_order_ids.selectExpr(ORDER_KEY),
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the current mart."""
        return snapshot.read(self.table)


@dataclass(frozen=True)
class CurrentOpsMart:
    """The incrementally maintained operations mart and its upstream consultations and orders.

    An order's consultations share its contact count, so they are recomputed together. Relinking a consultation
    affects both its old and new order. Unlinked consultations are replaced individually.
    These are the largest tables, so they are written unbucketed to avoid a shuffle.
    """

    table: str = "current_ops_kpis"
    snapshots = ("consultations", "shop_orders")
    feeds = ("consultation_changes", "order_changes")

    @property
    def _consultations(self) -> CdcReplica:
        return CdcReplica(
            f"{self.table}_consultations", "consultation_id", bucketed=False
        )

    @property
    def _orders(self) -> CdcReplica:
        return CdcReplica(f"{self.table}_orders", "order_id", bucketed=False)

    @property
    def _mart(self) -> KeyedTable:
        return KeyedTable(
            self.table,
            _CONTACT_KEY,
            key_only_columns=("linked_order_id",),
            bucketed=False,
        )

    def start(
        self, txn: Transaction, consultations: DataFrame, orders: DataFrame
    ) -> None:
        """Load the initial snapshots and build the mart."""
        run_concurrently(
            txn.spark,
            lambda: self._consultations.seed(txn, consultations),
            lambda: self._orders.seed(txn, orders),
            lambda: self._mart.fill(txn, _build_ops_mart(consultations, orders)),
        )

    def apply(
        self,
        txn: Transaction,
        consultation_changes: DataFrame,
        order_changes: DataFrame,
    ) -> None:
        """Apply one batch from each feed and recompute the affected mart rows."""
        if self._mart.has_buckets(txn):
            # Rebuild a bucketed mart: it uses different row keys, which upserts would never match.
            replica_dfs = [
                txn.read(replica.table)
                for replica in (self._consultations, self._orders)
            ]
            self._mart.fill(txn, _build_ops_mart(*replica_dfs))
        changed_consultations, changed_orders = run_concurrently(
            txn.spark,
            lambda: self._consultations.merge(txn, consultation_changes),
            lambda: self._orders.merge(txn, order_changes),
        )
        old_rows = self._consultations.rows_named_in(txn.before, changed_consultations)
        old_links = txn.keep(old_rows.select("consultation_id", "order_id"))
        new_rows = get_active_rows(changed_consultations)
        affected_order_ids = txn.keep(
            union_tables(old_links, new_rows, changed_orders)
            .select("order_id")
            .dropna()
            .distinct()
        )
        consultations, orders = run_concurrently(
            txn.spark,
            lambda: txn.keep(
                self._linked_to(txn, affected_order_ids).unionByName(
                    new_rows.filter(F.isnull("order_id"))
                )
            ),
            lambda: txn.keep(self._orders.rows_named_in(txn, affected_order_ids)),
        )
        stale_keys = old_links.withColumnRenamed(
            "order_id", "linked_order_id"
        ).selectExpr(_CONTACT_KEY)
        self._mart.upsert(txn, _build_ops_mart(consultations, orders), clear=stale_keys)

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the current mart."""
        return snapshot.read(self.table)

    def _linked_to(self, txn: Transaction, orders: DataFrame) -> DataFrame:
        """Return the consultations linked to ``orders``, using a Bloom filter and removing its false positives."""
        linked = txn.read(self._consultations.table).dropna(subset="order_id")
        candidates = txn.keep(split_by_bloom_filter(linked, orders, "order_id")[0])
        false_positives = txn.keep(
            candidates.select("order_id")
            .distinct()
            .join(orders, "order_id", "left_anti")
        )
        return lookup_join(
            candidates,
            false_positives,
            ["order_id"],
            "left_anti",
            spread_by=["consultation_id"],
        )


def _build_reconciliation_mart(
    orders: DataFrame, invoice_groups: DataFrame
) -> DataFrame:
    return mart_revenue_reconciliation(
        Layers.of(shop_orders=orders).int_orders, invoice_groups
    )


def _build_ops_mart(consultations: DataFrame, orders: DataFrame) -> DataFrame:
    layers = Layers.of(consultations=consultations, shop_orders=orders)
    return mart_ops_kpis(
        layers.stg_consultations, layers.int_orders, show_link=True, staged=True
    )
