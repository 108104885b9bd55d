"""Impact analysis and restatement of a published reconciliation for late-arriving data."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.finance.gap import reconciliation_run_diff
from careledger.incremental.changes import apply_invoice_additions, apply_change_feed
from careledger.models.layers import Layers
from careledger.operators.joins import filter_by_keys, union_tables
from careledger.runtime.scratch import materialize
from careledger.sources.warehouse import Warehouse

PUBLISHED_MART = "published_revenue_reconciliation"


class BillingSources(NamedTuple):
    """The raw order and invoice snapshots and their change feeds."""

    shop_orders: DataFrame
    invoices: DataFrame
    order_changes: DataFrame
    invoice_additions: DataFrame

    def snapshot_mart(self) -> DataFrame:
        """Build the reconciliation mart from the snapshots only."""
        return Layers.of(
            shop_orders=self.shop_orders, invoices=self.invoices
        ).mart_revenue_reconciliation

    def caught_up_mart(self) -> DataFrame:
        """Build the reconciliation mart with both feeds fully applied."""
        return Layers.of(
            shop_orders=apply_change_feed(
                self.shop_orders, self.order_changes, "order_id"
            ),
            invoices=apply_invoice_additions(self.invoices, self.invoice_additions),
        ).mart_revenue_reconciliation

    def narrowed_to(self, *dfs: DataFrame) -> BillingSources:
        """Filter the snapshots to the order IDs in ``dfs``, including null. Mart rows for those IDs are unaffected."""
        order_ids = materialize(
            union_tables(*[df.select("order_id") for df in dfs]).distinct(), "order-ids"
        )
        return self._replace(
            shop_orders=materialize(
                filter_by_keys(self.shop_orders, order_ids, ["order_id"]),
                "named-orders",
            ),
            invoices=filter_by_keys(
                self.invoices, order_ids, ["order_id"], spread_by=["invoice_date"]
            ),
        )


def compute_feed_impact(sources: BillingSources) -> DataFrame:
    """Reconcile only the orders in the feeds and return those whose discrepancy opened, cleared or changed."""
    affected_sources = sources.narrowed_to(
        sources.order_changes, sources.invoice_additions
    )
    return reconciliation_run_diff(
        affected_sources.snapshot_mart(), affected_sources.caught_up_mart()
    )


def publish_by_month(warehouse: Warehouse, mart: DataFrame) -> None:
    """Write the reconciliation mart partitioned by revenue month."""
    with warehouse.transaction() as txn:
        txn.replace(PUBLISHED_MART, mart, partition_column="revenue_month")


def restate_month(warehouse: Warehouse, sources: BillingSources, month: date) -> None:
    """Recompute one published month with the feeds applied and overwrite its partition, even if the result is empty.

    Only orders with a snapshot or feed row dated in that month are reconciled again.
    """
    if month.day != 1:
        raise ValueError(f"A revenue month is named by its first day, not by {month}")
    combined_layers = Layers.of(
        shop_orders=union_tables(sources.shop_orders, sources.order_changes),
        invoices=union_tables(sources.invoices, sources.invoice_additions),
    )
    affected_sources = sources.narrowed_to(
        combined_layers.int_orders.filter(F.col("order_revenue_month") == month),
        combined_layers.int_invoices.filter(F.col("invoice_revenue_month") == month),
    )
    with warehouse.transaction() as txn:
        txn.replace_partition(PUBLISHED_MART, affected_sources.caught_up_mart(), month)
