"""Incrementally update the warehouse tables at ``target`` from the feeds in ``data_dir``.

The first run loads the snapshots. Later runs resume an interrupted run or process new feed files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.finance.gap import gap_summary
from careledger.incremental import restatement
from careledger.incremental.batches import DEFAULT_BATCHES, catch_up
from careledger.incremental.marts import CurrentOpsMart, CurrentReconciliation
from careledger.incremental.tables import CurrentOrders, InvoiceRollup, StatusHistory
from careledger.sources.raw import read_table
from careledger.sources.warehouse import Warehouse


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge new orders, payments, refunds and deletions into the orders table."""
    return catch_up(CurrentOrders(), data_dir, Warehouse(spark, target), batches)


def consultation_status_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each consultation's status history with validity periods (SCD Type 2)."""
    return catch_up(StatusHistory(), data_dir, Warehouse(spark, target), batches)


def incremental_invoice_rollup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge new and backdated invoice events into the stored invoice groups."""
    return catch_up(InvoiceRollup(), data_dir, Warehouse(spark, target), batches)


def incremental_reconciliation_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the reconciliation mart from the order and invoice feeds."""
    return catch_up(
        CurrentReconciliation(), data_dir, Warehouse(spark, target), batches
    )


def incremental_ops_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the operations mart from the consultation and order feeds."""
    return catch_up(CurrentOpsMart(), data_dir, Warehouse(spark, target), batches)


def reconciliation_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose discrepancy opened, cleared or changed after applying the feeds to the snapshots."""
    return restatement.compute_feed_impact(_read_billing_sources(spark, data_dir))


def backfill_revenue_month(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: date = date(2025, 6, 1),
) -> DataFrame:
    """Restate one published month with late-arriving feed data and return the gap summary for all months."""
    warehouse = Warehouse(spark, target)
    sources = _read_billing_sources(spark, data_dir)
    if not warehouse.holds(restatement.PUBLISHED_MART):
        restatement.publish_by_month(warehouse, sources.snapshot_mart())
    restatement.restate_month(warehouse, sources, month)
    published_mart = warehouse.read(restatement.PUBLISHED_MART)
    return gap_summary(published_mart, ["revenue_month", "discrepancy_type"]).drop(
        "reconciled_count"
    )


def _read_billing_sources(
    spark: SparkSession, data_dir: str
) -> restatement.BillingSources:
    return restatement.BillingSources(
        *[
            read_table(spark, data_dir, name)
            for name in restatement.BillingSources._fields
        ]
    )
