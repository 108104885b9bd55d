"""Run a streaming job over all available data in ``data_dir`` and return its output table.

Tables and checkpoints are stored in the warehouse at ``target``, so the next run reads only new files.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careledger import rules
from careledger.incremental.batches import catch_up
from careledger.incremental.marts import CurrentReconciliation
from careledger.incremental.tables import OrderCurrencies
from careledger.sources.exports import resolve_export_folder, stream_lines
from careledger.sources.raw import read_table, stream_table
from careledger.sources.warehouse import Warehouse
from careledger.streaming import desk, ingest, marts, revenue

_CLOSING_DATE = date(2025, 8, 1)


def stream_csv_folder_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage and append the valid rows of each new consultation export exactly once."""
    warehouse = Warehouse(spark, target)
    folder = resolve_export_folder(
        spark, data_dir, "consultations", landing=warehouse.root / "_landed"
    )
    return ingest.ingest_consultation_exports(stream_lines(spark, folder)).catch_up(
        warehouse
    )


def stream_invoice_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append deduplicated events from the invoice feed, with the invoice rules applied."""
    return ingest.invoice_events(
        stream_table(spark, data_dir, "invoice_additions")
    ).catch_up(Warehouse(spark, target))


def stream_currency_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate invoice events against their order's currencies, quarantine failures, and return each event's status."""
    warehouse = Warehouse(spark, target)
    currencies = OrderCurrencies()
    catch_up(currencies, data_dir, warehouse, batches=1)
    job = ingest.validate_invoice_currencies(
        stream_table(spark, data_dir, "invoice_additions"), currencies
    )
    events = job.catch_up(warehouse).unionByName(
        warehouse.read(f"{job.table}_quarantine")
    )
    return events.select(
        "event_id", "order_id", "invoice_id", "invoice_currency", "verdict"
    )


def stream_daily_invoice_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain invoiced revenue per day and currency, including backdated events."""
    return revenue.daily_invoice_revenue(
        stream_table(spark, data_dir, "invoices")
    ).catch_up(Warehouse(spark, target))


def stream_order_balance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the net revenue and net invoiced amount of each changed order."""
    job = revenue.order_balances(
        stream_table(spark, data_dir, "order_changes"),
        stream_table(spark, data_dir, "invoice_additions"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "invoices"),
    )
    return revenue.get_changed_balances(job.catch_up(Warehouse(spark, target)))


def stream_reconciliation_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the full reconciliation mart as new files arrive in the order and invoice feeds."""
    mart = CurrentReconciliation()
    warehouse = Warehouse(spark, target)
    job = marts.to_stream_job(
        mart,
        partial(read_table, spark, data_dir),
        partial(stream_table, spark, data_dir),
    )
    job.catch_up(warehouse)
    return mart.rows(warehouse.snapshot())


def stream_uninvoiced_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    closing_date: date = _CLOSING_DATE,
    grace_days: int = rules.INVOICE_GRACE_DAYS,
) -> DataFrame:
    """Flag payments for which no invoice had been received by the deadline."""
    job = revenue.uninvoiced_payments(
        stream_table(spark, data_dir, "order_changes"),
        stream_table(spark, data_dir, "invoice_additions"),
        read_table(spark, data_dir, "invoices"),
        grace_days,
    )
    return revenue.due_before(job.catch_up(Warehouse(spark, target)), closing_date)


def stream_stuck_queue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a live count of each assignee's open consultations."""
    changes = stream_table(spark, data_dir, "consultation_changes")
    return desk.stuck_queues(
        changes, read_table(spark, data_dir, "consultations")
    ).catch_up(Warehouse(spark, target))


def stream_repeat_contact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flag orders as they reach three consultations, and keep their counts up to date."""
    return desk.repeat_contact_orders(
        stream_table(spark, data_dir, "consultations")
    ).catch_up(Warehouse(spark, target))


def stream_sla_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    closing_date: date = _CLOSING_DATE,
    hours: int = rules.SLA_HOURS,
) -> DataFrame:
    """Alert on consultations that are not closed within the SLA (72 hours by default)."""
    job = desk.overdue_consultations(
        stream_table(spark, data_dir, "consultation_changes"), hours
    )
    return desk.get_alerts_due_before(
        job.catch_up(Warehouse(spark, target)), closing_date
    )
