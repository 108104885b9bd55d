"""Narrow views for tracing a metric back to the business rule that produced it.

Each view selects the row id and one rule's input and output columns directly from the models.
Nothing is materialized, and only the required columns are scanned.
"""

from pyspark.sql import DataFrame, SparkSession

from careledger.models import operations, reconciliation
from careledger.models.intermediate import INVOICE_GROUP_KEYS
from careledger.models.layers import Layers

_NET_REVENUE_COLUMNS = ("order_net_revenue_eur", "invoice_net_revenue_eur")


def _select_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Layers.read(spark, data_dir).int_orders.select("order_id", *columns)


def _select_invoices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Layers.read(spark, data_dir).int_invoices.select(
        "invoice_id", "order_id", *columns
    )


def _select_invoice_groups(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Layers.read(spark, data_dir).int_invoices_aggregated.select(
        *INVOICE_GROUP_KEYS, *columns
    )


def _select_consultations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Layers.read(spark, data_dir).int_consultations.select(
        "consultation_id", *columns
    )


def _select_reconciliation(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Layers.read(spark, data_dir).mart_revenue_reconciliation.select(
        "order_id", "invoice_id", *columns
    )


def timestamp_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's placement and payment timestamps with their UTC dates."""
    return _select_orders(
        spark,
        data_dir,
        "order_timestamp",
        "order_date",
        "order_paid_timestamp",
        "order_paid_date",
    )


def fx_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount converted to EUR at the fixed exchange rate."""
    return _select_orders(
        spark, data_dir, "order_currency", "order_amount", "order_amount_eur"
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount net of refunds, in the order currency and in EUR."""
    amount_cols = (
        "order_amount",
        "order_refund_amount",
        "order_net_revenue",
        "order_net_revenue_eur",
    )
    return _select_orders(spark, data_dir, *amount_cols)


def order_revenue_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue date and month."""
    return _select_orders(
        spark,
        data_dir,
        "order_date",
        "order_paid_date",
        "order_revenue_date",
        "order_revenue_month",
    )


def is_recognized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue recognition flag, which depends on its payment date, not its status."""
    return _select_orders(
        spark, data_dir, "order_status", "order_paid_date", "is_recognized_revenue"
    )


def days_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days from placement to payment for each order."""
    return _select_orders(
        spark, data_dir, "order_date", "order_paid_date", "days_to_payment"
    )


def days_to_payment_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment lag bucket."""
    return _select_orders(spark, data_dir, "days_to_payment", "days_to_payment_bucket")


def recognized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in the reconciliation."""
    return reconciliation.filter_recognized_orders(
        Layers.read(spark, data_dir).int_orders
    )


def invoice_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice event's classification as a charge, a refund or neither."""
    return _select_invoices(
        spark, data_dir, "invoice_gross_amount", "invoice_refund_amount", "invoice_type"
    )


def invoice_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice event's surrogate key and its source columns."""
    return _select_invoices(
        spark, data_dir, "invoice_status", "invoice_refund_amount", "invoice_sk"
    )


def invoice_revenue_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice event's revenue date and month."""
    date_cols = (
        "invoice_date",
        "invoice_refund_date",
        "invoice_revenue_date",
        "invoice_revenue_month",
    )
    return _select_invoices(spark, data_dir, *date_cols)


def invoice_group_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative invoice id and dates for each invoice group."""
    attribute_cols = (
        "invoice_id",
        "invoice_refund_date",
        "invoice_revenue_date",
        "invoice_revenue_month",
    )
    return _select_invoice_groups(spark, data_dir, *attribute_cols)


def invoice_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amounts and event count for each invoice group."""
    amount_cols = (
        "invoice_gross_amount",
        "invoice_refund_amount",
        "invoice_net_revenue",
    )
    return _select_invoice_groups(
        spark,
        data_dir,
        *amount_cols,
        *[f"{name}_eur" for name in amount_cols],
        "total_invoice_events",
    )


def join_orders_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders joined to their invoice groups, before differences are computed."""
    layers = Layers.read(spark, data_dir)
    paid_orders = reconciliation.filter_recognized_orders(layers.int_orders)
    return reconciliation.join_orders_invoices(
        paid_orders, layers.int_invoices_aggregated
    )


def revenue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed and absolute revenue difference for each reconciliation row."""
    return _select_reconciliation(
        spark,
        data_dir,
        *_NET_REVENUE_COLUMNS,
        "revenue_diff_eur",
        "absolute_revenue_diff_eur",
    )


def discrepancy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciliation row's discrepancy type and the amounts and currencies that determine it."""
    input_cols = (
        "order_refund_amount_eur",
        "invoice_refund_amount_eur",
        "order_currency",
        "invoice_currency",
    )
    return _select_reconciliation(
        spark, data_dir, *_NET_REVENUE_COLUMNS, *input_cols, "discrepancy_type"
    )


def is_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled flag for each reconciliation row."""
    return _select_reconciliation(
        spark, data_dir, *_NET_REVENUE_COLUMNS, "is_reconciled"
    )


def has_multiple_invoice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each reconciliation row aggregates more than one invoice event."""
    return _select_reconciliation(
        spark, data_dir, "total_invoice_events", "has_multiple_invoice_events"
    )


def invoice_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days from order to invoice for each reconciliation row."""
    return _select_reconciliation(
        spark, data_dir, "order_date", "invoice_date", "invoice_lag_days"
    )


def invoice_lag_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lag bucket for each reconciliation row."""
    return _select_reconciliation(
        spark, data_dir, "invoice_lag_days", "invoice_lag_bucket"
    )


def consultation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation's reporting month."""
    return _select_consultations(
        spark, data_dir, "consultation_date", "consultation_month"
    )


def has_linked_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each consultation references an order."""
    return _select_consultations(spark, data_dir, "order_id", "has_linked_order")


def status_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation's status category."""
    return _select_consultations(spark, data_dir, "current_status", "status_category")


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation's resolved, closed-unresolved and stuck flags."""
    return _select_consultations(
        spark,
        data_dir,
        "current_status",
        "is_resolved",
        "is_closed_unresolved",
        "is_stuck",
    )


def lifecycle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation's treatment lifecycle stage."""
    return _select_consultations(
        spark, data_dir, "consultation_type", "lifecycle_stage"
    )


def calendar_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar hours from opening to resolution for each consultation."""
    timestamp_cols = ("consultation_timestamp", "resolution_timestamp")
    return _select_consultations(
        spark, data_dir, *timestamp_cols, "calendar_resolution_hours"
    )


def sla_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation's resolution time bucket."""
    return _select_consultations(
        spark, data_dir, "is_resolved", "calendar_resolution_hours", "sla_bucket"
    )


def is_sla_breached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each consultation was resolved later than the SLA target."""
    return _select_consultations(
        spark, data_dir, "is_resolved", "calendar_resolution_hours", "is_sla_breached"
    )


def linked_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consultations included in the repeat contact metric."""
    return operations.linked_consultations(
        Layers.read(spark, data_dir).int_consultations
    )


def consultations_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consultation count for each order with at least one consultation."""
    return operations.consultations_per_order(
        Layers.read(spark, data_dir).stg_consultations
    )


def join_consultation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation with its order's consultation count."""
    return operations.join_order_details(
        _select_consultations(spark, data_dir, "order_id")
    )


def join_consultations_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultation with the order id it references and the matching order."""
    orders = _select_orders(spark, data_dir, *operations.ORDER_COLUMNS)
    joined = operations.join_order_details(
        _select_consultations(spark, data_dir, "order_id"), orders
    )
    return joined.drop("order_consultation_count")


def is_repeat_contact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each row of the operations mart belongs to a repeat contact order."""
    mart = Layers.read(spark, data_dir).mart_ops_kpis
    return mart.select(
        "consultation_id",
        "order_id",
        "order_consultation_count",
        "is_repeat_contact_order",
    )
