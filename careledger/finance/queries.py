"""Entry points for the finance reports and controls, built from the raw tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger import rules
from careledger.finance import close, controls, gap, history, orphans, refunds
from careledger.models.layers import Layers


def revenue_gap_by_type(
    spark: SparkSession, data_dir: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the revenue gap per discrepancy type, largest first, optionally grouped by mart columns."""
    return gap.revenue_gap_by_type(
        Layers.read(spark, data_dir).mart_revenue_reconciliation, group_by
    )


def revenue_gap_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue gap and its share of recognised net revenue."""
    layers = Layers.read(spark, data_dir)
    return gap.revenue_gap_total(layers.mart_revenue_reconciliation, layers.int_orders)


def revenue_gap_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the revenue gap by month, country, product and discrepancy type, with subtotals at each level."""
    return gap.revenue_gap_drilldown(
        Layers.read(spark, data_dir).mart_revenue_reconciliation
    )


def daily_gap_history(
    spark: SparkSession, data_dir: str, grace_days: int = rules.INVOICE_GRACE_DAYS
) -> DataFrame:
    """Return the daily history of unreconciled orders, their revenue gap and which of them were overdue."""
    return history.daily_gap_history(
        *_load_orders_and_invoices(spark, data_dir), grace_days
    )


def order_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reconciliation result per order, across all its rows, invoice dates and currencies."""
    return gap.order_level_reconciliation(*_load_orders_and_invoices(spark, data_dir))


def discrepancy_review_sample(
    spark: SparkSession, data_dir: str, per_type: int = 50, seed: int = 2025
) -> DataFrame:
    """Return a reproducible random sample of orders for manual review, stratified by discrepancy type."""
    return gap.discrepancy_review_sample(
        Layers.read(spark, data_dir).mart_revenue_reconciliation, per_type, seed
    )


def month_end_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net EUR revenue in the order and invoicing systems, and the difference."""
    return close.month_end_revenue_comparison(
        *_load_orders_and_invoices(spark, data_dir)
    )


def month_end_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue difference into uninvoiced orders, orphan invoices, timing and mismatches."""
    return close.month_end_revenue_bridge(*_load_orders_and_invoices(spark, data_dir))


def refund_period_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly order revenue, assigning each refund to the month in which it was paid."""
    return close.refund_period_restatement(*_load_orders_and_invoices(spark, data_dir))


def revenue_at_daily_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error from using fixed instead of daily exchange rates, by revenue month and currency."""
    layers = Layers.read(spark, data_dir)
    return close.revenue_at_daily_fx(layers.int_orders, layers.raw_table("fx_rates"))


def month_end_receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of unpaid orders at each month end, by aging bucket."""
    return close.month_end_receivables_aging(Layers.read(spark, data_dir).int_orders)


def uninvoiced_paid_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 7, 1),
    grace_days: int = rules.INVOICE_GRACE_DAYS,
) -> DataFrame:
    """Return paid orders not invoiced within the grace period, flagging single purchases as priority."""
    return controls.uninvoiced_paid_orders(
        *_load_orders_and_invoices(spark, data_dir), as_of, grace_days
    )


def currency_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice events in another currency than their order, whatever the amounts."""
    layers = Layers.read(spark, data_dir)
    return controls.currency_consistency_violations(
        layers.stg_orders, layers.stg_invoices
    )


def refund_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders whose refund is missing from one system or differs between the two."""
    return controls.refund_mismatches(*_load_orders_and_invoices(spark, data_dir))


def duplicate_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders billed the same amount under multiple invoice numbers."""
    return controls.duplicate_billing_suspects(
        Layers.read(spark, data_dir).int_invoices
    )


def order_invoice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's daily invoiced balance, flagged where refunds exceed the billed amount."""
    return controls.order_invoice_ledger(Layers.read(spark, data_dir).int_invoices)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges missing from the invoice number sequence."""
    return controls.invoice_number_gaps(Layers.read(spark, data_dir).stg_invoices)


def missing_invoice_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment dates with unusually many uninvoiced orders, which suggests a failed billing run."""
    return controls.missing_invoice_outlier_days(
        *_load_orders_and_invoices(spark, data_dir)
    )


def orphan_invoice_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices and refunds without a paid order, each with its cause."""
    return orphans.orphan_invoice_causes(*_load_orders_and_invoices(spark, data_dir))


def orphan_invoice_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan invoices one-to-one with uninvoiced paid orders."""
    layers = Layers.read(spark, data_dir)
    return orphans.orphan_invoice_matching(layers.stg_orders, layers.stg_invoices)


def orphan_refund_attribution(
    spark: SparkSession, data_dir: str, per_refund: int = 3
) -> DataFrame:
    """Rank the most likely original orders for each refund without a known order."""
    layers = Layers.read(spark, data_dir)
    return refunds.attribute_refunds(
        layers.stg_orders, layers.int_invoices, layers.stg_consultations, per_refund
    )


def _load_orders_and_invoices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    layers = Layers.read(spark, data_dir)
    return layers.int_orders, layers.int_invoices
