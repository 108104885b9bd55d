"""Reconciliation mart comparing order revenue with invoiced revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import band_label
from careledger.functions.billing import (
    Booking,
    discrepancy_type,
    is_reconciled,
    revenue_diff,
)
from careledger.functions.clock import days_between
from careledger.operators.joins import lookup_join

# Columns the mart selects from each side of the join.
ORDER_COLUMNS = (
    "customer_id",
    "product_name",
    "order_date",
    "order_paid_date",
    "user_country",
    "order_currency",
    "order_amount_eur",
    "order_refund_amount_eur",
    "order_net_revenue_eur",
    "order_status",
)
INVOICE_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "invoice_currency",
    "invoice_gross_amount_eur",
    "invoice_refund_amount_eur",
    "invoice_net_revenue_eur",
    "total_invoice_events",
)


def filter_recognized_orders(orders_df: DataFrame) -> DataFrame:
    """Return ``int_orders`` rows recognized as revenue. Filtering on the raw timestamp allows predicate pushdown."""
    return orders_df.filter(F.col("order_paid_timestamp").isNotNull())


def join_orders_invoices(
    paid_orders_df: DataFrame, invoice_groups_df: DataFrame
) -> DataFrame:
    """Full outer join orders and invoice groups on ``order_id``.

    The revenue month comes from the order, falling back to the invoice. An order has at most one invoice
    group per date and currency, so only the order side can have hot keys.
    """
    joined_df = lookup_join(
        paid_orders_df.select("order_id", "order_revenue_month", *ORDER_COLUMNS),
        invoice_groups_df.select("order_id", "invoice_revenue_month", *INVOICE_COLUMNS),
        ["order_id"],
        "full",
        spread_by=["order_paid_date"],
    )
    revenue_month = F.coalesce("order_revenue_month", "invoice_revenue_month").alias(
        "revenue_month"
    )
    return joined_df.select("order_id", revenue_month, *ORDER_COLUMNS, *INVOICE_COLUMNS)


def mart_revenue_reconciliation(
    orders_df: DataFrame, invoice_groups_df: DataFrame
) -> DataFrame:
    """Compute and classify the revenue discrepancy for every paid order and invoice group.

    Unpaid orders are filtered out before the join, so their invoices appear as unmatched. An order invoiced
    on several dates appears once per date with its full amount, so never sum order revenue from this mart.
    """
    order = _get_booking_columns("order")
    invoice = _get_booking_columns("invoice")
    diff_eur = revenue_diff(order.net_eur, invoice.net_eur)
    invoice_lag = days_between("order_date", "invoice_date")
    return join_orders_invoices(
        filter_recognized_orders(orders_df), invoice_groups_df
    ).withColumns(
        {
            "revenue_diff_eur": diff_eur,
            "invoice_lag_days": invoice_lag,
            "discrepancy_type": discrepancy_type(order, invoice),
            "is_reconciled": is_reconciled(order.net_eur, invoice.net_eur),
            "has_multiple_invoice_events": F.col("total_invoice_events") > 1,
            "invoice_lag_bucket": band_label(invoice_lag, rules.INVOICE_LAG_BANDS),
            "absolute_revenue_diff_eur": F.abs(diff_eur),
        }
    )


def _get_booking_columns(prefix: str) -> Booking:
    return Booking(
        F.col(f"{prefix}_net_revenue_eur"),
        F.col(f"{prefix}_refund_amount_eur"),
        F.col(f"{prefix}_currency"),
    )
