"""Intermediate models that apply business rules to the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions import desk
from careledger.functions.basics import band_label
from careledger.functions.clock import calendar_hours, days_between, month_start
from careledger.functions.money import (
    EUR_TOTAL_TYPE,
    SOURCE_TOTAL_TYPE,
    Rates,
    fixed_eur_rate,
    net_revenue,
)

INVOICE_GROUP_KEYS = ("order_id", "invoice_date", "invoice_currency")
_INVOICE_ATTRIBUTES = ("invoice_id", "invoice_refund_date", "invoice_revenue_date")
_INVOICE_AMOUNTS = (
    "invoice_gross_amount",
    "invoice_refund_amount",
    "invoice_net_revenue",
)


def int_orders(staged_df: DataFrame, rates: Rates = rules.EUR_RATES) -> DataFrame:
    """Add EUR amounts, net revenue, revenue period and payment lag to orders.

    An order with a payment date is recognized as revenue in full, even if it is only partially paid.
    """
    eur_rate = fixed_eur_rate("order_currency", rates)
    net_amount = net_revenue("order_amount", "order_refund_amount")
    revenue_date = F.coalesce("order_paid_date", "order_date")
    payment_lag = days_between("order_date", "order_paid_date")
    return staged_df.select(
        *_columns_through(staged_df, "order_amount"),
        (F.col("order_amount") * eur_rate).alias("order_amount_eur"),
        "order_refund_amount",
        (F.col("order_refund_amount") * eur_rate).alias("order_refund_amount_eur"),
        "order_status",
        revenue_date.alias("order_revenue_date"),
        month_start(revenue_date).alias("order_revenue_month"),
        F.col("order_paid_date").isNotNull().alias("is_recognized_revenue"),
        payment_lag.alias("days_to_payment"),
        net_amount.alias("order_net_revenue"),
        (net_amount * eur_rate).alias("order_net_revenue_eur"),
        band_label(payment_lag, rules.PAYMENT_LAG_BANDS).alias(
            "days_to_payment_bucket"
        ),
    )


def int_invoices(staged_df: DataFrame, rates: Rates = rules.EUR_RATES) -> DataFrame:
    """Add EUR amounts and net revenue to invoice events. Refunds are recognized on the refund date."""
    eur_rate = fixed_eur_rate("invoice_currency", rates)
    net_amount = net_revenue("invoice_gross_amount", "invoice_refund_amount")
    revenue_date = F.coalesce("invoice_refund_date", "invoice_date")
    return staged_df.select(
        *_columns_through(staged_df, "invoice_gross_amount"),
        (F.col("invoice_gross_amount") * eur_rate).alias("invoice_gross_amount_eur"),
        "invoice_currency",
        "invoice_refund_amount",
        (F.col("invoice_refund_amount") * eur_rate).alias("invoice_refund_amount_eur"),
        "invoice_status",
        "invoice_type",
        revenue_date.alias("invoice_revenue_date"),
        month_start(revenue_date).alias("invoice_revenue_month"),
        net_amount.alias("invoice_net_revenue"),
        (net_amount * eur_rate).alias("invoice_net_revenue_eur"),
    )


def int_invoices_aggregated(
    events_df: DataFrame, rates: Rates = rules.EUR_RATES
) -> DataFrame:
    """Aggregate invoice events by order, invoice date and currency, grouping each refund with its invoice.

    The ID and dates each take their maximum independently. Net revenue sums only events where both amounts
    are non-null, so it may differ from total gross minus total refunds.
    """
    return merge_invoice_groups(as_invoice_groups(events_df), rates)


def as_invoice_groups(events_df: DataFrame) -> DataFrame:
    """Convert each ``int_invoices`` row to a single-event group for ``merge_invoice_groups``."""
    event_count = F.lit(1).cast("long").alias("total_invoice_events")
    return events_df.select(
        *INVOICE_GROUP_KEYS, *_INVOICE_ATTRIBUTES, *_INVOICE_AMOUNTS, event_count
    )


def merge_invoice_groups(
    groups_df: DataFrame, rates: Rates = rules.EUR_RATES
) -> DataFrame:
    """Merge invoice groups by key. Each group has a single currency, so EUR conversion runs after aggregation."""
    merged_df = groups_df.groupBy(*INVOICE_GROUP_KEYS).agg(
        *[F.max(name).alias(name) for name in _INVOICE_ATTRIBUTES],
        *[
            F.sum(name).alias(name)
            for name in (*_INVOICE_AMOUNTS, "total_invoice_events")
        ],
    )
    eur_rate = fixed_eur_rate("invoice_currency", rates)
    return merged_df.select(
        *INVOICE_GROUP_KEYS,
        *_INVOICE_ATTRIBUTES,
        month_start("invoice_revenue_date").alias("invoice_revenue_month"),
        *[F.col(name).cast(SOURCE_TOTAL_TYPE) for name in _INVOICE_AMOUNTS],
        *[
            (F.col(name) * eur_rate).cast(EUR_TOTAL_TYPE).alias(f"{name}_eur")
            for name in _INVOICE_AMOUNTS
        ],
        "total_invoice_events",
    )


def int_consultations(staged_df: DataFrame, link: str = "order_id") -> DataFrame:
    """Add status category and flags, lifecycle stage, resolution hours and SLA outcome to consultations.

    Resolution hours are computed whenever both timestamps are non-null, regardless of status, and may be negative.
    ``link`` is the name of the foreign key column that references the order.
    """
    classified_df = staged_df.select(
        *_columns_through(staged_df, "consultation_date"),
        month_start("consultation_date").alias("consultation_month"),
        "resolution_timestamp",
        "resolution_date",
        "assignee",
        "consultation_type",
        "current_status",
        F.col(link).isNotNull().alias("has_linked_order"),
        desk.status_category("current_status").alias("status_category"),
        *[
            flag.alias(name)
            for name, flag in desk.status_flags("current_status").items()
        ],
        desk.lifecycle_stage("consultation_type").alias("lifecycle_stage"),
        calendar_hours("consultation_timestamp", "resolution_timestamp").alias(
            "calendar_resolution_hours"
        ),
    )
    return classified_df.withColumns(
        {
            "sla_bucket": desk.sla_bucket("calendar_resolution_hours", "is_resolved"),
            "is_sla_breached": desk.is_sla_breached(
                "calendar_resolution_hours", "is_resolved"
            ),
        }
    )


def _columns_through(df: DataFrame, last_col: str) -> list[str]:
    return df.columns[: df.columns.index(last_col) + 1]
