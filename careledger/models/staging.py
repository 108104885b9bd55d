"""Staging models that standardize column names and derive UTC dates from timestamps.

No rows are filtered and no values are cleaned, so source data quality issues remain visible downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.billing import invoice_surrogate_key, invoice_type
from careledger.functions.clock import utc_date


def stg_orders(orders_df: DataFrame) -> DataFrame:
    """Stage orders, returning one row per source row."""
    return orders_df.select(
        "order_id",
        "customer_id",
        "product_name",
        *_timestamp_and_date("order_date", "order"),
        *_timestamp_and_date("order_paid_date", "order_paid"),
        "user_country",
        "order_currency",
        "order_amount",
        F.col("refund_amount").alias("order_refund_amount"),
        "order_status",
    )


def stg_invoices(invoices_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage each invoice or refund event with its type and surrogate key. Passthrough ``keep`` columns come first."""
    return invoices_df.select(
        *keep,
        invoice_surrogate_key(
            "order_id", "invoice_id", "invoice_status", "refund_amount"
        ).alias("invoice_sk"),
        "invoice_id",
        "order_id",
        "invoice_date",
        F.col("refund_date").alias("invoice_refund_date"),
        F.col("total_invoice_gross").alias("invoice_gross_amount"),
        "invoice_currency",
        F.col("refund_amount").alias("invoice_refund_amount"),
        "invoice_status",
        invoice_type("total_invoice_gross", "refund_amount").alias("invoice_type"),
    )


def stg_consultations(
    consultations_df: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Stage consultations, returning one row per source row. Passthrough ``keep`` columns come first."""
    return consultations_df.select(
        *keep,
        "consultation_id",
        "customer_id",
        "order_id",
        *_timestamp_and_date("consultation_date", "consultation"),
        *_timestamp_and_date("resolution_time", "resolution"),
        "assignee",
        "consultation_type",
        "current_status",
    )


def stg_customers(orders_df: DataFrame) -> DataFrame:
    """Return distinct (customer, country) pairs. A customer who ordered from several countries has several rows."""
    return orders_df.select("customer_id", "user_country").distinct()


def _timestamp_and_date(timestamp_col: str, prefix: str) -> list[Column]:
    return [
        F.col(timestamp_col).alias(f"{prefix}_timestamp"),
        utc_date(timestamp_col).alias(f"{prefix}_date"),
    ]
