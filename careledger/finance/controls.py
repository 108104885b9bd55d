"""Billing controls: exception reports for the finance team, built from modelled orders and invoice events."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import (
    case_when,
    coalesce_false,
    coalesce_zero,
    integer_divide,
    safe_divide,
)
from careledger.functions.billing import is_single_purchase
from careledger.functions.money import EUR_TOTAL_TYPE, sum_eur
from careledger.models.reconciliation import filter_recognized_orders
from careledger.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    union_tables,
)
from careledger.operators.ordered import previous_non_null, with_running_in_ranges
from careledger.operators.totals import aggregate_window

# Matches sequential invoice ids; the capture group is the invoice number.
INVOICE_NUMBER_PATTERN = r"\AINV-([0-9]{1,18})\z"

# Block size for partitioning invoice numbers during gap detection.
NUMBERS_PER_BLOCK = 4096


def filter_revenue_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoice events with a positive gross amount and a non-null order id."""
    return invoices.filter(
        (F.col("invoice_gross_amount") > 0) & F.isnotnull("order_id")
    )


def uninvoiced_paid_orders(
    orders: DataFrame,
    invoices: DataFrame,
    as_of: date,
    grace_days: int = rules.INVOICE_GRACE_DAYS,
) -> DataFrame:
    """Return paid orders that missed an invoicing deadline earlier than ``as_of``.

    ``first_invoice_date`` distinguishes orders invoiced late from those never invoiced.
    """
    first_date = F.min("invoice_date").alias("first_invoice_date")
    first_invoices = (
        filter_revenue_invoices(invoices).groupBy("order_id").agg(first_date)
    )
    deadline = F.date_add("order_paid_date", grace_days)
    return (
        lookup_join(
            filter_recognized_orders(orders).filter(deadline < as_of),
            first_invoices,
            ["order_id"],
        )
        .filter(
            F.isnull("first_invoice_date") | (F.col("first_invoice_date") > deadline)
        )
        .select(
            "order_id",
            "customer_id",
            "product_name",
            F.col("order_paid_date").alias("paid_date"),
            deadline.alias("deadline_date"),
            "first_invoice_date",
            "order_amount_eur",
            is_single_purchase("product_name").alias("is_priority"),
        )
    )


def currency_consistency_violations(
    orders: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Every invoice event beside every row of its order that has another currency; null is a currency.

    Events first meet their order's distinct currencies, and only those that clash go on to fetch the
    order rows. So no pair is formed that is not in the result, however often an order repeats.
    """
    # Wrap the currency in a struct to make it a null-safe join key.
    order_rows = orders.select(
        "order_id", F.struct("order_currency").alias("priced_in"), "order_amount"
    )
    currencies = order_rows.select("order_id", "priced_in").distinct()
    invoice_hot_keys = find_hot_keys(invoices, ["order_id"])
    order_hot_keys = find_hot_keys(orders, ["order_id"])
    mismatches = salted_join(
        invoices,
        currencies,
        ["order_id"],
        "inner",
        invoice_hot_keys,
        spread_by=["invoice_id"],
    ).filter(~F.col("invoice_currency").eqNullSafe(F.col("priced_in.order_currency")))
    return salted_join(
        mismatches,
        order_rows,
        ["order_id", "priced_in"],
        "inner",
        invoice_hot_keys,
        order_hot_keys,
        ["invoice_id"],
    ).select(
        "order_id",
        "invoice_id",
        "invoice_date",
        "priced_in.order_currency",
        "invoice_currency",
        "order_amount",
        F.col("invoice_gross_amount").alias("total_invoice_gross"),
        "invoice_refund_amount",
    )


def refund_mismatches(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return paid orders whose refund differs between the two systems, with the cause of the mismatch.

    For duplicate order rows, the maximum refund is treated as the latest state. Refund events are summed per order.
    """
    refund_events = invoices.filter(F.col("invoice_refund_amount") != 0)
    entries = union_tables(
        filter_recognized_orders(orders).select(
            "order_id", "is_recognized_revenue", "order_refund_amount_eur"
        ),
        refund_events.select(
            "order_id", "invoice_refund_amount_eur", "invoice_refund_date"
        ),
    )
    order_refund = F.col("order_refund_eur")
    invoice_refund = F.col("invoice_refund_eur")
    cause = case_when(
        [(invoice_refund == 0, "not_invoiced"), (order_refund == 0, "not_on_order")],
        "amounts_differ",
    )
    return (
        entries.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.bool_or("is_recognized_revenue").alias("is_paid"),
            coalesce_zero(F.max("order_refund_amount_eur"))
            .cast(EUR_TOTAL_TYPE)
            .alias("order_refund_eur"),
            sum_eur("invoice_refund_amount_eur").alias("invoice_refund_eur"),
            F.max("invoice_refund_date").alias("last_refund_date"),
        )
        .filter(F.col("is_paid") & (order_refund != invoice_refund))
        .withColumns({"difference_eur": order_refund - invoice_refund, "cause": cause})
        .drop("is_paid")
    )


def duplicate_billing_suspects(invoices: DataFrame) -> DataFrame:
    """Return orders billed the same amount under multiple invoice ids, with the potential overcharge."""
    charge_keys = [
        "order_id",
        "invoice_currency",
        "invoice_gross_amount",
        "invoice_gross_amount_eur",
    ]
    distinct_invoices = (
        filter_revenue_invoices(invoices)
        .filter(F.isnotnull("invoice_id"))
        .groupBy(*charge_keys, "invoice_id")
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
    )
    overcharge = F.col("invoice_gross_amount_eur") * (F.col("invoice_count") - 1)
    return (
        distinct_invoices.groupBy(*charge_keys)
        .agg(
            F.count("*").alias("invoice_count"),
            F.min("invoice_id").alias("first_invoice_id"),
            F.max("invoice_id").alias("last_invoice_id"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(F.col("invoice_count") > 1)
        .withColumn("excess_eur", overcharge.cast(EUR_TOTAL_TYPE))
        .withColumnRenamed("invoice_gross_amount", "total_invoice_gross")
        .drop("invoice_gross_amount_eur")
    )


def order_invoice_ledger(invoices: DataFrame) -> DataFrame:
    """Compute each order's running invoiced balance per event date, flagging negative balances as over-refunded.

    Events are pre-aggregated by day, so each window partition has at most one row per date.
    """
    order_window = Window.partitionBy("order_id").orderBy("revenue_date")
    return (
        invoices.dropna(subset=["order_id", "invoice_revenue_date"])
        .groupBy("order_id", F.col("invoice_revenue_date").alias("revenue_date"))
        .agg(
            F.count("*").alias("event_count"),
            sum_eur("invoice_gross_amount_eur").alias("billed_eur"),
            sum_eur("invoice_refund_amount_eur").alias("refunded_eur"),
        )
        .withColumn(
            "balance_eur",
            F.sum(F.col("billed_eur") - F.col("refunded_eur")).over(order_window),
        )
        .withColumn("is_over_refunded", F.col("balance_eur") < 0)
    )


def invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Find missing ranges in the invoice number sequence, which tax law requires to be gapless.

    A number whose predecessor and successor are both in its block cannot border a gap. Filtering these
    out removes nearly all rows before the global sort.
    """
    invoice_number = F.nullif(
        F.regexp_extract("invoice_id", INVOICE_NUMBER_PATTERN, 1), F.lit("")
    ).cast("long")
    issued_numbers = (
        invoices.groupBy(invoice_number.alias("number"))
        .agg(F.min("invoice_date").alias("issued_on"))
        .filter(F.isnotnull("number"))
    )
    block_window = Window.partitionBy(
        integer_divide(F.col("number"), NUMBERS_PER_BLOCK)
    ).orderBy("number")
    boundaries = issued_numbers.withColumns(
        {
            "follows": coalesce_false(
                F.lag("number").over(block_window) == F.col("number") - 1
            ),
            "is_followed": coalesce_false(
                F.lead("number").over(block_window) == F.col("number") + 1
            ),
        }
    ).filter(~(F.col("follows") & F.col("is_followed")))
    with_previous = with_running_in_ranges(
        boundaries,
        [],
        ["number"],
        before=previous_non_null(F.struct("number", "issued_on")),
    )
    missing_count = F.col("number") - F.col("before.number") - 1
    return with_previous.filter(~F.col("follows") & (missing_count > 0)).select(
        (F.col("before.number") + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        F.col("before.issued_on").alias("date_before"),
        F.col("issued_on").alias("date_after"),
    )


def missing_invoice_outlier_days(
    orders: DataFrame, invoices: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Build a control chart (p-chart) of the share of uninvoiced orders per payment date.

    A day is an outlier when its share is more than ``sigmas`` standard errors above the overall share.
    """
    billed_orders = (
        filter_revenue_invoices(invoices)
        .select("order_id")
        .distinct()
        .withColumn("is_billed", F.lit(True))
    )
    daily_counts = (
        lookup_join(
            filter_recognized_orders(orders).filter(F.isnotnull("order_id")),
            billed_orders,
            ["order_id"],
        )
        .groupBy(F.col("order_paid_date").alias("paid_date"))
        .agg(
            F.count("*").alias("paid_orders"),
            F.count_if(F.isnull("is_billed")).alias("uninvoiced_orders"),
        )
    )
    global_window = aggregate_window()
    overall_share = safe_divide(
        F.sum("uninvoiced_orders").over(global_window),
        F.sum("paid_orders").over(global_window),
    )
    return daily_counts.withColumns(
        {
            "uninvoiced_share": safe_divide("uninvoiced_orders", "paid_orders"),
            "upper_limit": overall_share
            + sigmas
            * F.sqrt(overall_share * (1 - overall_share) / F.col("paid_orders")),
        }
    ).withColumn("is_outlier", F.col("uninvoiced_share") > F.col("upper_limit"))
