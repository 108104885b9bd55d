"""Order KPIs.

These read the modelled orders because the operations mart repeats an order for each of its consultations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.basics import safe_divide
from careledger.functions.desk import is_repeat_contact
from careledger.functions.money import sum_eur
from careledger.kpis.measures import (
    get_count_conditions,
    median_and_p90,
    rate_with_total,
)
from careledger.models.operations import consultations_per_order
from careledger.models.reconciliation import filter_recognized_orders
from careledger.operators.joins import lookup_join
from careledger.operators.percentiles import percentiles_with_total
from careledger.operators.totals import counts_with_total


def order_completion_rate(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ratio of rows with a fully paid status to rows with a non-null order ID."""
    return rate_with_total(orders, by, "order_completion_rate")


def partial_payment_rate(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ratio of rows with a partially paid status to rows with a non-null order ID."""
    return rate_with_total(orders, by, "partial_payment_rate")


def payment_collection_lag(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median and 90th percentile of days from order to payment, excluding unpaid orders."""
    return percentiles_with_total(
        orders, by, F.col("days_to_payment"), "measured_orders", median_and_p90("days")
    )


def repeat_contact_order_rate(
    orders: DataFrame, consultations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ratio of repeat-contact orders to all orders, including those without consultations."""
    repeat_orders = consultations_per_order(consultations).filter(
        is_repeat_contact("order_consultation_count")
    )
    joined = lookup_join(orders, repeat_orders, ["order_id"])
    conditions = {
        "repeat_orders": F.isnotnull("order_consultation_count"),
        **get_count_conditions("total_orders"),
    }
    return counts_with_total(joined, by, **conditions).withColumn(
        "rate", safe_divide(*conditions)
    )


def refund_rate(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute refund rates for paid orders by count and value, per revenue month and group, with no total row."""
    return (
        filter_recognized_orders(orders)
        .groupBy(F.col("order_revenue_month").alias("revenue_month"), *by)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("order_refund_amount") > 0).alias("refunded_orders"),
            sum_eur("order_amount_eur").alias("amount_eur"),
            sum_eur("order_refund_amount_eur").alias("refund_eur"),
        )
        .select(
            "revenue_month",
            *by,
            "order_count",
            "refunded_orders",
            safe_divide("refunded_orders", "order_count").alias("order_refund_rate"),
            "amount_eur",
            "refund_eur",
            safe_divide("refund_eur", "amount_eur").alias("value_refund_rate"),
        )
    )
