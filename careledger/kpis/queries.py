"""KPI queries over the raw tables in ``data_dir``.

The default grouping matches the operations dashboard. Use ``by`` to group by other columns: any column of the
orders model plus ``order_month``, or any column of the consultations model plus ``week_start``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careledger.functions.clock import month_start, week_start
from careledger.kpis import consultations, distributions, orders, scorecard
from careledger.models.layers import Layers
from careledger.models.operations import mart_assignee_load

Columns = Sequence[str]


def order_completion_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("order_month",)
) -> DataFrame:
    """Return the share of fully paid orders, by order month."""
    return orders.order_completion_rate(_orders(spark, data_dir), by)


def partial_payment_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("user_country",)
) -> DataFrame:
    """Return the share of partially paid orders, by country."""
    return orders.partial_payment_rate(_orders(spark, data_dir), by)


def payment_collection_lag(
    spark: SparkSession, data_dir: str, by: Columns = ("product_name",)
) -> DataFrame:
    """Return the median and 90th percentile of days from order to payment, by product."""
    return orders.payment_collection_lag(_orders(spark, data_dir), by)


def repeat_contact_order_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("product_name",)
) -> DataFrame:
    """Return the share of orders with three or more consultations, by product."""
    consultations_df = Layers.read(spark, data_dir).stg_consultations
    return orders.repeat_contact_order_rate(
        _orders(spark, data_dir), consultations_df, by
    )


def refund_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("product_name",)
) -> DataFrame:
    """Return the refunded share of paid order count and value, by revenue month and product."""
    return orders.refund_rate(_orders(spark, data_dir), by)


def consultation_resolution_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("lifecycle_stage",)
) -> DataFrame:
    """Return the share of resolved consultations, by lifecycle stage."""
    return consultations.consultation_resolution_rate(
        _consultations(spark, data_dir), by
    )


def resolution_time_percentiles(
    spark: SparkSession, data_dir: str, by: Columns = ("consultation_month",)
) -> DataFrame:
    """Return the median and 90th percentile of consultation resolution time in hours, by month opened."""
    return consultations.resolution_time_percentiles(
        _consultations(spark, data_dir), by
    )


def sla_breach_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("consultation_type",)
) -> DataFrame:
    """Return the share of resolved consultations that took over 72 hours, by consultation type."""
    return consultations.sla_breach_rate(_consultations(spark, data_dir), by)


def on_time_resolution_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("week_start",)
) -> DataFrame:
    """Return the share of consultations resolved within 72 hours, by week opened."""
    return consultations.on_time_resolution_rate(_consultations(spark, data_dir), by)


def stuck_queue_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("consultation_month",)
) -> DataFrame:
    """Return the share of consultations that are still open, by month opened."""
    return consultations.stuck_queue_rate(_consultations(spark, data_dir), by)


def stuck_queue_breakdown(
    spark: SparkSession, data_dir: str, by: Columns = ("lifecycle_stage",)
) -> DataFrame:
    """Return a breakdown of what open consultations are waiting on, by lifecycle stage."""
    return consultations.stuck_queue_breakdown(_consultations(spark, data_dir), by)


def repeat_contact_rate(
    spark: SparkSession, data_dir: str, by: Columns = ("consultation_month",)
) -> DataFrame:
    """Return the share of order-linked consultations whose order has three or more consultations, by month opened."""
    return consultations.repeat_contact_rate(_consultations(spark, data_dir), by)


def assignee_load(
    spark: SparkSession, data_dir: str, by: Columns = ("consultation_month",)
) -> DataFrame:
    """Return each assignee's load, resolution rate, stuck rate and median resolution hours, by month opened."""
    return mart_assignee_load(_consultations(spark, data_dir), by)


def monthly_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly value and month-over-month change of every KPI."""
    layers = Layers.read(spark, data_dir)
    return scorecard.monthly_kpi_scorecard(layers.int_orders, layers.int_consultations)


def order_volume_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders per product."""
    return distributions.order_volume_by_product(
        Layers.read(spark, data_dir).stg_orders
    )


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders by status: paid, partially paid or other."""
    return distributions.order_status_distribution(
        Layers.read(spark, data_dir).stg_orders
    )


def consultation_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of consultations by status: done, pending payment, lost or other."""
    return distributions.consultation_status_distribution(
        Layers.read(spark, data_dir).stg_consultations
    )


def lag_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of payment-lag, invoice-lag and resolution-time bands."""
    layers = Layers.read(spark, data_dir)
    return distributions.lag_band_distribution(
        layers.int_orders, layers.mart_revenue_reconciliation, layers.int_consultations
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers.read(spark, data_dir).int_orders.withColumn(
        "order_month", month_start("order_date")
    )


def _consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers.read(spark, data_dir).int_consultations.withColumn(
        "week_start", week_start("consultation_date")
    )
