"""Build a model from the raw tables in ``data_dir`` and overwrite its table in the warehouse at ``target``.

Each function returns the written table as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from careledger.models.layers import MONTH_COLUMNS, Layers
from careledger.sources.warehouse import Warehouse


def stg_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write orders with their order and payment times split into timestamp and date columns."""
    return _write_model(spark, data_dir, target, "stg_orders")


def stg_invoices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write invoice events with their type and surrogate key."""
    return _write_model(spark, data_dir, target, "stg_invoices")


def stg_consultations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write consultations with their opening and resolution times split into timestamp and date columns."""
    return _write_model(spark, data_dir, target, "stg_consultations")


def stg_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the distinct (customer, country) pairs from orders."""
    return _write_model(spark, data_dir, target, "stg_customers")


def int_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write orders with EUR amounts, net revenue, revenue period and payment lag."""
    return _write_model(spark, data_dir, target, "int_orders")


def int_invoices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write invoice events with EUR amounts, net revenue and revenue period."""
    return _write_model(spark, data_dir, target, "int_invoices")


def int_invoices_aggregated(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write invoice events aggregated by order, invoice date and currency."""
    return _write_model(spark, data_dir, target, "int_invoices_aggregated")


def int_consultations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write consultations with status category, lifecycle stage, resolution hours and SLA outcome."""
    return _write_model(spark, data_dir, target, "int_consultations")


def mart_revenue_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write paid orders joined to their invoice groups, with the revenue difference and discrepancy type."""
    return _write_model(spark, data_dir, target, "mart_revenue_reconciliation")


def mart_ops_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every consultation with its SLA flags, order attributes and repeat-contact flag."""
    return _write_model(spark, data_dir, target, "mart_ops_kpis")


def mart_assignee_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each assignee's workload, resolution rate, stuck rate and median resolution time."""
    return _write_model(spark, data_dir, target, "mart_assignee_load")


def _write_model(
    spark: SparkSession, data_dir: str, target: str | None, model_name: str
) -> DataFrame:
    model_df = getattr(Layers.read(spark, data_dir), model_name)
    return Warehouse(spark, target).replace(
        model_name, model_df, MONTH_COLUMNS.get(model_name)
    )
