"""Model dependency graph, from raw tables to marts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from careledger import rules
from careledger.functions.money import Rates
from careledger.models import intermediate, operations, reconciliation, staging
from careledger.sources.raw import read_table

# Month partition column for each table that reports query by period.
MONTH_COLUMNS = {
    "int_orders": "order_revenue_month",
    "mart_revenue_reconciliation": "revenue_month",
    "mart_ops_kpis": "consultation_month",
}


class Layers:
    """Staging, intermediate and mart models for one set of raw tables.

    Each model's query plan is built on first access and no model is persisted, so downstream reports
    scan only the tables and columns they need.
    """

    def __init__(
        self, raw_table: Callable[[str], DataFrame], rates: Rates = rules.EUR_RATES
    ):
        self.raw_table = raw_table
        self.rates = rates

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rates: Rates = rules.EUR_RATES
    ) -> Layers:
        """Create the models from the raw tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir), rates)

    @classmethod
    def of(cls, **raw_tables: DataFrame) -> Layers:
        """Create the models from DataFrames passed as ``shop_orders``, ``invoices`` and ``consultations``."""
        return cls(raw_tables.__getitem__)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_table("shop_orders"))

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw_table("invoices"))

    @cached_property
    def stg_consultations(self) -> DataFrame:
        return staging.stg_consultations(self.raw_table("consultations"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_table("shop_orders"))

    @cached_property
    def int_orders(self) -> DataFrame:
        return intermediate.int_orders(self.stg_orders, self.rates)

    @cached_property
    def int_invoices(self) -> DataFrame:
        return intermediate.int_invoices(self.stg_invoices, self.rates)

    @cached_property
    def int_invoices_aggregated(self) -> DataFrame:
        return intermediate.int_invoices_aggregated(self.int_invoices, self.rates)

    @cached_property
    def int_consultations(self) -> DataFrame:
        return intermediate.int_consultations(self.stg_consultations)

    @cached_property
    def mart_revenue_reconciliation(self) -> DataFrame:
        return reconciliation.mart_revenue_reconciliation(
            self.int_orders, self.int_invoices_aggregated
        )

    @cached_property
    def mart_ops_kpis(self) -> DataFrame:
        return operations.mart_ops_kpis(self.int_consultations, self.int_orders)

    @cached_property
    def mart_assignee_load(self) -> DataFrame:
        return operations.mart_assignee_load(self.int_consultations)
