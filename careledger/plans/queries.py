"""The daily jobs, reading from ``data_dir`` and publishing to the warehouse at ``target``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.models.layers import MONTH_COLUMNS, Layers
from careledger.operators.joins import union_tables
from careledger.plans import from_exports, publishing, refresh
from careledger.plans.period_report import Period, build_period_report
from careledger.runtime.scratch import materialize
from careledger.sources.exports import resolve_export_folder
from careledger.sources.raw import read_table
from careledger.sources.warehouse import Warehouse


def refresh_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all staging, intermediate and mart tables and return their control totals."""
    warehouse = Warehouse(spark, target)
    raw_tables = [
        read_table(spark, data_dir, name)
        for name in ("shop_orders", "invoices", "consultations")
    ]
    refresh.refresh_marts(*raw_tables, warehouse)
    return refresh.control_totals(warehouse.snapshot())


def daily_reconciliation_from_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the order and invoice exports, write the reconciliation mart and report the revenue gap."""
    folders = [
        resolve_export_folder(spark, data_dir, entity)
        for entity in ("orders", "invoices")
    ]
    return from_exports.run_daily_reconciliation(
        spark, *folders, Warehouse(spark, target)
    )


def ops_dashboard_from_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the order and consultation exports, write the dashboard tables and report the headline KPIs."""
    folders = [
        resolve_export_folder(spark, data_dir, entity)
        for entity in ("orders", "consultations")
    ]
    return from_exports.refresh_ops_dashboard(spark, *folders, Warehouse(spark, target))


def publish_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retained_editions: int = 0,
) -> DataFrame:
    """Publish the dashboard tables before and after applying the change feeds, and return totals for both editions.

    Tables are registered in the current database, or in a scratch database if no target is given.
    The first edition's files are deleted unless ``retained_editions`` is positive.
    """
    warehouse = Warehouse(
        spark,
        target,
        None if target else publishing.create_scratch_database(spark),
        retained_editions,
    )
    base_layers = Layers.read(spark, data_dir)
    totals = []
    for edition, layers in enumerate(
        [base_layers, publishing.apply_change_feeds(base_layers)], 1
    ):
        publishing.publish_tables(layers, warehouse)
        monthly_totals = materialize(
            publishing.monthly_totals(spark, warehouse.database), "totals"
        )
        totals.append(monthly_totals.select(F.lit(edition).alias("edition"), "*"))
    return union_tables(*totals)


def period_report_from_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    periods: Sequence[str] = ("2025-06", "2025-Q2", "all"),
) -> DataFrame:
    """Report the revenue gap and KPIs from the stored marts for months, quarters or ranges such as 2024-11..2025-02.

    The raw tables are read only if the marts do not exist in the target yet.
    """
    warehouse = Warehouse(spark, target)
    parsed_periods = [Period.named(name) for name in dict.fromkeys(periods or ["all"])]
    if not all(map(warehouse.holds, MONTH_COLUMNS)):
        publishing.publish_tables(Layers.read(spark, data_dir), warehouse)
    snapshot = warehouse.snapshot()
    return union_tables(
        *[build_period_report(snapshot, period) for period in parsed_periods]
    )
