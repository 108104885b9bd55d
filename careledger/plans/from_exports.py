"""Finance and operations jobs that build reports from directories of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from careledger.finance.gap import gap_summary
from careledger.kpis.scorecard import KPI_NAMES, compute_all_kpis
from careledger.models.layers import MONTH_COLUMNS, Layers
from careledger.sources.exports import load_exports, read_lines
from careledger.sources.warehouse import Warehouse


def run_daily_reconciliation(
    spark: SparkSession, orders_dir: str, invoices_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Load both exports, overwrite the reconciliation mart, and return the revenue gap by month and discrepancy type.

    Malformed records are excluded, so their counterparts in the other system appear as discrepancies.
    """
    with warehouse.transaction() as txn:
        load_exports(
            txn,
            {
                "orders": read_lines(spark, orders_dir),
                "invoices": read_lines(spark, invoices_dir),
            },
        )
        layers = Layers.of(
            shop_orders=txn.read("orders"), invoices=txn.read("invoices")
        )
        txn.replace_all(
            {"mart_revenue_reconciliation": layers.mart_revenue_reconciliation},
            MONTH_COLUMNS,
        )
    return gap_summary(
        txn.read("mart_revenue_reconciliation"), ["revenue_month", "discrepancy_type"]
    )


def refresh_ops_dashboard(
    spark: SparkSession, orders_dir: str, consultations_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Load both exports, overwrite the three dashboard tables, and return the headline KPIs."""
    with warehouse.transaction() as txn:
        lines = {
            "orders": read_lines(spark, orders_dir),
            "consultations": read_lines(spark, consultations_dir),
        }
        load_exports(txn, lines)
        layers = Layers.of(
            shop_orders=txn.read("orders"), consultations=txn.read("consultations")
        )
        txn.replace_all(
            {
                "int_orders": layers.int_orders,
                "mart_ops_kpis": layers.mart_ops_kpis,
                "mart_assignee_load": layers.mart_assignee_load,
            },
            MONTH_COLUMNS,
        )
    return compute_all_kpis(txn.read("int_orders"), layers.int_consultations).select(
        *KPI_NAMES
    )
