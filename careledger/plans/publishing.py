"""Publish the dashboard tables so that any SQL client can query them by name."""

from pyspark.sql import DataFrame, SparkSession

from careledger.incremental.changes import apply_invoice_additions, apply_change_feed
from careledger.models.layers import MONTH_COLUMNS, Layers
from careledger.models.operations import mart_ops_kpis
from careledger.operators.joins import union_tables
from careledger.runtime.scratch import create_scratch_folder
from careledger.sources.stored import location_clause
from careledger.sources.warehouse import Warehouse

MONTHLY_TOTALS_SQL = """
    SELECT '{table}' AS table_name, {month} AS report_month, count(*) AS row_count,
           count(DISTINCT order_id) AS order_count,
           CAST(coalesce(sum(order_net_revenue_eur), 0) AS DECIMAL(38, 4)) AS order_net_eur
    FROM `{database}`.{table}
    GROUP BY {month}
"""


def publish_tables(layers: Layers, warehouse: Warehouse) -> None:
    """Overwrite the orders model and both marts in one transaction, each partitioned by month."""
    tables = {
        "int_orders": layers.int_orders,
        "mart_revenue_reconciliation": layers.mart_revenue_reconciliation,
        "mart_ops_kpis": mart_ops_kpis(
            layers.stg_consultations, layers.int_orders, staged=True
        ),
    }
    with warehouse.transaction() as txn:
        txn.replace_all(tables, MONTH_COLUMNS)


def apply_change_feeds(layers: Layers) -> Layers:
    """Apply the three change feeds to the raw snapshots and return the resulting model layers."""
    read_raw = layers.raw_table
    return Layers.of(
        shop_orders=apply_change_feed(
            read_raw("shop_orders"), read_raw("order_changes"), "order_id"
        ),
        invoices=apply_invoice_additions(
            read_raw("invoices"), read_raw("invoice_additions")
        ),
        consultations=apply_change_feed(
            read_raw("consultations"),
            read_raw("consultation_changes"),
            "consultation_id",
        ),
    )


def monthly_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return monthly row counts, order counts and net revenue, querying each published table by name as a client would."""
    statements = [
        MONTHLY_TOTALS_SQL.format(database=database, table=table, month=month_col)
        for table, month_col in MONTH_COLUMNS.items()
    ]
    return union_tables(*map(spark.sql, statements))


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty scratch database so that a run without a target does not replace real catalog entries."""
    scratch_dir = create_scratch_folder(spark, "trial")
    database = scratch_dir.name.replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} {location_clause(scratch_dir)}")
    return database
