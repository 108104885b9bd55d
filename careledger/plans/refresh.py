"""Full refresh of all layers from the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.money import EUR_TOTAL_TYPE
from careledger.models import intermediate, staging
from careledger.models.layers import MONTH_COLUMNS
from careledger.models.operations import mart_ops_kpis
from careledger.models.reconciliation import mart_revenue_reconciliation
from careledger.sources.warehouse import Snapshot, Warehouse

# Maps each refreshed table to the amount column, if any, that is summed to verify that no revenue was lost.
CONTROL_AMOUNTS = {
    "stg_orders": None,
    "stg_invoices": None,
    "stg_consultations": None,
    "stg_customers": None,
    "int_orders": "order_net_revenue_eur",
    "int_invoices": "invoice_net_revenue_eur",
    "int_invoices_aggregated": "invoice_net_revenue_eur",
    "int_consultations": None,
    "mart_revenue_reconciliation": "invoice_net_revenue_eur",
    "mart_ops_kpis": None,
}


def refresh_marts(
    orders: DataFrame,
    invoices: DataFrame,
    consultations: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Overwrite all staging, intermediate and mart tables, building each layer from the stored upstream layer.

    The refresh is atomic: readers see the previous run's tables until the transaction commits.
    """
    with warehouse.transaction() as txn:
        read_table = txn.read
        txn.replace_all(
            {
                "stg_orders": staging.stg_orders(orders),
                "stg_invoices": staging.stg_invoices(invoices),
                "stg_consultations": staging.stg_consultations(consultations),
                "stg_customers": staging.stg_customers(orders),
            }
        )
        invoice_events = intermediate.int_invoices(read_table("stg_invoices"))
        txn.replace_all(
            {
                "int_orders": intermediate.int_orders(read_table("stg_orders")),
                "int_invoices": invoice_events,
                "int_invoices_aggregated": intermediate.int_invoices_aggregated(
                    invoice_events
                ),
                "int_consultations": intermediate.int_consultations(
                    read_table("stg_consultations")
                ),
            },
            MONTH_COLUMNS,
        )
        txn.replace_all(
            {
                "mart_revenue_reconciliation": mart_revenue_reconciliation(
                    read_table("int_orders"), read_table("int_invoices_aggregated")
                ),
                "mart_ops_kpis": mart_ops_kpis(
                    read_table("int_consultations"), read_table("int_orders")
                ),
            },
            MONTH_COLUMNS,
        )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and, where applicable, the net revenue of each refreshed table in the snapshot."""
    totals = [
        snapshot.read(name).agg(
            F.lit(name).alias("model_name"),
            F.count("*").alias("row_count"),
            (F.sum(amount_col) if amount_col else F.lit(None))
            .cast(EUR_TOTAL_TYPE)
            .alias("net_revenue_eur"),
        )
        for name, amount_col in CONTROL_AMOUNTS.items()
    ]
    return reduce(DataFrame.unionByName, totals)
