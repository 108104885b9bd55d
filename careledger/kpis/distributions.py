"""Row distributions by product, status and lag band. Rows with a null ID are included."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import code_label
from careledger.operators.totals import with_share

# Categories for the two status charts. Unlisted statuses are shown as "other".
ORDER_STATUS_GROUPS = {"paid": (rules.PAID,), "partially_paid": (rules.PARTIALLY_PAID,)}
CONSULTATION_STATUS_GROUPS = {
    "done": (rules.DONE,),
    "payment_pending": rules.PAYMENT_BLOCKED_STATUSES,
    "canceled_or_rejected": rules.LOST_STATUSES,
}


def order_volume_by_product(orders: DataFrame) -> DataFrame:
    """Return the count and share of orders per product."""
    return _count_and_share(orders, F.col("product_name"), "order")


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Return the count and share of paid, partially paid and other orders."""
    status_group = code_label("order_status", ORDER_STATUS_GROUPS, "other")
    return _count_and_share(orders, status_group.alias("status_group"), "order")


def consultation_status_distribution(consultations: DataFrame) -> DataFrame:
    """Return the count and share of done, payment-pending, canceled or rejected, and other consultations."""
    status_group = code_label("current_status", CONSULTATION_STATUS_GROUPS, "other")
    return _count_and_share(
        consultations, status_group.alias("status_group"), "consultation"
    )


def lag_band_distribution(
    orders: DataFrame, reconciliation: DataFrame, consultations: DataFrame
) -> DataFrame:
    """Return the monthly distribution of payment-lag, invoice-lag and resolution-time bands."""
    dfs_by_kind = {
        "payment": orders.select("order_revenue_month", "days_to_payment_bucket"),
        "invoice": reconciliation.select("revenue_month", "invoice_lag_bucket"),
        "resolution": consultations.filter("is_resolved").select(
            "consultation_month", "sla_bucket"
        ),
    }
    band_dfs = [
        df.select(F.lit(kind), "*").toDF("lag_kind", "report_month", "band")
        for kind, df in dfs_by_kind.items()
    ]
    grouped = reduce(DataFrame.unionByName, band_dfs).groupBy(
        "lag_kind", "report_month", "band"
    )
    counts = grouped.agg(F.count("*").alias("row_count"))
    return with_share(
        counts, "row_count", "band_share", within=["lag_kind", "report_month"]
    )


def _count_and_share(df: DataFrame, group_col: Column, prefix: str) -> DataFrame:
    counts = df.groupBy(group_col).agg(F.count("*").alias(f"{prefix}_count"))
    return with_share(counts, f"{prefix}_count", f"{prefix}_share")
