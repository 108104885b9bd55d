"""Reports on the revenue gap between the order system and the invoicing system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import case_when, coalesce_zero, safe_divide
from careledger.functions.money import EUR_TOTAL_TYPE, sum_eur
from careledger.models.reconciliation import filter_recognized_orders
from careledger.operators.joins import union_tables
from careledger.operators.ordered import top_n_per_key
from careledger.operators.totals import aggregate_window

DRILL_DOWN_COLUMNS = (
    "revenue_month",
    "user_country",
    "product_name",
    "discrepancy_type",
)


def gap_totals() -> list[Column]:
    """Return aggregate expressions for the signed and absolute gap over reconciliation rows."""
    return [
        sum_eur("revenue_diff_eur").alias("gap_eur"),
        sum_eur("absolute_revenue_diff_eur").alias("absolute_gap_eur"),
    ]


def gap_summary(mart: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the row count, reconciled count and gap totals for each group of reconciliation rows."""
    counts = [
        F.count("*").alias("row_count"),
        F.count_if("is_reconciled").alias("reconciled_count"),
    ]
    return mart.groupBy(*group_by).agg(*counts, *gap_totals())


def revenue_gap_by_type(mart: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the gap per discrepancy type, with its share and rank by absolute gap within each ``group_by`` group."""
    group_window = aggregate_window(group_by)
    rank_window = group_window.orderBy(F.desc("absolute_gap_eur"), "discrepancy_type")
    return (
        gap_summary(mart, [*group_by, "discrepancy_type"])
        .drop("reconciled_count")
        .withColumn(
            "gap_share",
            safe_divide(
                "absolute_gap_eur", F.sum("absolute_gap_eur").over(group_window)
            ),
        )
        .withColumn("impact_rank", F.row_number().over(rank_window))
        .orderBy(*group_by, "impact_rank")
    )


def revenue_gap_total(mart: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single row with the total gap and its share of recognised net revenue.

    Revenue is taken from the orders, because the mart repeats an order for each of its invoice groups.
    """
    amounts = union_tables(
        mart.select("revenue_diff_eur", "absolute_revenue_diff_eur"),
        filter_recognized_orders(orders).select("order_net_revenue_eur"),
    )
    totals = amounts.agg(
        *gap_totals(), sum_eur("order_net_revenue_eur").alias("net_revenue_eur")
    )
    return totals.withColumns(
        {
            "gap_share": safe_divide("gap_eur", "net_revenue_eur"),
            "absolute_gap_share": safe_divide("absolute_gap_eur", "net_revenue_eur"),
        }
    )


def revenue_gap_drilldown(
    mart: DataFrame, dimensions: Sequence[str] = DRILL_DOWN_COLUMNS
) -> DataFrame:
    """Roll up the gap over ``dimensions``. ``drill_depth`` distinguishes subtotals from nulls in the data."""
    depth = sum(1 - F.grouping(dimension) for dimension in dimensions).alias(
        "drill_depth"
    )
    # A rollup over empty input returns no grand total, so add a placeholder with a row count of 0.
    placeholder_row = mart.sparkSession.range(1, numPartitions=1).toDF("row_count")
    rollup_totals = (
        union_tables(gap_summary(mart, dimensions), placeholder_row)
        .rollup(*dimensions)
        .agg(
            depth,
            F.sum("row_count").alias("row_count"),
            safe_divide(F.sum("reconciled_count"), F.sum("row_count")).alias(
                "reconciled_rate"
            ),
            *[sum_eur(name).alias(name) for name in ("gap_eur", "absolute_gap_eur")],
        )
        .filter((F.col("row_count") > 0) | (F.col("drill_depth") == 0))
    )
    return rollup_totals.select(
        "drill_depth",
        *dimensions,
        "row_count",
        "reconciled_rate",
        "gap_eur",
        "absolute_gap_eur",
    )


def order_level_reconciliation(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile at order id grain, so that duplicate order rows and instalments do not inflate the gap.

    For duplicate order rows the minimum net revenue is used, so a refunded state supersedes an older, unrefunded one.
    Rows from both systems are unioned and aggregated once, which avoids a join.
    """
    entries = union_tables(
        filter_recognized_orders(orders).select(
            "order_id", "order_net_revenue_eur", F.lit(True).alias("is_order")
        ),
        invoices.select(
            "order_id", "invoice_net_revenue_eur", F.lit(False).alias("is_order")
        ),
    )
    outcome = case_when(
        [
            (F.col("order_rows") == 0, "invoice_only"),
            (F.col("invoice_events") == 0, "order_only"),
            (F.col("diff_eur") == 0, "match"),
        ],
        "mismatch",
    )
    return (
        entries.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("invoice_events"),
            coalesce_zero(F.min("order_net_revenue_eur"))
            .cast(EUR_TOTAL_TYPE)
            .alias("order_net_eur"),
            sum_eur("invoice_net_revenue_eur").alias("invoice_net_eur"),
        )
        .withColumn("diff_eur", F.col("order_net_eur") - F.col("invoice_net_eur"))
        .withColumn("outcome", outcome)
    )


def discrepancy_review_sample(
    mart: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` orders per discrepancy type, weighted for extrapolation.

    Orders are ranked by a hash of the seed, discrepancy type and order id, and the lowest hashes are
    selected. The sample is therefore uniform within each type and independent of row order and partitioning.
    """
    population = (
        mart.filter(
            (F.col("discrepancy_type") != rules.NO_MISMATCH) & F.isnotnull("order_id")
        )
        .groupBy("discrepancy_type", "order_id")
        .agg(sum_eur("absolute_revenue_diff_eur").alias("absolute_gap_eur"))
    )
    # Safe to broadcast: there are only six discrepancy types.
    population_sizes = population.groupBy("discrepancy_type").agg(
        F.count("*").alias("population_size")
    )
    sample_hash = F.xxhash64(F.lit(seed), "discrepancy_type", "order_id")
    sample = top_n_per_key(
        population,
        ["discrepancy_type"],
        [sample_hash, "order_id"],
        sample_size,
        "draw_no",
    )
    return sample.join(F.broadcast(population_sizes), "discrepancy_type").select(
        "discrepancy_type",
        "draw_no",
        "order_id",
        "absolute_gap_eur",
        "population_size",
        safe_divide(
            "population_size", F.least("population_size", F.lit(sample_size))
        ).alias("sample_weight"),
    )


def reconciliation_run_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return orders whose unreconciled row count or absolute gap differs between two reconciliation runs."""
    is_later_run = F.col("is_later")
    runs = before.withColumn("is_later", F.lit(False)).unionByName(
        after.withColumn("is_later", F.lit(True))
    )
    measures = {
        "open_before": F.count_if(~is_later_run & ~F.col("is_reconciled")),
        "open_after": F.count_if(is_later_run & ~F.col("is_reconciled")),
        "gap_before_eur": sum_eur("absolute_revenue_diff_eur", where=~is_later_run),
        "gap_after_eur": sum_eur("absolute_revenue_diff_eur", where=is_later_run),
    }
    change_kind = case_when(
        [(F.col("open_before") == 0, "opened"), (F.col("open_after") == 0, "cleared")],
        "changed",
    )
    return (
        runs.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .filter(
            (F.col("open_before") != F.col("open_after"))
            | (F.col("gap_before_eur") != F.col("gap_after_eur"))
        )
        .select("order_id", change_kind.alias("change_kind"), *measures)
    )
