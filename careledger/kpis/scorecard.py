"""Combined KPI computation and the monthly scorecard."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.clock import month_start
from careledger.functions.desk import resolved_hours
from careledger.kpis.consultations import repeat_contact_rate, team_capacity
from careledger.kpis.measures import RATES, get_count_conditions, median_and_p90, rate
from careledger.kpis.orders import repeat_contact_order_rate
from careledger.operators.joins import union_tables
from careledger.operators.percentiles import percentiles_with_total
from careledger.operators.totals import IS_TOTAL

# Dashboard KPIs, grouped by the business area that owns them.
KPIS_BY_CATEGORY = {
    "volume": ("total_orders", "total_consultations"),
    "headline": ("on_time_rate",),
    "order_fulfilment": (
        "order_completion_rate",
        "partial_payment_rate",
        "median_days",
        "p90_days",
    ),
    "desk": (
        "consultation_resolution_rate",
        "median_hours",
        "p90_hours",
        "sla_breach_rate",
    ),
    "quality": ("stuck_queue_rate", "repeat_contact_rate"),
}
KPI_NAMES = tuple(name for names in KPIS_BY_CATEGORY.values() for name in names)

# The scorecard also includes the KPIs that the dashboard reports per order or per assignee.
SCORECARD_KPIS_BY_CATEGORY = KPIS_BY_CATEGORY | {
    "quality": (*KPIS_BY_CATEGORY["quality"], "repeat_contact_order_rate"),
    "team_capacity": (
        "active_assignees",
        "mean_assignee_load",
        "highest_assignee_load",
        "mean_assignee_resolution_rate",
        "mean_assignee_stuck_rate",
    ),
}


def compute_all_kpis(
    orders: DataFrame,
    consultations: DataFrame,
    by: Sequence[str] = (),
    repeat_contact: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = repeat_contact_rate,
) -> DataFrame:
    """Return one column per dashboard KPI, with a row per ``by`` group and a grand total.

    The ``by`` columns must exist in both tables. Each KPI is aggregated at its own grain, so join fan-out cannot
    overweight orders with many consultations. This takes one pass over orders and two over consultations.
    """
    order_counts = ("total_orders", "paid_orders", "partially_paid_orders")
    consultation_counts = (
        "total_consultations",
        "on_time_count",
        "resolved_count",
        "breached_count",
        "stuck_count",
    )
    metrics_df = union_tables(
        _counts_and_percentiles(
            orders, by, F.col("days_to_payment"), "days", order_counts
        ),
        _counts_and_percentiles(
            consultations, by, resolved_hours(), "hours", consultation_counts
        ),
        repeat_contact(consultations, by).withColumnRenamed(
            "rate", "repeat_contact_rate"
        ),
    )
    with_rates_df = metrics_df.withColumns({name: rate(name) for name in RATES})
    return with_rates_df.groupBy(IS_TOTAL, *by).agg(
        *[F.max(name).alias(name) for name in KPI_NAMES]
    )


def monthly_kpi_scorecard(orders: DataFrame, consultations: DataFrame) -> DataFrame:
    """Return one row per month and KPI in ``SCORECARD_KPIS_BY_CATEGORY``.

    ``change`` is the difference from the previous calendar month. Orders are grouped by month placed and
    consultations by month opened; rows missing that date are excluded. Repeat contacts are counted across all months.
    """
    by = ["report_month"]
    order_df = orders.withColumn("report_month", month_start("order_date"))
    consult_df = consultations.withColumn("report_month", F.col("consultation_month"))
    metrics_df = union_tables(
        compute_all_kpis(order_df, consult_df, by),
        repeat_contact_order_rate(order_df, consult_df, by).select(
            *by, F.col("rate").alias("repeat_contact_order_rate")
        ),
        team_capacity(consult_df, by),
    )
    kpi_structs = [
        F.struct(
            F.lit(area).alias("area"),
            F.lit(name).alias("kpi"),
            F.max(name).cast("double").alias("value"),
        )
        for area, names in SCORECARD_KPIS_BY_CATEGORY.items()
        for name in names
    ]
    month_index = F.year("report_month") * 12 + F.month("report_month")
    prev_month_window = (
        Window.partitionBy("kpi").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        metrics_df.filter(F.isnotnull("report_month"))
        .groupBy("report_month")
        .agg(F.array(*kpi_structs).alias("figures"))
        .select("report_month", F.inline("figures"))
        .withColumn("change", F.col("value") - F.max("value").over(prev_month_window))
    )


def _counts_and_percentiles(
    df: DataFrame, by: Sequence[str], duration: Column, unit: str, counts: Sequence[str]
) -> DataFrame:
    return percentiles_with_total(
        df,
        by,
        duration,
        "measured_count",
        median_and_p90(unit),
        **get_count_conditions(*counts)
    )
