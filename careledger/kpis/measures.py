"""Count and rate definitions shared by the individual KPIs, the scorecard and the cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import safe_divide
from careledger.functions.desk import resolved_hours
from careledger.operators.totals import counts_with_total

# Maps each rate to its (numerator, denominator) columns.
RATES = {
    "order_completion_rate": ("paid_orders", "total_orders"),
    "partial_payment_rate": ("partially_paid_orders", "total_orders"),
    "on_time_rate": ("on_time_count", "total_consultations"),
    "consultation_resolution_rate": ("resolved_count", "total_consultations"),
    "sla_breach_rate": ("breached_count", "resolved_count"),
    "stuck_queue_rate": ("stuck_count", "total_consultations"),
}


def get_count_conditions(*count_names: str) -> dict[str, Column]:
    """Map each count name to its filter condition on modelled orders or consultations.

    The ``total_*`` counts exclude rows with a null ID; the other counts include them.
    """
    conditions = {
        "total_orders": F.isnotnull("order_id"),
        "paid_orders": F.col("order_status") == rules.PAID,
        "partially_paid_orders": F.col("order_status") == rules.PARTIALLY_PAID,
        "total_consultations": F.isnotnull("consultation_id"),
        "resolved_count": F.col("is_resolved"),
        "on_time_count": resolved_hours() <= rules.SLA_HOURS,
        "breached_count": F.col("is_sla_breached"),
        "stuck_count": F.col("is_stuck"),
    }
    return {name: conditions[name] for name in count_names}


def rate(name: str) -> Column:
    """Build the expression for a rate in ``RATES`` from its numerator and denominator columns."""
    return safe_divide(*RATES[name])


def rate_with_total(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Compute a rate in ``RATES`` with its numerator and denominator, per group and overall."""
    return counts_with_total(df, by, **get_count_conditions(*RATES[name])).withColumn(
        "rate", rate(name)
    )


def median_and_p90(unit: str) -> dict[str, float]:
    """Map the median and p90 column names for a duration unit to their quantiles."""
    return {f"median_{unit}": 0.5, f"p90_{unit}": 0.9}
