"""Consultation KPIs.

These read the modelled consultations, which avoids a join and counts each consultation once even
if its order is duplicated. All except the repeat-contact rate also accept the operations mart,
which allows grouping by order attributes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.basics import safe_divide
from careledger.functions.desk import is_repeat_contact, resolved_hours, stuck_reasons
from careledger.kpis.measures import (
    get_count_conditions,
    median_and_p90,
    rate,
    rate_with_total,
)
from careledger.models.operations import linked_consultations
from careledger.operators.percentiles import percentiles_with_total
from careledger.operators.totals import counts_with_total, sums_with_total


def consultation_resolution_rate(
    consultations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ratio of resolved rows to rows with a non-null consultation ID."""
    return rate_with_total(consultations, by, "consultation_resolution_rate")


def resolution_time_percentiles(
    consultations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median and 90th percentile of resolution time in calendar hours."""
    return percentiles_with_total(
        consultations, by, resolved_hours(), "measured_count", median_and_p90("hours")
    )


def sla_breach_rate(consultations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of resolved consultations that breached the SLA."""
    return rate_with_total(consultations, by, "sla_breach_rate")


def on_time_resolution_rate(
    consultations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the headline KPI: the share of consultations resolved within the SLA.

    ``rate_of_all`` also drops when cases stay open; ``rate_of_resolved`` covers only resolved cases.
    """
    conditions = get_count_conditions(
        "on_time_count", "resolved_count", "total_consultations"
    )
    return counts_with_total(consultations, by, **conditions).withColumns(
        {
            "rate_of_all": rate("on_time_rate"),
            "rate_of_resolved": safe_divide("on_time_count", "resolved_count"),
        }
    )


def stuck_queue_rate(consultations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ratio of rows in an open status to rows with a non-null consultation ID."""
    return rate_with_total(consultations, by, "stuck_queue_rate")


def stuck_queue_breakdown(
    consultations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts and shares of stuck consultations blocked on payment and waiting for the customer."""
    flags = stuck_reasons("current_status")
    reasons = {name: flags[name] for name in ("payment_blocked", "waiting_customer")}
    counts = counts_with_total(
        consultations, by, **get_count_conditions("stuck_count"), **reasons
    )
    return counts.withColumns(
        {f"{name}_share": safe_divide(name, "stuck_count") for name in reasons}
    )


def repeat_contact_rate(consultations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of order-linked consultations that belong to repeat-contact orders.

    An order's contacts are counted across all groups. They are pre-aggregated by order and group,
    so even a heavily skewed order contributes only one row per group to the window.
    """
    order_group_counts = (
        linked_consultations(consultations)
        .groupBy("order_id", *by)
        .agg(
            F.count("*").alias("row_count"),
            F.count("consultation_id").alias("contacts"),
        )
        .withColumn(
            "is_repeat",
            is_repeat_contact(F.sum("contacts").over(Window.partitionBy("order_id"))),
        )
    )
    group_counts = order_group_counts.groupBy(*by).agg(
        F.sum(F.when(F.col("is_repeat"), F.col("row_count"))).alias(
            "repeat_consultations"
        ),
        F.sum("contacts").alias("linked_consultations"),
    )
    count_cols = ("repeat_consultations", "linked_consultations")
    return sums_with_total(group_counts, by, *count_cols).withColumn(
        "rate", safe_divide(*count_cols)
    )


def flagged_repeat_contact_rate(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``repeat_contact_rate`` from the operations mart's flags, which remain valid after filtering."""
    conditions = {
        "repeat_consultations": F.col("is_repeat_contact_order"),
        "linked_consultations": F.col("has_linked_order")
        & F.isnotnull("consultation_id"),
    }
    return counts_with_total(mart, by, **conditions).withColumn(
        "rate", safe_divide(*conditions)
    )


def team_capacity(consultations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the active assignee count, mean and maximum workload, and mean rates for each group.

    Assignees are weighted equally in the means. Unassigned rows are excluded.
    """
    conditions = get_count_conditions(
        "total_consultations", "resolved_count", "stuck_count"
    )
    return (
        consultations.filter(F.isnotnull("assignee"))
        .groupBy(*by, "assignee")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("active_assignees"),
            F.avg("total_consultations").alias("mean_assignee_load"),
            F.max("total_consultations").alias("highest_assignee_load"),
            F.avg(rate("consultation_resolution_rate")).alias(
                "mean_assignee_resolution_rate"
            ),
            F.avg(rate("stuck_queue_rate")).alias("mean_assignee_stuck_rate"),
        )
    )
