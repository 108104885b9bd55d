"""Consultation desk queries over the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger import rules
from careledger.models.layers import Layers
from careledger.service import case_mix, dashboard, queues, resolution, statuses
from careledger.sources.raw import read_table
from careledger.sources.warehouse import Warehouse


def business_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consultation's duration in calendar hours and business hours."""
    return resolution.business_resolution_hours(
        Layers.read(spark, data_dir).int_consultations
    )


def business_vs_calendar_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution-time percentiles in calendar and business hours, by weekday opened."""
    return resolution.business_vs_calendar_sla(
        Layers.read(spark, data_dir).int_consultations
    )


def business_hours_sla(
    spark: SparkSession, data_dir: str, target_hours: float = rules.BUSINESS_SLA_HOURS
) -> DataFrame:
    """Compute SLA bucket counts and the breach rate against a business-hours target, by month opened."""
    return resolution.business_hours_sla(
        Layers.read(spark, data_dir).int_consultations,
        ["consultation_month"],
        target_hours,
    )


def rolling_resolution_sla(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute the daily on-time rate and 90th percentile over a trailing window (four weeks by default)."""
    return resolution.rolling_resolution_sla(
        Layers.read(spark, data_dir).int_consultations, days
    )


def resolution_curve(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Estimate the resolved, lost and open shares by lifecycle stage and days waited, including stuck cases."""
    return resolution.resolution_curve(
        Layers.read(spark, data_dir).int_consultations, as_of, ["lifecycle_stage"]
    )


def approx_resolution_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each assignee's median and 90th percentile of resolution hours in one pass."""
    consultations = Layers.read(spark, data_dir).int_consultations
    return resolution.approx_resolution_percentiles(
        consultations, ["assignee"], rank_error
    )


def assignee_case_mix_factors(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate each assignee's speed relative to colleagues who handle the same consultation types."""
    return case_mix.case_mix_factors(
        Layers.read(spark, data_dir).int_consultations, penalty
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consultations opened, closed and still open per day and lifecycle stage."""
    return queues.daily_open_backlog(Layers.read(spark, data_dir).int_consultations)


def oldest_stuck_worklist(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 7, 1),
    limit_per_assignee: int = 20,
) -> DataFrame:
    """Return a worklist of each assignee's oldest open consultations."""
    return queues.oldest_stuck_worklist(
        Layers.read(spark, data_dir).int_consultations, as_of, limit_per_assignee
    )


def assignee_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assignee's peak number of concurrent consultations."""
    return queues.assignee_peak_load(Layers.read(spark, data_dir).stg_consultations)


def payment_blocked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue at risk from payment-blocked consultations, by product and order status."""
    layers = Layers.read(spark, data_dir)
    return queues.payment_blocked_revenue(layers.int_orders, layers.stg_consultations)


def repeat_contact_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the desk's workload that comes from orders with three or more consultations."""
    layers = Layers.read(spark, data_dir)
    return queues.repeat_contact_workload(layers.stg_orders, layers.int_consultations)


def ops_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the desk's KPIs by month, lifecycle stage and product, including all subtotals."""
    layers = Layers.read(spark, data_dir)
    return dashboard.ops_kpi_cube(layers.int_consultations, layers.int_orders)


def approx_customers_in_contact(
    spark: SparkSession, data_dir: str, target: str | None = None, days: int = 28
) -> DataFrame:
    """Store daily customer sketches and estimate distinct customers per trailing window (four weeks by default)."""
    sketches = dashboard.daily_contact_sketches(
        Layers.read(spark, data_dir).stg_consultations
    )
    return dashboard.estimate_rolling_customers(
        Warehouse(spark, target).replace("daily_contact_sketches", sketches), days
    )


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long consultations stay in each status, based on the change feed."""
    changes = statuses.select_status_changes(
        read_table(spark, data_dir, "consultation_changes")
    )
    return statuses.time_in_status(statuses.build_status_history(changes))


def stuck_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a consultation in each open status ends as done or lost."""
    transitions = statuses.count_status_transitions(
        read_table(spark, data_dir, "consultation_changes")
    )
    return statuses.stuck_outcome_probabilities(transitions)
