"""Consultation resolution-time metrics. All functions take the modelled consultations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import (
    band_label,
    coalesce_false,
    coalesce_zero,
    integer_divide,
    safe_divide,
)
from careledger.functions.clock import (
    MICROS_PER_DAY,
    business_hours,
    local_weekday,
    micros_between,
    utc_midnight,
)
from careledger.functions.desk import has_valid_close_time
from careledger.kpis.measures import median_and_p90
from careledger.operators.percentiles import (
    VALUE,
    WEIGHT,
    decides_percentile,
    histogram,
    merge_histograms,
    with_cumulative_counts,
    compute_histogram_percentiles,
    value_bin,
)
from careledger.operators.totals import (
    IS_TOTAL,
    expand_for_grand_total,
    counts_with_total,
    explode_trailing_windows,
)
from careledger.runtime.scratch import materialize

CLOCKS = ("calendar", "business")


def business_resolution_hours(
    consultations: DataFrame, time_zone: str = rules.DESK_TIME_ZONE
) -> DataFrame:
    """Compute each consultation's duration in calendar hours and business hours."""
    return consultations.select(
        "consultation_id",
        F.col("consultation_timestamp").alias("consultation_date"),
        F.col("resolution_timestamp").alias("resolution_time"),
        F.col("calendar_resolution_hours").alias("calendar_hours"),
        business_hours(
            "consultation_timestamp", "resolution_timestamp", time_zone
        ).alias("business_hours"),
    )


def business_vs_calendar_sla(
    consultations: DataFrame, time_zone: str = rules.DESK_TIME_ZONE
) -> DataFrame:
    """Compare calendar- and business-hour percentiles by local weekday opened, to show how off-hours affect the tail."""
    durations = business_resolution_hours(
        _filter_resolved_with_timestamps(consultations), time_zone
    ).select(
        local_weekday("consultation_date", time_zone).alias("opened_weekday"),
        F.posexplode(F.array(*[f"{clock}_hours" for clock in CLOCKS])).alias(
            "clock", "hours"
        ),
    )
    keys = [IS_TOTAL, "opened_weekday", "clock"]
    duration_hist = merge_histograms(
        expand_for_grand_total(
            histogram(durations, keys[1:], F.col("hours")), ["opened_weekday"]
        ),
        keys,
    )
    quantiles = {"median": 0.5, "p90": 0.9}
    percentiles_by_clock = compute_histogram_percentiles(
        duration_hist, keys, quantiles, F.sum(WEIGHT).alias("measured_count")
    )
    pivot_columns = [
        F.max(F.when(F.col("clock") == index, F.col(name))).alias(
            f"{name}_{clock}_hours"
        )
        for index, clock in enumerate(CLOCKS)
        for name in quantiles
    ]
    return percentiles_by_clock.groupBy(IS_TOTAL, "opened_weekday").agg(
        F.max("measured_count").alias("measured_count"), *pivot_columns
    )


def business_sla_outcomes(
    consultations: DataFrame, target_hours: float = rules.BUSINESS_SLA_HOURS
) -> DataFrame:
    """Return resolved consultations with business hours, SLA bucket and breach flag. Null hours are not a breach."""
    hours = business_hours("consultation_timestamp", "resolution_timestamp")
    return (
        consultations.filter("is_resolved")
        .withColumn("business_hours", hours)
        .withColumns(
            {
                "business_sla_bucket": band_label(
                    "business_hours", rules.BUSINESS_RESOLUTION_BANDS
                ),
                "is_business_sla_breached": coalesce_false(
                    F.col("business_hours") > target_hours
                ),
            }
        )
    )


def business_hours_sla(
    consultations: DataFrame, by: Sequence[str], target_hours: float
) -> DataFrame:
    """Compute business-hours SLA bucket counts, breaches and calendar-only breaches, per group and overall."""
    buckets = rules.BUSINESS_RESOLUTION_BANDS
    count_conditions = {
        "resolved_count": F.lit(True),
        **{
            label: F.col("business_sla_bucket") == label
            for label in (*buckets.up_to.values(), buckets.above)
        },
        "breached_count": F.col("is_business_sla_breached"),
    }
    is_calendar_only_breach = F.col("is_sla_breached") & (
        F.col("business_hours") <= target_hours
    )
    outcomes = business_sla_outcomes(consultations, target_hours)
    return counts_with_total(
        outcomes, by, **count_conditions, calendar_only_breaches=is_calendar_only_breach
    ).select(
        IS_TOTAL,
        *by,
        *count_conditions,
        safe_divide("breached_count", "resolved_count").alias("breach_rate"),
        "calendar_only_breaches",
    )


def rolling_resolution_sla(consultations: DataFrame, days: int) -> DataFrame:
    """Compute the trailing-window on-time rate and exact 90th percentile for each day with a resolution.

    Exploding every duration into all its windows would multiply the row count by ``days``. Instead, windows
    are built from a few dozen bins per day, and exact durations are joined in only for the bin that
    contains each window's percentile.
    """
    quantile = 0.9
    daily_hist = histogram(
        _filter_resolved_with_timestamps(consultations),
        ["resolution_date"],
        F.col("calendar_resolution_hours"),
    )
    daily_hist = materialize(
        daily_hist.withColumn("band", value_bin()), "daily-durations"
    )

    window_dates = F.sequence(F.date_sub("report_date", days - 1), "report_date")
    window_bins = with_cumulative_counts(
        _build_window_histograms(daily_hist, days), ["report_date"]
    ).withColumn(
        "resolution_date",
        F.explode_outer(F.when(decides_percentile(quantile), window_dates)),
    )
    exact_hist = daily_hist.withColumnsRenamed({VALUE: "hours", WEIGHT: "cases"})
    is_percentile_bin = F.isnotnull("resolution_date")
    refined_hist = window_bins.join(
        exact_hist, ["resolution_date", "band"], "left"
    ).withColumns(
        {
            VALUE: F.coalesce("hours", VALUE),
            WEIGHT: F.when(is_percentile_bin, coalesce_zero("cases")).otherwise(
                F.col(WEIGHT)
            ),
        }
    )
    count_aggs = [
        F.sum(WEIGHT).alias("resolved_count"),
        F.max("on_time_count").alias("on_time_count"),
    ]
    return compute_histogram_percentiles(
        refined_hist, ["report_date"], {"p90_hours": quantile}, *count_aggs
    ).select(
        "report_date",
        "resolved_count",
        "on_time_count",
        safe_divide("on_time_count", "resolved_count").alias("on_time_rate"),
        "p90_hours",
    )


def resolution_curve(
    consultations: DataFrame, as_of: date, by: Sequence[str]
) -> DataFrame:
    """Estimate the share of consultations resolved, lost or still open by group and days waited.

    Percentiles over resolved consultations exclude stuck ones and so understate waiting times. This uses
    the Aalen-Johansen estimator instead, with open consultations right-censored at ``as_of``.
    Day 1 is the first 24 hours. Days with no closures are omitted because the shares do not change.
    """
    cutoff = utc_midnight(as_of)
    has_ended = has_valid_close_time() & (F.col("resolution_timestamp") <= cutoff)
    observed_until = F.when(has_ended, F.col("resolution_timestamp")).otherwise(cutoff)
    wait_micros = micros_between("consultation_timestamp", observed_until)
    # Only completed days count as observed for a censored (still open) consultation.
    last_day = F.when(
        has_ended, integer_divide(wait_micros - 1, MICROS_PER_DAY) + 1
    ).otherwise(integer_divide(wait_micros, MICROS_PER_DAY))
    exit_counts = (
        consultations.filter(
            (F.col("consultation_timestamp") < cutoff)
            & (F.col("is_stuck") | has_valid_close_time())
        )
        .groupBy(*by, last_day.alias("waiting_day"))
        .agg(
            F.count("*").alias("exits"),
            F.count_if(has_ended & F.col("is_resolved")).alias("resolved_count"),
            F.count_if(has_ended & F.col("is_closed_unresolved")).alias("lost_count"),
        )
    )
    day_window = Window.partitionBy(*by).orderBy("waiting_day")
    at_risk_count = F.sum("exits").over(
        Window.partitionBy(*by).orderBy(F.desc("waiting_day"))
    )
    event_count = F.col("resolved_count") + F.col("lost_count")
    previous_open_share = F.lag("open_share", 1, 1.0).over(day_window)
    return (
        exit_counts.withColumn("waiting_count", at_risk_count)
        .filter(event_count > 0)
        .withColumn(
            "open_share",
            F.product(1 - safe_divide(event_count, "waiting_count")).over(day_window),
        )
        .withColumn("share_per_case", previous_open_share / F.col("waiting_count"))
        .select(
            *by,
            "waiting_day",
            "waiting_count",
            "resolved_count",
            "lost_count",
            F.sum(F.col("share_per_case") * F.col("resolved_count"))
            .over(day_window)
            .alias("resolved_share"),
            F.sum(F.col("share_per_case") * F.col("lost_count"))
            .over(day_window)
            .alias("lost_share"),
            "open_share",
        )
    )


def approx_resolution_percentiles(
    consultations: DataFrame, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate the median and 90th percentile in one pass, per group and overall.

    An estimate's rank is off by at most ``rank_error`` times the group size. Each task shuffles one small
    sketch per group, and every estimate is a value present in the input.
    """
    hours = F.col("calendar_resolution_hours")
    quantiles = median_and_p90("hours")
    estimates = F.percentile_approx(
        hours, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        expand_for_grand_total(
            _filter_resolved_with_timestamps(consultations).select(*by, hours), by
        )
        .groupBy(IS_TOTAL, *by)
        .agg(
            F.count(hours).alias("measured_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _filter_resolved_with_timestamps(consultations: DataFrame) -> DataFrame:
    return consultations.filter(
        F.col("is_resolved")
        & F.isnotnull("consultation_timestamp")
        & F.isnotnull("resolution_timestamp")
    )


def _build_window_histograms(daily_hist: DataFrame, days: int) -> DataFrame:
    """Build the coarse histogram and on-time count for each window that ends on a day with a resolution."""
    on_time_weight = F.when(F.col(VALUE) <= rules.SLA_HOURS, F.col(WEIGHT)).otherwise(0)
    bin_aggs = [
        F.min(VALUE).alias(VALUE),
        F.sum(WEIGHT).alias(WEIGHT),
        F.sum("on_time").alias("on_time"),
    ]
    daily_bins = (
        daily_hist.withColumn("on_time", on_time_weight)
        .groupBy("resolution_date", "band")
        .agg(*bin_aggs)
    )
    window = Window.partitionBy("report_date")
    return (
        explode_trailing_windows(daily_bins, "resolution_date", days)
        .groupBy("report_date", "band")
        .agg(*bin_aggs, F.max("resolution_date").alias("last_day"))
        .withColumns(
            {
                "on_time_count": F.sum("on_time").over(window),
                "last_day": F.max("last_day").over(window),
            }
        )
        .filter(F.col("last_day") == F.col("report_date"))
    )
