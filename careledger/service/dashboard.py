"""Precomputed tables behind the operations dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.desk import resolved_hours
from careledger.kpis.measures import get_count_conditions, median_and_p90, rate
from careledger.operators.joins import lookup_join, null_safe_lookup, union_tables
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
from careledger.operators.totals import explode_trailing_windows
from careledger.runtime.scratch import materialize

CUBE_DIMENSIONS = ("consultation_month", "lifecycle_stage", "product_name")

# 2**15 registers: at most 32 kB per day, for a standard error of about 0.6 percent.
SKETCH_PRECISION = 15


def ops_kpi_cube(
    consultations: DataFrame,
    orders: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
) -> DataFrame:
    """Compute the operations mart KPIs for every combination of the dimensions, including subtotals.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with the first dimension most significant.
    Percentiles are not additive but histograms are, so the input is scanned once into a finest-grain histogram.
    Subtotals use its coarse bins and fetch exact durations only for the bins that contain a percentile.
    Where the mart's join would duplicate a consultation for each matching order row, it is weighted instead.
    """
    order_dimensions = [
        name for name in dimensions if name not in consultations.columns
    ]
    order_row_counts = orders.groupBy("order_id", *order_dimensions).agg(
        F.count("*").alias("listings")
    )
    joined = lookup_join(
        consultations,
        order_row_counts,
        ["order_id"],
        spread_by=["calendar_resolution_hours"],
    )
    count_conditions = get_count_conditions(
        "total_consultations", "resolved_count", "stuck_count", "breached_count"
    )
    sums = [F.sum(name).alias(name) for name in count_conditions]
    keys = ["rolled_up", *dimensions]
    quantiles = median_and_p90("hours")

    def aggregate_by_bin(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return df.groupBy(*by, "band").agg(
            F.min(VALUE).alias(VALUE), F.sum(WEIGHT).alias(WEIGHT), *sums
        )

    base_hist = histogram(
        joined,
        dimensions,
        resolved_hours(),
        F.coalesce("listings", F.lit(1)),
        **count_conditions,
    )
    base_hist = materialize(base_hist.withColumn("band", value_bin()), "durations")
    bins = with_cumulative_counts(
        aggregate_by_bin(
            _expand_grouping_sets(aggregate_by_bin(base_hist, dimensions), dimensions),
            keys,
        ),
        keys,
    )
    bins = materialize(
        bins.withColumn(
            "decides", F.greatest(*map(decides_percentile, quantiles.values()))
        ),
        "bands",
    )
    durations = _expand_grouping_sets(
        base_hist.select(*dimensions, "band", VALUE, WEIGHT), dimensions
    )
    percentile_bins = bins.filter("decides").select(*keys, "band")
    exact_hist = merge_histograms(
        null_safe_lookup(
            durations, percentile_bins, percentile_bins.columns, "left_semi", [VALUE]
        ),
        keys,
    )
    refined_hist = union_tables(
        bins.withColumn(WEIGHT, F.when(F.col("decides"), 0).otherwise(F.col(WEIGHT))),
        exact_hist,
    )
    return compute_histogram_percentiles(refined_hist, keys, quantiles, *sums).select(
        *keys,
        *count_conditions,
        rate("consultation_resolution_rate").alias("resolution_rate"),
        rate("stuck_queue_rate").alias("stuck_rate"),
        rate("sla_breach_rate").alias("breach_rate"),
        *quantiles,
    )


def daily_contact_sketches(consultations: DataFrame) -> DataFrame:
    """Compute the daily contact count for known customers and a HyperLogLog sketch of their IDs."""
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION)
    return (
        consultations.filter(
            F.isnotnull("customer_id") & F.isnotnull("consultation_timestamp")
        )
        .groupBy("consultation_date")
        .agg(F.count("*").alias("contact_count"), customer_sketch.alias("customers"))
    )


def estimate_rolling_customers(sketches: DataFrame, days: int) -> DataFrame:
    """Compute the trailing-window contact count and approximate distinct customers for each day with a sketch."""
    return (
        explode_trailing_windows(sketches, "consultation_date", days)
        .groupBy("report_date")
        .agg(
            F.sum("contact_count").alias("contact_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.max("consultation_date").alias("latest_day"),
        )
        .filter(F.col("latest_day") == F.col("report_date"))
        .drop("latest_day")
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row for every ``rolled_up`` grouping ID, setting the rolled-up dimensions to null."""
    expanded = df.withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    in_grouping_set = {
        name: F.getbit("rolled_up", F.lit(bit)) == 0
        for bit, name in enumerate(reversed(dimensions))
    }
    return expanded.withColumns(
        {
            name: F.when(condition, F.col(name))
            for name, condition in in_grouping_set.items()
        }
    )
