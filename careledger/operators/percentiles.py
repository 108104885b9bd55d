"""Exact percentiles from value counts.

Spark's ``percentile`` keeps all of a group's distinct values in one task's heap. This module counts
values with a regular aggregate, which shuffles by group *and* value, and computes percentiles
from the cumulative counts of the resulting histogram.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.basics import coalesce_zero
from careledger.operators.joins import null_safe_lookup
from careledger.operators.ordered import running_total, with_running_in_ranges
from careledger.operators.totals import IS_TOTAL, expand_for_grand_total
from careledger.runtime.scratch import materialize

VALUE = "_value"
WEIGHT = "_weight"

# Resolution of the log-scale bins. Affects only performance.
BINS_PER_LOG_UNIT = 3


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    row_weight: Column | int = 1,
    **conditions: Column,
) -> DataFrame:
    """Count each value per group, along with the rows that meet any additional conditions.

    Each row is counted ``row_weight`` times. Null values get an entry with weight 0, so groups without
    measurements stay in the result.
    """
    count_conditions = {WEIGHT: F.isnotnull(VALUE), **conditions}
    counts = [
        F.sum(F.when(condition, row_weight).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]
    return df.withColumn(VALUE, value).groupBy(*keys, VALUE).agg(*counts)


def merge_histograms(
    histogram_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll a histogram up to coarser groups by summing its weights and ``count_cols``."""
    return histogram_df.groupBy(*keys, VALUE).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in (WEIGHT, *count_cols)]
    )


def compute_histogram_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    *aggregates: Column,
    continuous: bool = False,
) -> DataFrame:
    """Return one row per histogram group, with ``aggregates`` followed by the named percentiles.

    Percentile p is linearly interpolated at position p * (n - 1) of the n sorted values. Durations in whole
    days or hundredths of an hour have a cardinality bounded by the date range, not by the row count.
    For values with unbounded cardinality, pass ``continuous`` to distribute large histograms across tasks.
    """
    if continuous:
        histogram_df = materialize(histogram_df, "histogram")
        group_sizes = histogram_df.groupBy(*keys).agg(F.sum(WEIGHT).alias("_size"))
        cumulative = with_running_in_ranges(
            histogram_df, keys, [VALUE], _through=running_total(WEIGHT)
        )
        ranked = null_safe_lookup(cumulative, group_sizes, keys, spread_by=[VALUE])
    else:
        ranked = with_cumulative_counts(histogram_df, keys)
    percentiles = [
        _interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(*aggregates, *percentiles)


def percentiles_with_total(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    count_col: str,
    fractions: Mapping[str, float],
    **conditions: Column,
) -> DataFrame:
    """Compute the non-null count and percentiles per group, plus a grand total row flagged by ``is_total``.

    Rows that meet any additional conditions are counted in the same pass.
    """
    keys = [IS_TOTAL, *by]
    histogram_df = merge_histograms(
        expand_for_grand_total(histogram(df, by, value, **conditions), by),
        keys,
        list(conditions),
    )
    counts = [F.sum(name).alias(name) for name in conditions]
    return compute_histogram_percentiles(
        histogram_df, keys, fractions, F.sum(WEIGHT).alias(count_col), *counts
    )


def with_cumulative_counts(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the inclusive cumulative count and the group size to each histogram row."""
    window = Window.partitionBy(*keys).orderBy(VALUE)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "_through": F.sum(WEIGHT).over(cumulative_window),
            "_size": F.sum(WEIGHT).over(group_window),
        }
    )


def value_bin() -> Column:
    """Return a histogram value's coarse log-scale bin, used to locate a percentile before sorting values."""
    return F.floor(F.signum(VALUE) * F.log1p(F.abs(VALUE)) * BINS_PER_LOG_UNIT)


def decides_percentile(fraction: float) -> Column:
    """Return whether a row from ``with_cumulative_counts`` holds one of the percentile's interpolation endpoints."""
    position = _percentile_position(fraction)
    return _contains_index(F.floor(position)) | _contains_index(F.ceil(position))


def _percentile_position(fraction: float) -> Column:
    return (F.col("_size") - 1) * fraction


def _contains_index(index: Column) -> Column:
    return (F.col("_through") - F.col(WEIGHT) <= index) & (index < F.col("_through"))


def _interpolate_percentile(fraction: float) -> Column:
    position = _percentile_position(fraction)
    value = F.col(VALUE).cast("double")
    lower = F.max(F.when(_contains_index(F.floor(position)), value))
    upper = F.max(F.when(_contains_index(F.ceil(position)), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))
