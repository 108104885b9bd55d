"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by customer sorts all of the catch-all customer's rows in a single task, so only
non-skewed keys use a plain window. Hot-key rows are range-partitioned evenly by (key, order) and windowed
within each range. When a key spans several ranges, the prefix aggregate of its earlier ranges is merged in.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.basics import ColumnOrName, as_column, coalesce_zero
from careledger.operators.joins import null_safe_join, union_tables
from careledger.runtime.scratch import materialize
from careledger.runtime.sizing import is_broadcastable, get_shuffle_partitions

_RANGE_ID = "_range"

# A function taking rows, keys, order and named ``RunningAggregate`` outputs, such as ``with_running_in_ranges``.
AddRunningValues = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over ordered rows. Create one with the factory functions below."""

    value: Column
    accumulate: Callable[[Column], Column]
    """The window aggregate function."""
    summarize: Callable[[Column, Column], Column]
    """Computes a range's partial aggregate from each row's value and sort key."""
    resume: Callable[[Column, Column], Column]
    """Merges the prefix aggregate of earlier ranges with the running value in the current range."""
    last_row: int = Window.currentRow


def running_total(value: ColumnOrName) -> RunningAggregate:
    """Build a cumulative sum up to and including the current row, treating null as 0."""
    return RunningAggregate(
        coalesce_zero(value),
        F.sum,
        lambda values, _: F.sum(values),
        lambda prefix, current: coalesce_zero(prefix) + current,
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a cumulative maximum up to and including the current row."""
    return RunningAggregate(
        as_column(value), F.max, lambda values, _: F.max(values), F.greatest
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value),
        lambda values: F.last(values, ignorenulls=True),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        lambda prefix, current: F.coalesce(current, prefix),
        last_row=-1,
    )


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: DataFrame | None,
    **outputs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, in ascending ``order`` with nulls first. Ties are ordered arbitrarily.

    ``hot_keys`` comes from ``find_hot_keys``, which is cheapest to run on the source table of ``rows``.
    """
    return union_tables(
        *[
            add_running(subset, keys, order, **outputs)
            for subset, add_running in split_by_hot_keys(rows, keys, hot_keys)
        ]
    )


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> list[tuple[DataFrame, AddRunningValues]]:
    """Split rows into non-skewed and hot-key subsets, each paired with the function that adds its running aggregates.

    For multiple passes over the same keys, split once so that the non-skewed rows are shuffled only once.
    """
    if hot_keys is None:
        return [(rows, _with_running_values_single_window)]
    return [
        (
            null_safe_join(rows, F.broadcast(hot_keys), keys, "left_anti"),
            _with_running_values_single_window,
        ),
        (
            null_safe_join(rows, F.broadcast(hot_keys), keys, "left_semi"),
            with_running_in_ranges,
        ),
    ]


def with_running_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_values``, but treat every key as hot. Without keys, all rows form one sequence."""
    if is_broadcastable(rows):
        return _with_running_values_single_window(rows, keys, order, **outputs)

    partitioned = _assign_range_partitions(rows, [*keys, *order])
    # Safe to broadcast: there is at most one prefix per range boundary, so the shuffle partition count bounds the size.
    prefixes = F.broadcast(_compute_range_prefixes(partitioned, keys, order, outputs))
    one_range_per_task = partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _RANGE_ID
    )
    within_range = _with_running_values_single_window(
        one_range_per_task, [_RANGE_ID, *keys], order, **outputs
    )
    merged_cols = [
        output.resume(F.col(f"_past_{name}"), F.col(name)).alias(name)
        for name, output in outputs.items()
    ]
    return null_safe_join(within_range, prefixes, [_RANGE_ID, *keys], "left").select(
        *rows.columns, *merged_cols
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    hot_keys: DataFrame | None,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    With ``forward``, match the earliest right row strictly after it. Timestamp ties resolve to the right row
    with the greatest non-key values. Null keys and timestamps never match. The inputs are unioned and sorted
    by time, so no candidate pairs are generated. ``hot_keys`` are the hot keys of both inputs combined.
    """
    sign = -1 if forward else 1
    value_cols = [name for name in right.columns if name not in keys]

    def build_sort_columns(time_col: str, sorts_last: bool) -> list[Column]:
        return [
            (sign * F.unix_micros(time_col)).alias("_time"),
            F.lit(sorts_last).alias("_goes_last"),
        ]

    right_rows = right.dropna(subset=[*keys, right_time_col]).select(
        *keys,
        *build_sort_columns(right_time_col, forward),
        F.struct(*value_cols).alias("_mark"),
    )
    merged = union_tables(
        left.select("*", *build_sort_columns(left_time_col, not forward)), right_rows
    )
    matched = with_running_values(
        merged,
        keys,
        ["_time", "_goes_last", "_mark"],
        hot_keys,
        _match=previous_non_null("_mark"),
    )
    return matched.filter(F.col("_mark").isNull()).select(*left.columns, "_match.*")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so few rows are shuffled even for a hot key.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def _with_running_values_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: RunningAggregate,
) -> DataFrame:
    window = Window.partitionBy(*keys or [F.lit(0)]).orderBy(*order)
    running_cols = {
        name: output.accumulate(output.value).over(
            window.rowsBetween(Window.unboundedPreceding, output.last_row)
        )
        for name, output in outputs.items()
    }
    return rows.withColumns(running_cols)


def _assign_range_partitions(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by the sort columns and add the range id.

    The input partition id breaks ties, so even duplicate rows can be split. Range boundaries are sampled
    and can differ between evaluations, so the result is materialized.
    """
    partitioned = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_columns, "_origin"
    )
    return materialize(
        partitioned.select(*rows.columns, F.spark_partition_id().alias(_RANGE_ID)),
        "ranges",
    )


def _compute_range_prefixes(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each range that continues a key, compute the aggregate over that key's preceding ranges."""
    if keys:
        # Only the last key of a range can continue into the next, so there is one candidate per range.
        last_keys = (
            partitioned.groupBy(_RANGE_ID)
            .agg(F.max(F.struct(*keys)).alias("last"))
            .select("last.*")
        )
        partitioned = null_safe_join(
            partitioned, F.broadcast(last_keys), keys, "left_semi"
        )
    sort_key = F.struct(*order)
    partial_aggregates = partitioned.groupBy(_RANGE_ID, *keys).agg(
        *[
            output.summarize(output.value, sort_key).alias(name)
            for name, output in outputs.items()
        ]
    )
    preceding_window = (
        Window.partitionBy(*keys or [F.lit(0)])
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        output.accumulate(F.col(name)).over(preceding_window).alias(f"_past_{name}")
        for name, output in outputs.items()
    ]
    has_prefix = (F.count("*").over(preceding_window) > 0).alias("_continues")
    return (
        partial_aggregates.select(_RANGE_ID, *keys, *prefix_cols, has_prefix)
        .filter("_continues")
        .drop("_continues")
    )
