"""Grand totals, subtotals and shares computed from pre-aggregated rows.

``rollup`` and ``cube`` duplicate every input row once per grouping level. Aggregating first and
duplicating the few resulting rows gives the same result at a fraction of the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from careledger.functions.basics import coalesce_zero, safe_divide

IS_TOTAL = "is_total"


def expand_for_grand_total(aggregated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit each row once for its own group and once, with ``by`` set to null, for the grand total.

    Group the result by ``is_total`` and ``by``. An all-null placeholder row ensures that the total
    exists even for empty input; aggregates other than ``count(*)`` ignore that row.
    """
    levels = F.array(F.lit(False), F.lit(True)) if by else F.array(F.lit(True))
    expanded = aggregated.withColumn(IS_TOTAL, F.explode(levels))
    expanded = expanded.withColumns(
        {name: F.when(~F.col(IS_TOTAL), F.col(name)) for name in by}
    )
    empty_total = aggregated.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias(IS_TOTAL)
    )
    return expanded.unionByName(empty_total, allowMissingColumns=True)


def counts_with_total(
    df: DataFrame, by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the rows that meet each condition per group, plus a grand total row flagged by ``is_total``."""
    aggregated = df.groupBy(*by).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return sums_with_total(aggregated, by, *conditions)


def sums_with_total(
    aggregated: DataFrame, by: Sequence[str], *count_cols: str
) -> DataFrame:
    """Sum ``count_cols`` per group, plus a grand total row flagged by ``is_total``."""
    return (
        expand_for_grand_total(aggregated, by)
        .groupBy(IS_TOTAL, *by)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in count_cols])
    )


def aggregate_window(within: Sequence[str] = ()) -> WindowSpec:
    """Return a window over aggregated rows, partitioned by ``within`` or global if it is empty.

    Each window partition runs in a single task, so use it only for low-cardinality data such as categories or dates.
    """
    return Window.partitionBy(*within or [F.lit(0)])


def with_share(
    aggregated: DataFrame, measure: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of a measure, either in its small ``within`` group or across a table of any size."""
    total = (
        F.sum(measure).over(aggregate_window(within))
        if within
        else aggregated.agg(F.sum(measure)).scalar()
    )
    return aggregated.withColumn(output_col, safe_divide(measure, total))


def explode_trailing_windows(
    daily: DataFrame, date_col: str, window_days: int
) -> DataFrame:
    """Emit each daily row once for every ``report_date`` whose trailing window includes its date."""
    return daily.withColumn(
        "report_date",
        F.explode(F.sequence(date_col, F.date_add(date_col, window_days - 1))),
    )
