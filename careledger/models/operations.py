"""Operations marts at consultation grain and assignee grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.basics import safe_divide
from careledger.functions.desk import is_repeat_contact, resolved_hours
from careledger.models.intermediate import int_consultations
from careledger.operators.joins import (
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_join_chain,
    salted_join,
    union_tables,
)
from careledger.operators.percentiles import histogram, compute_histogram_percentiles
from careledger.runtime.scratch import materialize
from careledger.runtime.sizing import is_broadcastable

# Columns the mart selects from each side of the join.
CONSULTATION_COLUMNS = (
    "consultation_id",
    "customer_id",
    "consultation_timestamp",
    "consultation_date",
    "consultation_month",
    "assignee",
    "consultation_type",
    "lifecycle_stage",
    "resolution_timestamp",
    "resolution_date",
    "current_status",
    "status_category",
    "is_resolved",
    "is_stuck",
    "is_closed_unresolved",
    "is_sla_breached",
    "has_linked_order",
    "calendar_resolution_hours",
    "sla_bucket",
)
ORDER_COLUMNS = (
    "product_name",
    "order_status",
    "order_date",
    "order_revenue_date",
    "order_revenue_month",
    "days_to_payment",
    "days_to_payment_bucket",
    "is_recognized_revenue",
    "order_amount_eur",
    "order_net_revenue_eur",
    "order_refund_amount_eur",
)


def linked_consultations(consultations_df: DataFrame) -> DataFrame:
    """Return consultations with a non-null ``order_id``, whether or not that order exists."""
    return consultations_df.filter(F.col("order_id").isNotNull())


def consultations_per_order(
    consultations_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count non-null consultation IDs per referenced order and compute any ``extra_aggs``."""
    consultation_count = F.count("consultation_id").alias("order_consultation_count")
    return (
        linked_consultations(consultations_df)
        .groupBy("order_id")
        .agg(consultation_count, *extra_aggs)
    )


def join_order_details(
    consultations_df: DataFrame, orders_df: DataFrame | None = None
) -> DataFrame:
    """Add the per-order consultation count to each consultation, or null if it has no ``order_id``.

    If ``orders_df`` is given, also join its columns, producing one row per match. ``order_id`` then holds the
    matched order's ID and ``linked_order_id`` holds the original foreign key. Counts are joined to orders first,
    so the wide consultation rows are shuffled only once, and rows with a null join key skip the shuffle.
    """
    if is_broadcastable(consultations_df):
        lookup_df = consultations_per_order(consultations_df)
        hot_left = None
        joined_df = consultations_df
        null_key_dfs = []
    else:
        counts_df = materialize(
            consultations_per_order(consultations_df, F.count("*").alias("rows")),
            "contacts",
        )
        lookup_df = counts_df.drop("rows")
        hot_left = find_hot_keys_from_counts(counts_df, ["order_id"], "rows")
        joined_df = linked_consultations(consultations_df)
        null_key_dfs = [consultations_df.filter(F.isnull("order_id"))]
    lookup_dfs = [lookup_df]
    hot_right = None
    renames = {}
    if orders_df is not None:
        hot_right = find_hot_keys(orders_df, ["order_id"])
        renames = {"order_id": "linked_order_id", "found_order_id": "order_id"}
        lookup_dfs.append(orders_df.withColumn("found_order_id", F.col("order_id")))
    if hot_right is None:
        joined_df = salted_join_chain(
            joined_df, lookup_dfs, "order_id", hot_left, spread_by=["consultation_id"]
        )
    else:
        lookup_df = salted_join(*lookup_dfs, ["order_id"], "left", hot_right=hot_right)
        joined_df = salted_join(
            joined_df,
            lookup_df,
            ["order_id"],
            "left",
            hot_left,
            hot_right,
            spread_by=["consultation_id"],
        )
    return union_tables(joined_df, *null_key_dfs).withColumnsRenamed(renames)


def mart_ops_kpis(
    consultations_df: DataFrame,
    orders_df: DataFrame,
    show_link: bool = False,
    staged: bool = False,
) -> DataFrame:
    """Return every consultation with its SLA flags, order attributes and repeat-contact flag.

    ``order_id`` is the matched order's ID, so a reference to an unknown order has a null ID but a non-null
    count. Duplicate order rows fan out their consultations. Order amounts repeat per consultation, so compute
    order KPIs from the orders table. ``show_link`` adds the original foreign key as ``linked_order_id``.

    Set ``staged`` when passing staging consultations to apply business rules after the join. This shuffles less
    data when building the full mart, but more when a report needs only a few of its flags.
    """
    joined_df = join_order_details(
        consultations_df, orders_df.select("order_id", *ORDER_COLUMNS)
    )
    if staged:
        order_cols = ["linked_order_id", "order_consultation_count", *ORDER_COLUMNS]
        joined_df = int_consultations(
            joined_df.select(*order_cols, *consultations_df.columns),
            link="linked_order_id",
        )
    return joined_df.select(
        *CONSULTATION_COLUMNS,
        "order_consultation_count",
        is_repeat_contact("order_consultation_count").alias("is_repeat_contact_order"),
        "order_id",
        *ORDER_COLUMNS,
        *(["linked_order_id"] if show_link else []),
    )


def mart_assignee_load(
    consultations_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute workload, resolution rate, stuck rate and median resolution hours by assignee and ``group_cols``."""
    keys = ["assignee", *group_cols]
    count_conditions = {
        "total_load": F.col("consultation_id").isNotNull(),
        "resolved_count": F.col("is_resolved"),
        "stuck_count": F.col("is_stuck"),
    }
    histogram_df = histogram(
        consultations_df, keys, resolved_hours(), **count_conditions
    )
    workload_df = compute_histogram_percentiles(
        histogram_df,
        keys,
        {"median_hours": 0.5},
        *[F.sum(name).alias(name) for name in count_conditions],
    )
    return workload_df.select(
        *keys,
        *count_conditions,
        safe_divide("resolved_count", "total_load").alias("resolution_rate"),
        safe_divide("stuck_count", "total_load").alias("stuck_rate"),
        "median_hours",
    )
