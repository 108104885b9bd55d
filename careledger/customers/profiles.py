"""Customer profiles and account linking, with one row per customer account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.basics import coalesce_zero
from careledger.functions.money import sum_eur
from careledger.operators.components import connected_components
from careledger.operators.joins import lookup_join
from careledger.runtime.scratch import materialize


def customer_profile(orders: DataFrame, consultations: DataFrame) -> DataFrame:
    """Summarise each customer's latest country, orders, net revenue and consultations.

    Rows are pre-aggregated by customer and id, which deduplicates the ids and mitigates skew from hot customer keys.
    """
    timestamped_country = F.when(
        F.isnotnull("user_country"), F.struct("order_timestamp", "user_country")
    )
    order_stats = (
        orders.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max(timestamped_country)["user_country"].alias("user_country"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("order_count"),
            sum_eur(
                "order_net_revenue_eur", where=F.col("is_recognized_revenue")
            ).alias("net_revenue_eur"),
        )
    )
    consultation_stats = (
        consultations.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", "consultation_id")
        .agg(F.bool_or("is_stuck").alias("is_stuck"))
        .groupBy("customer_id")
        .agg(
            F.count("consultation_id").alias("consultation_count"),
            F.count_if(F.isnotnull("consultation_id") & F.col("is_stuck")).alias(
                "stuck_count"
            ),
        )
    )
    metrics = ("order_count", "net_revenue_eur", "consultation_count", "stuck_count")
    return order_stats.join(consultation_stats, "customer_id", "full").withColumns(
        {name: coalesce_zero(name) for name in metrics}
    )


def linked_customer_accounts(orders: DataFrame, consultations: DataFrame) -> DataFrame:
    """Group accounts into connected components, linking those that share an order.

    Each account on an order gets one edge to that order's minimum customer id, so the edge count
    is linear in the rows rather than quadratic. The group id is the group's minimum customer id.
    """
    order_customer_pairs = (
        orders.select("order_id", "customer_id")
        .union(consultations.select("order_id", "customer_id"))
        .filter(F.isnotnull("customer_id"))
    )
    distinct_pairs = materialize(order_customer_pairs.distinct(), "memberships")
    pairs_with_order = distinct_pairs.filter(F.isnotnull("order_id"))
    shared_orders = (
        pairs_with_order.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("first_account"), F.count("*").alias("accounts")
        )
        .filter(F.col("accounts") > 1)
    )
    edges = lookup_join(
        pairs_with_order,
        shared_orders,
        ["order_id"],
        "inner",
        spread_by=["customer_id"],
    )
    components = connected_components(
        edges.select("customer_id", "first_account")
    ).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    linked_accounts = lookup_join(
        components, group_sizes, ["group_id"], "inner", spread_by=["customer_id"]
    )
    return (
        distinct_pairs.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
