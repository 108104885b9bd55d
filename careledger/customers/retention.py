"""Customer retention and churn. The functions take the modelled orders and consultations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import coalesce_false, safe_divide
from careledger.functions.clock import month_start, add_hours, utc_midnight
from careledger.functions.desk import contact_level
from careledger.functions.money import sum_eur
from careledger.models.operations import consultations_per_order
from careledger.operators.joins import find_hot_keys, salted_join
from careledger.operators.ordered import asof_join

# A subscriber who places no order for this many days is considered churned.
CHURN_DAYS = 90


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and net revenue by first-order month and months since."""
    customer_months = (
        orders.filter(F.isnotnull("customer_id") & F.isnotnull("order_timestamp"))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            sum_eur(
                "order_net_revenue_eur", where=F.col("is_recognized_revenue")
            ).alias("net_eur")
        )
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_activity = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_eur("net_eur").alias("net_revenue_eur"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohort_activity.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        safe_divide("active_customers", "cohort_size").alias("retention_rate"),
        "net_revenue_eur",
    )


def repeat_contact_outcomes(
    orders: DataFrame, consultations: DataFrame, placed_before: date
) -> DataFrame:
    """Compute refund and churn rates of subscription orders by consultation count.

    The top contact level includes all higher counts. An order is churned if its customer does not reorder
    within ``CHURN_DAYS``, so the data must extend at least that many days past ``placed_before``.
    """
    subscriptions = (
        orders.filter(F.col("product_name").isin(*rules.SUBSCRIPTION_PRODUCTS))
        .filter(F.col("order_timestamp") < utc_midnight(placed_before))
        .select("order_id", "customer_id", "order_timestamp")
        .dropna()
        .distinct()
    )
    reorders = orders.select(
        "customer_id", F.col("order_timestamp").alias("next_order_at")
    )
    customer_hot_keys = find_hot_keys(orders, ["customer_id"])
    with_next_order = asof_join(
        subscriptions,
        reorders,
        ["customer_id"],
        "order_timestamp",
        "next_order_at",
        customer_hot_keys,
        forward=True,
    )

    refunded = orders.filter(F.col("order_refund_amount") > 0).select(
        "order_id", F.lit(True).alias("is_refunded")
    )
    order_stats = consultations_per_order(consultations).join(
        refunded.distinct(), "order_id", "full"
    )
    order_hot_keys = find_hot_keys(orders, ["order_id"])
    is_retained = coalesce_false(
        F.col("next_order_at") <= add_hours("order_timestamp", CHURN_DAYS * 24)
    )
    return (
        salted_join(
            with_next_order,
            order_stats,
            ["order_id"],
            "left",
            order_hot_keys,
            spread_by=["order_timestamp"],
        )
        .groupBy(contact_level("order_consultation_count").alias("contact_level"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("is_refunded").alias("refunded_orders"),
            F.count_if(~is_retained).alias("churned_orders"),
        )
        .withColumn("refund_rate", safe_divide("refunded_orders", "order_count"))
        .withColumn("churn_rate", safe_divide("churned_orders", "order_count"))
    )
