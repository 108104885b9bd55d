"""Orphan invoice events (those without a paid order): cause classification and order matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import case_when, coalesce_false, coalesce_zero
from careledger.functions.billing import canonical_id
from careledger.operators.joins import find_hot_keys, lookup_join, salted_join
from careledger.operators.ordered import running_total, with_running_values
from careledger.runtime.scratch import materialize

_PRICE_DAY_KEYS = ["currency", "amount", "day"]


def orphan_invoice_causes(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each invoice event whose order id does not match a paid order, with the cause.

    An id counts as mistyped if it matches a known id only after trimming spaces and normalizing case.
    The smallest matching id is suggested.
    """
    known_orders = (
        orders.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.bool_or("is_recognized_revenue").alias("is_paid"))
    )
    canonical_order_id = canonical_id("order_id").alias("canonical_id")
    id_lookup = known_orders.groupBy(canonical_order_id).agg(
        F.min("order_id").alias("meant_id")
    )
    salt_columns = ["invoice_id", "invoice_date"]
    orphans = lookup_join(
        invoices, known_orders, ["order_id"], spread_by=salt_columns
    ).filter(~coalesce_false("is_paid"))
    hot_keys = find_hot_keys(invoices.select(canonical_order_id), ["canonical_id"])
    enriched_orphans = salted_join(
        orphans.select("*", canonical_order_id),
        id_lookup,
        ["canonical_id"],
        "left",
        hot_keys,
        spread_by=salt_columns,
    )
    cause = case_when(
        [
            (F.isnull("order_id"), "no_order_id"),
            (F.isnotnull("is_paid"), "order_unpaid"),
            (F.isnotnull("meant_id"), "mistyped_id"),
        ],
        "unknown_order",
    )
    return enriched_orphans.select(
        "invoice_id",
        "order_id",
        "invoice_date",
        F.col("invoice_refund_date").alias("refund_date"),
        F.col("invoice_net_revenue_eur").alias("net_eur"),
        cause.alias("cause"),
        F.when(F.isnull("is_paid"), F.col("meant_id")).alias("suggested_order_id"),
    )


def orphan_invoice_matching(
    orders: DataFrame, invoices: DataFrame, max_lag_days: int = rules.INVOICE_GRACE_DAYS
) -> DataFrame:
    """Match orphan invoices one-to-one with uninvoiced paid orders.

    A match requires the same currency and amount, and an invoice date 0 to ``max_lag_days`` days after
    the payment. Matches are accepted greedily, ordered by lag, then order id, then invoice id.

    Most orders share a few list prices, so enumerating all eligible pairs would be quadratic. However,
    orders with the same price and day are interchangeable, as are invoices, and greedy matching consumes
    each such group in id order. The group sizes alone therefore determine the day and row number of each
    order's invoice, which an equi-join on those values then retrieves.
    """
    candidates = materialize(_find_unmatched_records(orders, invoices), "unclaimed")
    group_keys = ["is_order", *_PRICE_DAY_KEYS]
    hot_keys = find_hot_keys(candidates, group_keys)
    ranked = with_running_values(
        candidates, group_keys, ["id"], hot_keys, place=running_total(F.lit(1))
    )
    plan = _plan_greedy_matching(candidates, max_lag_days).withColumn(
        "is_order", F.lit(True)
    )
    orders_with_plan = salted_join(
        ranked.filter("is_order"), plan, group_keys, "inner", hot_keys, spread_by=["id"]
    )
    invoice_position = case_when(
        (
            F.col("place") <= F.col(f"orders_served_{lag}"),
            F.struct(
                F.lit(lag).alias("lag"),
                (F.col("place") + F.col(f"shift_{lag}")).alias("place"),
            ),
        )
        for lag in range(max_lag_days + 1)
    )
    assignments = orders_with_plan.withColumn("turn", invoice_position).select(
        F.col("id").alias("order_id"),
        "currency",
        "amount",
        F.col("day").alias("paid_date"),
        F.date_add("day", F.col("turn.lag")).alias("day"),
        F.col("turn.lag").cast("long").alias("lag_days"),
        "turn.place",
    )
    return assignments.join(
        ranked.filter(~F.col("is_order")), [*_PRICE_DAY_KEYS, "place"]
    ).select(
        "order_id",
        F.col("id").alias("invoice_id"),
        "currency",
        "amount",
        "paid_date",
        F.col("day").alias("invoice_date"),
        "lag_days",
    )


def _find_unmatched_records(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return uninvoiced orders and invoices with no known order, dropping ids with conflicting prices or dates."""
    paid_orders = orders.select(
        "order_id", "order_currency", "order_amount", "order_paid_date"
    ).dropna()
    uninvoiced_orders = lookup_join(
        paid_orders, invoices.select("order_id").distinct(), ["order_id"], "left_anti"
    )
    orphans = lookup_join(
        invoices.filter(F.col("invoice_gross_amount") > 0),
        orders.select("order_id").distinct(),
        ["order_id"],
        "left_anti",
        spread_by=["invoice_id"],
    ).select("invoice_id", "invoice_currency", "invoice_gross_amount", "invoice_date")
    columns = ["id", *_PRICE_DAY_KEYS, "is_order"]
    combined = (
        uninvoiced_orders.select("*", F.lit(True))
        .toDF(*columns)
        .union(orphans.dropna().select("*", F.lit(False)))
    )
    match_key = F.struct(*_PRICE_DAY_KEYS)
    return (
        combined.groupBy("is_order", "id")
        .agg(F.min(match_key).alias("terms"), F.max(match_key).alias("other_terms"))
        .filter(F.col("terms") == F.col("other_terms"))
        .select("is_order", "id", "terms.*")
    )


def _plan_greedy_matching(candidates: DataFrame, max_lag_days: int) -> DataFrame:
    """Simulate greedy matching on the group sizes, in increasing order of lag.

    For each price and day, ``orders_served_L`` is the cumulative number of orders matched through lag L.
    ``shift_L`` is the offset from the row number of an order matched at that lag to that of its invoice.
    """
    price_window = Window.partitionBy("currency", "amount").orderBy(F.unix_date("day"))

    def sum_at_offset(days: int, value: Column) -> Column:
        return coalesce_zero(F.sum(value).over(price_window.rangeBetween(days, days)))

    plan = candidates.groupBy(*_PRICE_DAY_KEYS).agg(
        F.count_if("is_order").alias("orders"),
        F.count_if(~F.col("is_order")).alias("invoices"),
        F.lit(0).alias("orders_served"),
        F.lit(0).alias("invoices_served"),
    )
    for lag in range(max_lag_days + 1):
        remaining_orders = F.col("orders") - F.col("orders_served")
        remaining_invoices = sum_at_offset(
            lag, F.col("invoices") - F.col("invoices_served")
        )
        plan = plan.withColumns(
            {
                "pairs": F.least(remaining_orders, remaining_invoices),
                f"shift_{lag}": sum_at_offset(lag, F.col("invoices_served"))
                - F.col("orders_served"),
            }
        )
        plan = plan.withColumns(
            {
                "orders_served": F.col("orders_served") + F.col("pairs"),
                f"orders_served_{lag}": F.col("orders_served") + F.col("pairs"),
                "invoices_served": F.col("invoices_served")
                + sum_at_offset(-lag, F.col("pairs")),
            }
        )
    return plan
