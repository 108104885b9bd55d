"""Month-end close reports. The functions take the modelled orders and invoice events."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import band_label, coalesce_zero
from careledger.functions.clock import days_between, month_start
from careledger.functions.money import sum_eur
from careledger.models.reconciliation import filter_recognized_orders
from careledger.operators.joins import lookup_join
from careledger.operators.totals import aggregate_window

# Daily net revenue is downcast before multiplying by the FX rate, so the product keeps all 8 decimal places.
_DAILY_NET_TYPE = "decimal(27,2)"
_REVALUED_AMOUNT_TYPE = "decimal(37,8)"


def month_end_revenue_comparison(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare net EUR revenue between orders and invoices, using each system's own booking month."""
    is_order = F.col("is_order")
    return (
        _union_bookings(orders, invoices)
        .groupBy("revenue_month")
        .agg(
            F.count_if(is_order).alias("order_count"),
            F.count_if(~is_order).alias("invoice_count"),
            sum_eur("net_eur", where=is_order).alias("order_net_eur"),
            sum_eur("net_eur", where=~is_order).alias("invoice_net_eur"),
        )
        .withColumn("difference_eur", F.col("order_net_eur") - F.col("invoice_net_eur"))
    )


def month_end_revenue_bridge(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Split each month's difference into uninvoiced orders, orphan invoices, timing and mismatches.

    Timing differences net to zero across an order's months and need no correction.
    """
    is_order = F.col("is_order")
    order_months = (
        _union_bookings(orders, invoices)
        .groupBy("order_id", "revenue_month")
        .agg(
            F.bool_or(is_order).alias("is_paid"),
            F.bool_or(~is_order).alias("is_billed"),
            sum_eur("net_eur", where=is_order).alias("earned"),
            sum_eur("net_eur", where=~is_order).alias("billed"),
        )
    )
    # Aggregation leaves one row per order and month, so window partitions stay small even for hot keys.
    order_window = Window.partitionBy("order_id")
    difference = F.col("earned") - F.col("billed")
    in_both_systems = (
        F.isnotnull("order_id")
        & F.max("is_paid").over(order_window)
        & F.max("is_billed").over(order_window)
    )
    classified = order_months.withColumns(
        {
            "in_both": in_both_systems,
            "evens_out": F.sum(difference).over(order_window) == 0,
        }
    )
    in_both_systems = F.col("in_both")
    nets_to_zero = F.col("evens_out")
    return classified.groupBy("revenue_month").agg(
        sum_eur(difference).alias("difference_eur"),
        sum_eur("earned", where=~in_both_systems).alias("uninvoiced_eur"),
        sum_eur(-F.col("billed"), where=~in_both_systems).alias("orphan_eur"),
        sum_eur(difference, where=in_both_systems & nets_to_zero).alias("timing_eur"),
        sum_eur(difference, where=in_both_systems & ~nets_to_zero).alias(
            "mismatch_eur"
        ),
    )


def refund_period_restatement(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reallocate each order's refund from its payment month to the month of its latest refund event.

    The order system has no refund dates, so it books refunds against periods that are already closed.
    """
    refund_months = (
        invoices.dropna(subset=["order_id", "invoice_refund_date"])
        .groupBy("order_id")
        .agg(month_start(F.max("invoice_refund_date")).alias("refund_month"))
    )
    paid_orders = filter_recognized_orders(orders).filter(
        F.isnotnull("order_net_revenue")
    )
    needs_restatement = (F.col("order_refund_amount") != 0) & (
        F.col("refund_month") != F.col("order_revenue_month")
    )
    period_totals = (
        lookup_join(paid_orders, refund_months, ["order_id"])
        .groupBy(
            "order_revenue_month",
            F.when(needs_restatement, F.col("refund_month")).alias("moved_to"),
        )
        .agg(
            F.sum("order_net_revenue_eur").alias("net"),
            F.sum("order_refund_amount_eur").alias("refund"),
        )
    )
    is_restated = F.isnotnull("moved_to")
    is_inflow = F.col("end") == 1
    return (
        period_totals.select(
            "*",
            F.posexplode(F.array("order_revenue_month", "moved_to")).alias(
                "end", "revenue_month"
            ),
        )
        .filter(F.isnotnull("revenue_month"))
        .groupBy("revenue_month")
        .agg(
            sum_eur("net", where=~is_inflow).alias("booked_net_eur"),
            sum_eur("refund", where=is_restated & ~is_inflow).alias("refunds_out_eur"),
            sum_eur("refund", where=is_inflow).alias("refunds_in_eur"),
        )
        .withColumn(
            "restated_net_eur",
            F.col("booked_net_eur")
            + F.col("refunds_out_eur")
            - F.col("refunds_in_eur"),
        )
    )


def revenue_at_daily_fx(orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Revalue paid orders at the latest FX rate quoted on or before their payment date.

    Orders are pre-aggregated by day and currency, so the rate lookup scales with days rather than
    orders. Orders without a rate are counted but excluded from both valuations.
    """
    daily_totals = (
        filter_recognized_orders(orders)
        .filter(F.isnotnull("order_net_revenue"))
        .groupBy("order_currency", F.col("order_paid_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_net_revenue").cast(_DAILY_NET_TYPE).alias("net"),
            F.sum("order_net_revenue_eur").alias("at_fixed_rate"),
        )
    )
    fx_quotes = fx_rates.select(
        F.col("currency").alias("order_currency"),
        F.col("rate_date").alias("day"),
        "eur_rate",
    )
    latest_quote = F.last("eur_rate", ignorenulls=True).over(
        Window.partitionBy("order_currency").orderBy("day")
    )
    rate = F.when(
        F.col("order_currency") == rules.REPORTING_CURRENCY, Decimal(1)
    ).otherwise(latest_quote)
    has_rate = F.isnotnull("rate")
    fixed_rate_eur = coalesce_zero(
        F.sum(F.when(has_rate, F.col("at_fixed_rate")))
    ).cast(_REVALUED_AMOUNT_TYPE)
    daily_rate_eur = coalesce_zero(F.sum(F.col("net") * F.col("rate"))).cast(
        _REVALUED_AMOUNT_TYPE
    )
    valuations = {
        "fixed_rate_eur": fixed_rate_eur,
        "daily_rate_eur": daily_rate_eur,
        "fx_effect_eur": daily_rate_eur - fixed_rate_eur,
    }
    return (
        daily_totals.unionByName(fx_quotes, allowMissingColumns=True)
        .withColumn("rate", rate)
        .filter(F.isnotnull("orders"))
        .groupBy(month_start("day").alias("revenue_month"), "order_currency")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(F.when(has_rate, 0).otherwise(F.col("orders"))).alias(
                "unrated_count"
            ),
            *[
                amount.cast("decimal(38,8)").alias(name)
                for name, amount in valuations.items()
            ],
        )
    )


def month_end_receivables_aging(orders: DataFrame) -> DataFrame:
    """Summarise the orders still unpaid at each month end by age band.

    Orders with the same order date and payment month age identically, so they are pre-aggregated
    before being exploded into one row per month end.
    """
    cohorts = (
        orders.filter(F.isnotnull("order_timestamp"))
        .groupBy("order_date", month_start("order_paid_date").alias("paid_month"))
        .agg(
            F.count("*").alias("orders"), F.sum("order_amount_eur").alias("amount_eur")
        )
    )
    latest_order_month = month_start(F.max("order_date").over(aggregate_window()))
    unpaid_periods = cohorts.withColumns(
        {
            "first_month": month_start("order_date"),
            "last_month": F.least(latest_order_month, F.add_months("paid_month", -1)),
        }
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "first_month").cast("int")
    )
    age_band = band_label(
        days_between("order_date", "month_end"), rules.RECEIVABLE_AGE_BANDS
    )
    return (
        unpaid_periods.filter(F.col("first_month") <= F.col("last_month"))
        .withColumn("months_later", F.explode(month_offsets))
        .withColumn(
            "month_end", F.last_day(F.add_months("first_month", "months_later"))
        )
        .groupBy("month_end", age_band.alias("age_band"))
        .agg(
            F.sum("orders").alias("order_count"),
            sum_eur("amount_eur").alias("outstanding_eur"),
        )
    )


def _union_bookings(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Union paid orders with all invoice events, keeping each system's own revenue month."""
    columns = ("order_id", "revenue_month", "net_eur", "is_order")
    order_bookings = filter_recognized_orders(orders).select(
        "order_id", "order_revenue_month", "order_net_revenue_eur", F.lit(True)
    )
    invoice_bookings = invoices.select(
        "order_id", "invoice_revenue_month", "invoice_net_revenue_eur", F.lit(False)
    )
    return order_bookings.toDF(*columns).unionByName(invoice_bookings.toDF(*columns))
