"""Daily point-in-time history of the reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import coalesce_zero
from careledger.functions.money import EUR_TOTAL_TYPE
from careledger.models.reconciliation import filter_recognized_orders
from careledger.operators.joins import union_tables
from careledger.operators.totals import aggregate_window

# Precision is high enough for any single order, and low enough for Spark to add and subtract without rounding.
_ORDER_TOTAL_TYPE = "decimal(36, 4)"


def daily_gap_history(
    orders: DataFrame, invoices: DataFrame, grace_days: int = rules.INVOICE_GRACE_DAYS
) -> DataFrame:
    """Compute unreconciled order counts and the revenue gap for each day from the first entry to the last.

    An order's balance is its cumulative paid net minus invoiced net, and it is open while that is non-zero. It is
    overdue if it was also open throughout the preceding ``grace_days``. Rows with a null order id or date are dropped.

    Balance deltas are summed per day and then accumulated, which avoids exploding orders into one row per open day.
    Entries are pre-aggregated by order and day, so every window partition has at most one row per date.
    """
    if grace_days < 0:
        raise ValueError(f"The days of grace cannot be {grace_days}")
    entries = union_tables(
        filter_recognized_orders(orders).select(
            "order_id",
            F.col("order_paid_date").alias("day"),
            F.col("order_net_revenue_eur").alias("net"),
        ),
        invoices.select(
            "order_id",
            F.col("invoice_revenue_date").alias("day"),
            (-F.col("invoice_net_revenue_eur")).alias("net"),
        ),
    )
    by_order_day = entries.dropna(subset=["order_id", "day"]).groupBy("order_id", "day")
    deltas = _compute_daily_deltas(
        by_order_day.agg(
            coalesce_zero(F.sum("net")).cast(_ORDER_TOTAL_TYPE).alias("net")
        ),
        grace_days,
    )

    delta_columns = ("entries", "opened", "cleared", "overdue", "gap", "absolute_gap")
    date_window = aggregate_window().orderBy("day")
    running_totals = (
        deltas.groupBy("day")
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in delta_columns])
        .withColumns(
            {
                "open": F.sum(F.col("opened") - F.col("cleared")).over(date_window),
                **{
                    name: F.sum(name).over(date_window)
                    for name in ("overdue", "gap", "absolute_gap")
                },
                "until": F.least(
                    F.date_sub(F.lead("day").over(date_window), 1),
                    F.max(F.when(F.col("entries") > 0, F.col("day"))).over(
                        aggregate_window()
                    ),
                ),
            }
        )
    )
    forward_filled = running_totals.filter("day <= until").withColumn(
        "report_date", F.explode(F.sequence("day", "until"))
    )
    is_event_day = F.col("report_date") == F.col("day")
    return forward_filled.select(
        "report_date",
        F.col("open").alias("open_orders"),
        *[
            F.when(is_event_day, F.col(name)).otherwise(0).alias(f"{name}_orders")
            for name in ("opened", "cleared")
        ],
        F.col("overdue").alias("overdue_orders"),
        *[
            F.col(name).cast(EUR_TOTAL_TYPE).alias(f"{name}_eur")
            for name in ("gap", "absolute_gap")
        ],
    )


def _compute_daily_deltas(daily_net: DataFrame, grace_days: int) -> DataFrame:
    """Return metric deltas per order and day, plus an extra row for each date on which an order becomes overdue."""
    order_window = Window.partitionBy("order_id").orderBy("day")
    day = F.col("day")
    due_date = F.col("due")
    balance = F.col("balance")
    previous_balance = balance - F.col("net")
    is_opened = (previous_balance == 0) & (balance != 0)
    is_cleared = (previous_balance != 0) & (balance == 0)
    balances = daily_net.withColumns(
        {
            "balance": F.sum("net").over(order_window),
            "next_day": F.lead("day").over(order_window),
        }
    )
    with_due_date = balances.withColumn(
        "due", F.date_add(F.max(F.when(is_opened, day)).over(order_window), grace_days)
    )

    becomes_overdue = (
        (balance != 0)
        & (day <= due_date)
        & (F.isnull("next_day") | (due_date < F.col("next_day")))
    )
    deltas = {
        "entries": F.lit(1),
        "opened": is_opened.cast("int"),
        "cleared": is_cleared.cast("int"),
        "gap": F.col("net"),
        "absolute_gap": F.abs(balance) - F.abs(previous_balance),
    }
    is_entry = F.col("is_entry")
    entry_flags = F.when(becomes_overdue, F.lit([True, False])).otherwise(F.lit([True]))
    return with_due_date.withColumn("is_entry", F.explode(entry_flags)).select(
        F.when(is_entry, day).otherwise(due_date).alias("day"),
        F.when(is_entry, -(is_cleared & (day > due_date)).cast("int"))
        .otherwise(1)
        .alias("overdue"),
        *[F.when(is_entry, delta).alias(name) for name, delta in deltas.items()],
    )
