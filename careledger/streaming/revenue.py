"""Streaming revenue metrics and billing alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import coalesce_zero
from careledger.functions.billing import is_single_purchase
from careledger.functions.clock import utc_date
from careledger.functions.money import EUR_TOTAL_TYPE, sum_eur, fx_to_eur, net_revenue
from careledger.incremental.changes import append_new_rows
from careledger.incremental.keyed import KeyedTable
from careledger.models.layers import Layers
from careledger.operators.joins import union_tables
from careledger.sources.warehouse import Transaction
from careledger.streaming.sink import StreamJob


def daily_invoice_revenue(
    invoices: DataFrame, table: str = "daily_invoice_revenue"
) -> StreamJob:
    """Maintain invoiced EUR totals by revenue date and currency. The state holds one row per group."""
    totals = (
        Layers.of(invoices=invoices)
        .int_invoices.groupBy(
            F.col("invoice_revenue_date").alias("revenue_date"), "invoice_currency"
        )
        .agg(
            F.count("*").alias("event_count"),
            sum_eur("invoice_gross_amount_eur").alias("gross_eur"),
            sum_eur("invoice_refund_amount_eur").alias("refund_eur"),
            sum_eur("invoice_net_revenue_eur").alias("net_eur"),
        )
    )

    def apply_batch(txn: Transaction, daily_totals: DataFrame) -> None:
        txn.replace(table, daily_totals.repartition(1))

    return StreamJob(table, totals, apply_batch, output_mode="complete")


def order_balances(
    order_changes: DataFrame,
    invoice_events: DataFrame,
    orders: DataFrame,
    invoices: DataFrame,
    table: str = "order_balances",
) -> StreamJob:
    """Maintain each order's net revenue and net invoiced amount; ``is_in_feed`` flags orders seen in a feed.

    The order amount comes from the highest ``change_id``, falling back to the snapshot. Invoices are append-only.
    """
    balances_table = KeyedTable(table, "order_id")

    def seed(txn: Transaction) -> None:
        entries = union_tables(
            orders.select("order_id", _order_net()),
            invoices.select("order_id", _invoice_net()),
        )
        net_sums = [
            sum_eur(name).alias(name) for name in ("order_net_eur", "invoice_net_eur")
        ]
        defaults = [
            F.lit(None).cast("long").alias("change_id"),
            F.lit(False).alias("is_in_feed"),
        ]
        balances_table.fill(
            txn,
            entries.filter(F.isnotnull("order_id"))
            .groupBy("order_id")
            .agg(*net_sums, *defaults),
        )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_events = batch.filter(F.isnotnull("event_id")).select(
            "event_id", "order_id", "invoice_net_eur"
        )
        new_events = append_new_rows(txn, f"{table}_events", batch_events, "event_id")
        entries = union_tables(new_events, batch.filter(F.isnotnull("change_id")))
        current_balances = balances_table.lookup(txn, entries.select("order_id"))
        # The stored row is also ranked by its change_id. Snapshot rows have a null change_id, which sorts first.
        latest = F.max(
            F.when(F.isnull("event_id"), F.struct("change_id", "order_net_eur"))
        )
        balances = (
            union_tables(current_balances, entries)
            .groupBy("order_id")
            .agg(
                coalesce_zero(latest["order_net_eur"])
                .cast(EUR_TOTAL_TYPE)
                .alias("order_net_eur"),
                sum_eur("invoice_net_eur").alias("invoice_net_eur"),
                latest["change_id"].alias("change_id"),
                F.lit(True).alias("is_in_feed"),
            )
        )
        balances_table.upsert(txn, balances)

    changes = order_changes.select(
        "change_id", "order_id", _order_net(F.col("op") != rules.DELETE)
    )
    combined_stream = union_tables(
        changes, invoice_events.select("event_id", "order_id", _invoice_net())
    )
    return StreamJob(
        table, combined_stream.filter(F.isnotnull("order_id")), apply_batch, seed
    )


def get_changed_balances(balances: DataFrame) -> DataFrame:
    """Return the ``order_balances`` rows seen in a feed, with the difference between order and invoice amounts."""
    difference = (F.col("order_net_eur") - F.col("invoice_net_eur")).alias("diff_eur")
    return balances.filter("is_in_feed").select(
        "order_id", "order_net_eur", "invoice_net_eur", difference
    )


def uninvoiced_payments(
    order_changes: DataFrame,
    invoice_events: DataFrame,
    invoices: DataFrame,
    grace_days: int = rules.INVOICE_GRACE_DAYS,
    table: str = "uninvoiced_alerts",
) -> StreamJob:
    """Maintain an alert for each payment with no invoice received by its deadline.

    Alerts are written immediately and become due once their deadline passes; see ``get_alerts_due_before``.
    The state per order is its first invoice date and its payment dates, so it is bounded by the number of days.
    ``invoices`` is read once, into ``TABLE_billed_before``.
    """
    alerts_table = KeyedTable(table, "order_id")
    billed_table = KeyedTable(f"{table}_billed_before", "order_id")
    is_billing = F.col("total_invoice_gross") > 0
    payments = order_changes.filter(
        (F.col("op") != rules.DELETE) & F.isnotnull("order_paid_date")
    ).select(
        "order_id",
        utc_date("order_paid_date").alias("paid_date"),
        is_single_purchase("product_name").alias("is_priority"),
    )
    billings = invoice_events.filter(is_billing).select(
        "order_id", utc_date("received_at").alias("billed_on")
    )
    order_state = (
        union_tables(payments, billings)
        .filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.collect_set("paid_date").alias("paid_dates"),
            F.collect_set(F.when(F.col("is_priority"), F.col("paid_date"))).alias(
                "priority_dates"
            ),
            F.min("billed_on").alias("billed_on"),
        )
    )

    def seed(txn: Transaction) -> None:
        billed_table.fill(
            txn, invoices.filter(is_billing).select("order_id").distinct()
        )

    def apply_batch(txn: Transaction, updated_orders: DataFrame) -> None:
        deadline = F.date_add("paid_date", grace_days)
        billed_before = billed_table.lookup(txn, updated_orders.select("order_id"))
        alerts = (
            updated_orders.withColumn("paid_date", F.explode("paid_dates"))
            .filter(F.isnull("billed_on") | (F.col("billed_on") > deadline))
            .join(billed_before, "order_id", "left_anti")
            .select(
                "order_id",
                "paid_date",
                deadline.alias("deadline_date"),
                F.array_contains("priority_dates", F.col("paid_date")).alias(
                    "is_priority"
                ),
            )
        )
        alerts_table.upsert(txn, alerts, clear=updated_orders.select("order_id"))

    return StreamJob(table, order_state, apply_batch, seed, output_mode="update")


def due_before(alerts: DataFrame, closing_date: date) -> DataFrame:
    """Return the ``uninvoiced_payments`` alerts whose deadline is before ``closing_date``."""
    return alerts.filter(F.col("deadline_date") < closing_date)


def _order_net(exists: Column | bool = True) -> Column:
    net_eur = fx_to_eur(net_revenue("order_amount", "refund_amount"), "order_currency")
    return F.when(F.isnotnull("order_paid_date") & exists, net_eur).alias(
        "order_net_eur"
    )


def _invoice_net() -> Column:
    return fx_to_eur(
        net_revenue("total_invoice_gross", "refund_amount"), "invoice_currency"
    ).alias("invoice_net_eur")
