"""Streaming metrics and alerts for the consultation desk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.clock import add_hours, utc_midnight
from careledger.functions.desk import is_repeat_contact, stuck_reasons
from careledger.incremental.changes import CdcReplica, get_active_rows
from careledger.incremental.keyed import KeyedTable
from careledger.operators.ordered import top_n_per_key
from careledger.sources.warehouse import Transaction
from careledger.streaming.sink import StreamJob

# An order's first and third contacts are reported, so its three earliest are kept in state.
_MAX_TRACKED_CONTACTS = 3


def stuck_queues(
    changes: DataFrame, consultations: DataFrame, table: str = "stuck_queues"
) -> StreamJob:
    """Maintain each assignee's count of open consultations, broken down by stuck reason.

    Each change subtracts the consultation's previous rows from the counts and adds its new row.
    """
    replica = CdcReplica(f"{table}_cases", "consultation_id")
    is_stuck = F.col("current_status").isin(*rules.OPEN_STATUSES)
    measures = {"stuck_count": is_stuck, **stuck_reasons("current_status")}

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        delta_columns = [
            (flag.cast("long") * sign).alias(name) for name, flag in measures.items()
        ]
        return df.filter(is_stuck).select("assignee", *delta_columns)

    def sum_by_assignee(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("assignee").agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        return totals.filter(F.col("stuck_count") > 0)

    def seed(txn: Transaction) -> None:
        open_consultations = consultations.filter(is_stuck).select(
            "consultation_id", "assignee", "current_status"
        )
        replica.seed(txn, open_consultations)
        txn.replace(table, sum_by_assignee(compute_deltas(open_consultations, 1)))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        changed_df = replica.merge(txn, batch_df)
        previous_df = replica.rows_named_in(txn.before, changed_df)
        counts = (
            txn.read(table)
            .union(compute_deltas(previous_df, -1))
            .union(compute_deltas(get_active_rows(changed_df), 1))
        )
        txn.replace(table, sum_by_assignee(counts))

    return StreamJob(table, changes, process_batch, seed)


def repeat_contact_orders(
    consultations: DataFrame, table: str = "repeat_contact_orders"
) -> StreamJob:
    """Maintain the orders that meet the repeat-contact threshold, with their first, third and latest contact times.

    ``TABLE_tallies`` stores a count and at most four timestamps per order, regardless of its number of contacts.
    """
    output_table = KeyedTable(table, "order_id")
    counts_table = KeyedTable(f"{table}_tallies", "order_id")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if txn.holds(counts_table.name):
            batch_df = counts_table.lookup(
                txn, batch_df.select("order_id")
            ).unionByName(batch_df)
        updated_counts = counts_table.upsert(txn, _merge_contact_counts(batch_df))
        flagged_orders = updated_counts.filter(
            is_repeat_contact("consultation_count")
        ).select(
            "order_id",
            "consultation_count",
            F.get("earliest", 0).alias("first_contact_at"),
            F.get("earliest", _MAX_TRACKED_CONTACTS - 1).alias("third_contact_at"),
            "last_contact_at",
        )
        output_table.upsert(txn, flagged_orders)

    contacts = consultations.dropna(subset=["order_id", "consultation_id"]).select(
        "order_id",
        F.lit(1).cast("long").alias("consultation_count"),
        F.col("consultation_date").alias("last_contact_at"),
        F.array("consultation_date").alias("earliest"),
    )
    return StreamJob(table, contacts, process_batch)


def _merge_contact_counts(contact_counts: DataFrame) -> DataFrame:
    contact_times = contact_counts.select(
        "order_id", F.explode("earliest").alias("at")
    ).dropna()
    earliest_contacts = top_n_per_key(
        contact_times, ["order_id"], ["at"], _MAX_TRACKED_CONTACTS, "place"
    )
    totals = contact_counts.groupBy("order_id").agg(
        F.sum("consultation_count").alias("consultation_count"),
        F.max("last_contact_at").alias("last_contact_at"),
    )
    sorted_times = F.sort_array(F.collect_list("at")).alias("earliest")
    return totals.join(
        earliest_contacts.groupBy("order_id").agg(sorted_times), "order_id", "left"
    )


def overdue_consultations(
    changes: DataFrame, hours: int = rules.SLA_HOURS, table: str = "sla_alerts"
) -> StreamJob:
    """Maintain an alert for each new consultation that is not known to have closed by its SLA deadline.

    Alerts are stored immediately and become due when their deadline passes, so no further change event is
    needed to trigger them; see ``get_alerts_due_before``. The state is two timestamps per consultation.
    """
    is_close_event = (F.col("op") == rules.DELETE) | F.col("current_status").isin(
        *rules.CLOSED_STATUSES
    )
    is_open_event = F.col("op") == rules.INSERT
    lifecycles = (
        changes.filter(
            F.isnotnull("consultation_id") & (is_open_event | is_close_event)
        )
        .groupBy("consultation_id")
        .agg(
            F.min(F.when(is_open_event, F.col("consultation_date"))).alias("opened_at"),
            F.min(F.when(is_close_event, F.col("changed_at"))).alias("closed_at"),
        )
        .select(
            "consultation_id",
            "opened_at",
            add_hours("opened_at", hours).alias("deadline_at"),
            "closed_at",
        )
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        opened_df = batch_df.filter(F.isnotnull("opened_at"))
        alerts = opened_df.filter(
            F.isnull("closed_at") | (F.col("closed_at") > F.col("deadline_at"))
        )
        KeyedTable(table, "consultation_id").upsert(
            txn, alerts, clear=opened_df.select("consultation_id")
        )

    return StreamJob(table, lifecycles, process_batch, output_mode="update")


def get_alerts_due_before(alerts: DataFrame, closing_date: date) -> DataFrame:
    """Return the ``overdue_consultations`` alerts whose deadline is before the start of ``closing_date`` in UTC."""
    return alerts.filter(F.col("deadline_at") < utc_midnight(closing_date))
