"""Consultation queue metrics: backlog size, assignee workload and revenue at risk."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import safe_divide
from careledger.functions.clock import days_between, utc_date
from careledger.functions.desk import contact_level, has_valid_close_time, stuck_reasons
from careledger.functions.money import sum_eur
from careledger.operators.joins import (
    find_hot_keys,
    lookup_join,
    null_safe_join,
    union_tables,
)
from careledger.operators.ordered import (
    top_n_per_key,
    running_total,
    with_running_values,
)
from careledger.operators.totals import aggregate_window


def daily_open_backlog(consultations: DataFrame) -> DataFrame:
    """Count the consultations opened, closed and still open at end of day, per lifecycle stage and day.

    Rows with an unknown status and closed rows without a valid close time are excluded. Every stage covers
    the same contiguous date range. After the first aggregation, all processing is at daily grain.
    """
    has_valid_close = has_valid_close_time()
    event_dates = F.array(
        "consultation_date", F.when(has_valid_close, F.col("resolution_date"))
    )
    events = (
        consultations.filter(
            F.isnotnull("consultation_timestamp")
            & (F.col("is_stuck") | has_valid_close)
        )
        .select(
            "lifecycle_stage",
            F.posexplode(event_dates).alias("closed_count", "report_date"),
        )
        .filter(F.isnotnull("report_date"))
        .withColumn("opened_count", 1 - F.col("closed_count"))
    )
    daily_sums = [F.sum(name).alias(name) for name in ("opened_count", "closed_count")]
    daily_counts = events.groupBy("report_date", "lifecycle_stage").agg(*daily_sums)

    # Fill date gaps: extend each row up to the next day with events, and a stage's first row back to the range start.
    global_window = aggregate_window()
    stage_window = Window.partitionBy("lifecycle_stage").orderBy("report_date")
    is_first = F.row_number().over(stage_window) == 1
    spans = daily_counts.withColumns(
        {
            "span_start": F.when(
                is_first, F.min("report_date").over(global_window)
            ).otherwise(F.col("report_date")),
            "span_end": F.coalesce(
                F.lead("report_date").over(stage_window) - 1,
                F.max("report_date").over(global_window),
            ),
            "open_count": F.sum(F.col("opened_count") - F.col("closed_count")).over(
                stage_window
            ),
        }
    )
    offsets = F.sequence(
        F.datediff("span_start", "report_date"), F.datediff("span_end", "report_date")
    )
    offset = F.col("offset")
    return spans.withColumn("offset", F.explode(offsets)).select(
        F.date_add("report_date", offset).alias("report_date"),
        "lifecycle_stage",
        F.when(offset == 0, F.col("opened_count")).otherwise(0).alias("opened_count"),
        F.when(offset == 0, F.col("closed_count")).otherwise(0).alias("closed_count"),
        F.when(offset >= 0, F.col("open_count")).otherwise(0).alias("open_count"),
    )


def oldest_stuck_worklist(
    consultations: DataFrame, as_of: date, limit_per_assignee: int
) -> DataFrame:
    """Return each assignee's oldest open consultations, along with their total queue size.

    The snapshot can contain both a stale open row and a closed row for the same ID, so any ID with
    a closed row is excluded.
    """
    closed_ids = consultations.filter(
        F.col("current_status").isin(*rules.CLOSED_STATUSES)
    ).select("consultation_id")
    sort_columns = ["consultation_timestamp", "consultation_id", "current_status"]
    open_rows = (
        consultations.filter("is_stuck")
        .select("assignee", *sort_columns)
        .dropna(subset=sort_columns)
    )
    candidates = lookup_join(
        open_rows,
        closed_ids.distinct(),
        ["consultation_id"],
        "left_anti",
        spread_by=["consultation_timestamp"],
    ).distinct()
    queue_sizes = candidates.groupBy("assignee").agg(F.count("*").alias("queue_size"))
    oldest_rows = top_n_per_key(
        candidates, ["assignee"], sort_columns, limit_per_assignee, "queue_position"
    )
    return null_safe_join(oldest_rows, queue_sizes, ["assignee"]).select(
        "assignee",
        "queue_position",
        "consultation_id",
        F.col("consultation_timestamp").alias("consultation_date"),
        "current_status",
        days_between(utc_date("consultation_timestamp"), F.lit(as_of)).alias(
            "age_days"
        ),
        "queue_size",
    )


def assignee_peak_load(consultations: DataFrame) -> DataFrame:
    """Compute each assignee's peak concurrency across closed consultations, and when it was first reached.

    Uses a sweep line: a running total over open and close events in time order. Close events sort first
    on ties, so a consultation that ends exactly when another starts does not overlap it.
    """
    closed_consultations = consultations.filter(
        F.isnotnull("assignee")
        & F.col("current_status").isin(*rules.CLOSED_STATUSES)
        & (F.col("resolution_timestamp") > F.col("consultation_timestamp"))
    )
    load_deltas = F.stack(
        F.lit(2), "consultation_timestamp", F.lit(1), "resolution_timestamp", F.lit(-1)
    )
    events = closed_consultations.select("assignee", load_deltas.alias("at", "step"))
    running_loads = with_running_values(
        events,
        ["assignee"],
        ["at", "step"],
        find_hot_keys(events, ["assignee"]),
        load=running_total("step"),
    )
    peak_sort_key = F.struct((-F.col("load")).alias("depth"), "at")
    return (
        running_loads.filter(F.col("step") > 0)
        .groupBy("assignee")
        .agg(
            F.count("*").alias("handled_count"),
            F.max("load").alias("peak_load"),
            F.min(peak_sort_key)["at"].alias("peak_at"),
        )
    )


def payment_blocked_revenue(orders: DataFrame, consultations: DataFrame) -> DataFrame:
    """Sum the net revenue of orders with a payment-blocked consultation, by product and order status."""
    blocked_ids = (
        consultations.filter(stuck_reasons("current_status")["payment_blocked"])
        .select("order_id")
        .distinct()
    )
    is_blocked = F.isnotnull("is_blocked")
    return (
        lookup_join(
            orders, blocked_ids.withColumn("is_blocked", F.lit(True)), ["order_id"]
        )
        .groupBy("product_name", "order_status")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_blocked).alias("blocked_orders"),
            sum_eur("order_net_revenue_eur").alias("net_eur"),
            sum_eur("order_net_revenue_eur", where=is_blocked).alias("blocked_net_eur"),
        )
        .withColumn("blocked_share", safe_divide("blocked_net_eur", "net_eur"))
    )


def repeat_contact_workload(orders: DataFrame, consultations: DataFrame) -> DataFrame:
    """Break down the consultation workload of known orders by contact level (consultations per order).

    ``workload_factor`` is a level's share of consultations divided by its share of orders. A factor of 3 means
    its orders generate three times the average workload. Orders are deduplicated by ID.
    """
    order_references = union_tables(
        orders.select("order_id", F.lit(True).alias("is_order")),
        consultations.filter(F.isnotnull("consultation_id")).select(
            "order_id", "is_stuck"
        ),
    )
    level_counts = (
        order_references.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.bool_or("is_order").alias("is_known"),
            F.count_if(F.isnull("is_order")).alias("contacts"),
            F.count_if("is_stuck").alias("stuck"),
        )
        .filter("is_known")
        .groupBy(contact_level("contacts").alias("contact_level"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("contacts").alias("consultation_count"),
            F.sum("stuck").alias("stuck_count"),
        )
    )
    shares = {
        f"{entity}_share": safe_divide(
            f"{entity}_count", F.sum(f"{entity}_count").over(aggregate_window())
        )
        for entity in ("order", "consultation")
    }
    return level_counts.withColumns(shares).withColumn(
        "workload_factor", safe_divide("consultation_share", "order_share")
    )
