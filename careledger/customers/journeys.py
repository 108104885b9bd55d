"""Customer journey analysis over time-ordered contacts. The functions take the modelled consultations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.basics import safe_divide
from careledger.functions.clock import MICROS_PER_HOUR, micros_between
from careledger.functions.desk import is_repeat_contact
from careledger.operators.joins import find_hot_keys, union_tables
from careledger.operators.ordered import (
    asof_join,
    previous_non_null,
    with_running_values,
)
from careledger.operators.totals import with_share

_CONTACT_KEY_COLUMNS = ("customer_id", "consultation_timestamp", "consultation_id")


def lifecycle_stage_transitions(consultations: DataFrame) -> DataFrame:
    """Compute the count, share, distinct customers and mean duration of each lifecycle stage transition.

    Duplicate contacts are adjacent after sorting, so deduplicating them needs no extra shuffle.
    """
    contacts = consultations.select(*_CONTACT_KEY_COLUMNS, "lifecycle_stage").dropna()
    sort_columns = ["consultation_timestamp", "consultation_id", "lifecycle_stage"]
    contact = F.struct(*sort_columns)
    gap_micros = micros_between(
        "before.consultation_timestamp", "consultation_timestamp"
    )
    stage_columns = [
        F.col("before.lifecycle_stage").alias("from_stage"),
        F.col("lifecycle_stage").alias("to_stage"),
    ]
    transitions = (
        with_running_values(
            contacts,
            ["customer_id"],
            sort_columns,
            find_hot_keys(contacts, ["customer_id"]),
            before=previous_non_null(contact),
        )
        .filter(F.col("before") != contact)
        .groupBy(*stage_columns, "customer_id")
        .agg(F.count("*").alias("moves"), F.sum(gap_micros).alias("micros"))
        .groupBy("from_stage", "to_stage")
        .agg(
            F.sum("moves").alias("transition_count"),
            F.count("*").alias("customer_count"),
            F.sum(F.col("micros").cast("decimal(28,0)")).alias("micros"),
        )
    )
    return (
        with_share(
            transitions, "transition_count", "transition_share", within=["from_stage"]
        )
        .withColumn(
            "mean_gap_hours",
            safe_divide("micros", "transition_count") / MICROS_PER_HOUR,
        )
        .drop("micros")
    )


def contact_episodes(consultations: DataFrame, gap_hours: int) -> DataFrame:
    """Sessionize each customer's contacts into episodes, splitting on inactivity longer than ``gap_hours``.

    Contacts in the same time bucket of that length always share an episode, so they are pre-aggregated.
    The window then processes at most one row per bucket, however many contacts a customer has.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    epoch_micros = F.unix_micros("consultation_timestamp")
    time_buckets = (
        consultations.select(*_CONTACT_KEY_COLUMNS)
        .dropna()
        .distinct()
        .groupBy(
            "customer_id", epoch_micros - F.pmod(epoch_micros, F.lit(gap_micros + 1))
        )
        .agg(
            F.min("consultation_timestamp").alias("started_at"),
            F.max("consultation_timestamp").alias("ended_at"),
            F.count("*").alias("contact_count"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    is_new_episode = (
        micros_between(F.lag("ended_at").over(customer_window), "started_at")
        > gap_micros
    )
    return (
        time_buckets.withColumn("after_silence", is_new_episode)
        .withColumn("episode_no", F.count_if("after_silence").over(customer_window) + 1)
        .groupBy("customer_id", "episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("contact_count").alias("contact_count"),
        )
        .withColumn("is_repeat_contact", is_repeat_contact("contact_count"))
    )


def link_unlinked_consultations(
    consultations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Match each consultation without an order id to the customer's latest order as of that time."""
    unlinked = consultations.filter(F.isnull("order_id")).select(
        "consultation_id",
        "customer_id",
        F.col("consultation_timestamp").alias("consultation_date"),
    )
    candidate_orders = orders.filter(F.isnotnull("order_id")).select(
        "customer_id",
        F.col("order_id").alias("suggested_order_id"),
        F.col("order_timestamp").alias("suggested_order_date"),
    )
    hot_keys = find_hot_keys(union_tables(unlinked, candidate_orders), ["customer_id"])
    return asof_join(
        unlinked,
        candidate_orders,
        ["customer_id"],
        "consultation_date",
        "suggested_order_date",
        hot_keys,
    )
