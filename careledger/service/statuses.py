"""Consultation status history and transition metrics derived from the change feed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import coalesce_false, safe_divide
from careledger.functions.clock import MICROS_PER_HOUR, micros_between
from careledger.kpis.measures import median_and_p90
from careledger.operators.joins import find_hot_keys, union_tables
from careledger.operators.ordered import (
    AddRunningValues,
    split_by_hot_keys,
    previous_non_null,
    running_max,
    with_running_values,
)
from careledger.operators.percentiles import (
    VALUE,
    WEIGHT,
    histogram,
    compute_histogram_percentiles,
)


def select_status_changes(changes: DataFrame) -> DataFrame:
    """Filter to changes with a consultation ID and select the columns needed for the status history."""
    columns = (
        "change_id",
        "changed_at",
        "op",
        "consultation_id",
        "current_status",
        "assignee",
    )
    return changes.filter(F.isnotnull("consultation_id")).select(*columns)


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from ``select_status_changes``, with one row per consultation status period.

    Changes are ordered by log position. Writer clocks can lag, so a change takes effect at the running
    maximum timestamp, which prevents overlapping periods. A delete closes the current period.
    A redelivered change sorts directly after the original, so it does not start a new period.
    """
    splits = split_by_hot_keys(
        changes, ["consultation_id"], find_hot_keys(changes, ["consultation_id"])
    )
    return union_tables(
        *[
            _build_periods(split, add_running_values)
            for split, add_running_values in splits
        ]
    )


def _build_periods(
    changes: DataFrame, add_running_values: AddRunningValues
) -> DataFrame:
    is_delete = F.col("op") == rules.DELETE
    changes_with_previous = add_running_values(
        changes,
        ["consultation_id"],
        ["change_id"],
        valid_from=running_max("changed_at"),
        before=previous_non_null(F.struct("op", "current_status")),
    )
    is_same_status = F.col("before.current_status").eqNullSafe(F.col("current_status"))
    is_same_period = coalesce_false(
        (F.col("before.op") != rules.DELETE) & is_same_status
    )
    boundaries = changes_with_previous.filter(is_delete | ~is_same_period).drop(
        "before", "changed_at"
    )
    with_reverse_key = boundaries.withColumn("age", F.bitwise_not("change_id"))
    periods = add_running_values(
        with_reverse_key,
        ["consultation_id"],
        ["age"],
        valid_to=previous_non_null("valid_from"),
    )
    return periods.filter(~is_delete).select(
        "change_id",
        "consultation_id",
        "current_status",
        "assignee",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def time_in_status(periods: DataFrame) -> DataFrame:
    """Count ended and current periods per status, and summarise the duration of ended periods in hours."""
    hours = micros_between("valid_from", "valid_to") / MICROS_PER_HOUR
    return compute_histogram_percentiles(
        histogram(
            periods, ["current_status"], hours, current_periods=F.col("is_current")
        ),
        ["current_status"],
        median_and_p90("hours"),
        F.sum(WEIGHT).alias("ended_periods"),
        F.sum("current_periods").alias("current_periods"),
        safe_divide(F.sum(F.col(VALUE) * F.col(WEIGHT)), F.sum(WEIGHT)).alias(
            "mean_hours"
        ),
        continuous=True,
    )


def count_status_transitions(changes: DataFrame) -> DataFrame:
    """Count direct transitions between distinct known statuses. Redelivered changes are not counted."""
    is_known_status = F.col("current_status").isin(
        *rules.OPEN_STATUSES, *rules.CLOSED_STATUSES
    )
    status_events = changes.filter(
        F.isnotnull("consultation_id") & (F.col("op") != rules.DELETE) & is_known_status
    ).select("consultation_id", "change_id", F.col("current_status").alias("to_status"))
    hot_keys = find_hot_keys(status_events, ["consultation_id"])
    return (
        with_running_values(
            status_events,
            ["consultation_id"],
            ["change_id"],
            hot_keys,
            from_status=previous_non_null("to_status"),
        )
        .filter(F.col("from_status") != F.col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("move_count"))
    )


def stuck_outcome_probabilities(transitions: DataFrame) -> DataFrame:
    """Estimate the probability that a consultation in each open status ends as done or lost.

    The output of ``count_status_transitions`` defines an absorbing Markov chain. Only the counts are
    collected to the driver, at most one row per pair of the nine known statuses.
    """
    statuses = [*rules.OPEN_STATUSES, rules.DONE, *rules.LOST_STATUSES]
    num_open_statuses = len(rules.OPEN_STATUSES)
    counts = np.zeros((len(statuses), len(statuses)), dtype=np.int64)
    for from_status, to_status, transition_count in transitions.collect():
        counts[statuses.index(from_status), statuses.index(to_status)] = (
            transition_count
        )

    outgoing_counts = counts[:num_open_statuses].sum(axis=1)
    transition_probs = (
        counts[:num_open_statuses] / np.maximum(outgoing_counts, 1)[:, None]
    )
    absorption_probs = _absorption_probabilities(
        transition_probs[:, :num_open_statuses], transition_probs[:, num_open_statuses:]
    )
    outcomes = {
        "current_status": rules.OPEN_STATUSES,
        "move_count": outgoing_counts,
        "p_done": absorption_probs[:, 0],
        "p_lost": np.minimum(
            absorption_probs[:, 1:].sum(axis=1), 1 - absorption_probs[:, 0]
        ),
    }
    return transitions.sparkSession.createDataFrame(pa.table(outcomes))


def _absorption_probabilities(
    transient_probs: np.ndarray, exit_probs: np.ndarray
) -> np.ndarray:
    """Solve for absorption probabilities from the open-to-open and open-to-absorbing transition matrices.

    States that cannot reach an absorbing state get 0. They are excluded to keep the linear system non-singular.
    """
    num_states = len(transient_probs)
    reachable = (
        np.linalg.matrix_power(np.eye(num_states) + (transient_probs > 0), num_states)
        > 0
    )
    can_exit = (reachable & exit_probs.any(axis=1)).any(axis=1)
    absorption_probs = np.zeros_like(exit_probs)
    coefficients = (np.eye(num_states) - transient_probs)[np.ix_(can_exit, can_exit)]
    absorption_probs[can_exit] = np.linalg.solve(coefficients, exit_probs[can_exit])
    return absorption_probs.clip(0, 1)
