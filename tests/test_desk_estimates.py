"""Test service desk estimates against exact or brute-force reference implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import numpy as np
import pytest

from careledger import rules
from careledger.service import queries
from careledger.service.case_mix import case_mix_factors
from careledger.service.dashboard import estimate_rolling_customers
from tests.builders import (
    at,
    change,
    consultation,
    make_layers,
    read_raw_rows,
    write_tables,
)
from tests.compare import assert_rows, to_records, run_sql_spec, to_tuples


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    """Provide edge-case data with large-input query plans, then sample data with default plans."""
    if request.param == "odd_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def expected_consultations(data_dir):
    return to_records(run_sql_spec("int_consultations", data_dir))


def measured(data_dir):
    rows = [
        row
        for row in expected_consultations(data_dir)
        if row["is_resolved"] and row["calendar_resolution_hours"] is not None
    ]
    return [
        (row["assignee"], row["consultation_type"], row["calendar_resolution_hours"])
        for row in rows
    ]


def test_approximate_percentiles_are_within_rank_error(spark, data_dir):
    groups, rank_error = defaultdict(list), 0.01
    for assignee, _, hours in measured(data_dir):
        groups[False, assignee].append(hours)
        groups[True, None].append(hours)

    estimates = to_tuples(
        queries.approx_resolution_percentiles(spark, data_dir, rank_error)
    )

    assert {row[:2] for row in estimates} == groups.keys()
    for is_total, assignee, count, median, p90 in estimates:
        values = sorted(groups[is_total, assignee])
        assert count == len(values) and values[0] <= median <= p90 <= values[-1]
        for quantile, estimate in [(0.5, median), (0.9, p90)]:
            assert bisect_left(values, estimate) <= (quantile + rank_error) * count + 1
            assert bisect_right(values, estimate) >= (quantile - rank_error) * count - 1


def test_stored_sketches_support_any_window_length(spark, data_dir, target, warehouse):
    ids_by_date = defaultdict(list)
    for row in expected_consultations(data_dir):
        if row["customer_id"] is not None and row["consultation_date"]:
            ids_by_date[row["consultation_date"]].append(row["customer_id"])

    four_weeks = queries.approx_customers_in_contact(spark, data_dir, target)
    one_week = estimate_rolling_customers(warehouse.read("daily_contact_sketches"), 7)

    for days, estimates in [(28, to_tuples(four_weeks)), (7, to_tuples(one_week))]:
        assert [row[0] for row in estimates] == sorted(ids_by_date)
        for report_date, contacts, customers in estimates:
            window = [
                customer
                for lag in range(days)
                for customer in ids_by_date.get(report_date - timedelta(lag), [])
            ]
            assert contacts == len(window) and customers == pytest.approx(
                len(set(window)), rel=0.02
            )


def reference_ridge_factors(cases, penalty=10):
    """Fit ridge regression by least squares, with one row per case and one penalty row per assignee."""
    assignees = sorted({case[0] for case in cases})
    case_types = sorted({case[1] for case in cases})
    design = np.array(
        [
            [assignee == name for name in assignees]
            + [case_type == name for name in case_types]
            for assignee, case_type, _ in cases
        ]
    )
    log_hours = np.log([case[2] for case in cases])
    penalties = np.sqrt(penalty) * np.eye(len(assignees), design.shape[1])
    effects = np.linalg.lstsq(
        np.vstack([design, penalties]), np.pad(log_hours, (0, len(assignees)))
    )[0]
    return [
        (assignee, mask.sum(), np.exp(log_hours[mask].mean()), np.exp(effect))
        for assignee, mask, effect in zip(assignees, design.T, effects)
    ]


def test_case_mix_factors_match_ridge_regression(spark, data_dir):
    cases = [case for case in measured(data_dir) if None not in case and case[2] > 0]
    assert_rows(
        queries.assignee_case_mix_factors(spark, data_dir),
        reference_ridge_factors(cases),
    )


def test_case_mix_factors_handle_high_cardinality_types(spark, at_scale):
    cases = [
        ("a", "x", 1),
        ("a", "x", 3),
        ("a", "y", 40),
        ("b", "y", 90),
        ("b", "z", 2),
        ("c", "z", 5),
        ("d", "w", 7),
    ]
    cases += [("abcde"[i % 5], f"type {i % 601}", 1 + i % 17) for i in range(1500)]
    opened_at = at("2025-01-13 10:00")
    rows = [
        consultation(
            assignee=assignee,
            consultation_type=case_type,
            resolution_time=opened_at + timedelta(hours=hours),
        )
        for assignee, case_type, hours in cases
    ]
    factors = case_mix_factors(
        make_layers(spark, consultations=rows).int_consultations, 10
    )
    assert_rows(factors, reference_ridge_factors(cases))


def simulate_outcomes(data_dir):
    """Approximate Markov chain absorption probabilities by iterating the observed transition probabilities."""
    statuses = [*rules.OPEN_STATUSES, *rules.CLOSED_STATUSES]
    transitions = defaultdict(Counter)
    last_status = {}
    for row in sorted(
        read_raw_rows(data_dir, "consultation_changes"),
        key=lambda row: row["change_id"],
    ):
        consultation_id, status = row["consultation_id"], row["current_status"]
        if consultation_id is not None and row["op"] != "delete" and status in statuses:
            if last_status.get(consultation_id, status) != status:
                transitions[last_status[consultation_id]][status] += 1
            last_status[consultation_id] = status
    probs = {
        status: np.array([status == "done", status in rules.LOST_STATUSES], float)
        for status in statuses
    }
    for _ in range(1000):
        for status in rules.OPEN_STATUSES:
            terms = [
                count / transitions[status].total() * probs[dest]
                for dest, count in transitions[status].items()
            ]
            probs[status] = sum(terms, np.zeros(2))
    return [
        (status, transitions[status].total(), *probs[status])
        for status in rules.OPEN_STATUSES
    ]


def test_outcome_probabilities_match_iterative_reference(spark, data_dir):
    assert_rows(
        queries.stuck_outcome_probabilities(spark, data_dir),
        simulate_outcomes(data_dir),
    )


def test_closed_cycles_and_dead_end_statuses_reach_no_outcome(spark, tmp_path):
    histories = {
        "loop": ["created", "paymentPending", "waitingfileupload", "paymentPending"],
        "dead end": ["created", "registrationpending"],
        "reopened": ["created", "done", "created", "rejected"],
    }
    rows = [
        consultation(name, current_status=status)
        for name, statuses in histories.items()
        for status in statuses
    ]
    changes = [change(change_id, "update", row) for change_id, row in enumerate(rows)]
    data_dir = write_tables(tmp_path, consultation_changes=changes)
    outcomes = queries.stuck_outcome_probabilities(spark, data_dir)
    assert_rows(outcomes, simulate_outcomes(data_dir))
    assert ("created", 4, 0.25, 0.25) in to_tuples(outcomes)


def test_resolution_curve_matches_reference_cumulative_incidence(spark, data_dir):
    cutoff = at("2025-04-02")
    cases_by_stage = defaultdict(list)
    for row in expected_consultations(data_dir):
        start = row["consultation_timestamp"]
        end = row["resolution_timestamp"]
        if not start or start >= cutoff:
            continue
        is_closed = (
            row["current_status"] in rules.CLOSED_STATUSES and end and end >= start
        )
        if is_closed and end <= cutoff:
            cases_by_stage[row["lifecycle_stage"]].append(
                (max(ceil((end - start) / timedelta(1)), 1), row["is_resolved"])
            )
        elif is_closed or row["is_stuck"]:
            cases_by_stage[row["lifecycle_stage"]].append(
                (floor((cutoff - start) / timedelta(1)), None)
            )

    expected = []
    for stage, observations in cases_by_stage.items():
        resolved_share = 0.0
        lost_share = 0.0
        open_share = 1.0
        for day in sorted(
            {day for day, outcome in observations if outcome is not None}
        ):
            at_risk = sum(last_day >= day for last_day, _ in observations)
            resolved = observations.count((day, True))
            lost = observations.count((day, False))
            resolved_share += open_share * resolved / at_risk
            lost_share += open_share * lost / at_risk
            open_share = 1 - resolved_share - lost_share
            expected.append(
                (
                    stage,
                    day,
                    at_risk,
                    resolved,
                    lost,
                    resolved_share,
                    lost_share,
                    open_share,
                )
            )
    assert_rows(queries.resolution_curve(spark, data_dir, cutoff.date()), expected)
