"""Test KPIs, queues and customer journeys against hand-calculated results."""

from datetime import timedelta

from careledger.customers import journeys, retention
from careledger.kpis import consultations as desk_kpis
from careledger.kpis import orders as order_kpis
from careledger.kpis.scorecard import monthly_kpi_scorecard
from careledger.service import queues, resolution
from tests.builders import at, consultation, day, make_layers, order
from tests.compare import assert_rows

MONDAY = at("2025-01-13")


def make_int_consultations(spark, rows):
    return make_layers(spark, consultations=rows).int_consultations


def timed_consultation(opened_hour, closed_hour, **overrides):
    """Build a consultation with open and close times given as hour offsets from ``MONDAY``."""
    timestamps = [
        hour if hour is None else MONDAY + timedelta(hours=hour)
        for hour in (opened_hour, closed_hour)
    ]
    return consultation(
        consultation_date=timestamps[0], resolution_time=timestamps[1], **overrides
    )


def test_open_cases_lower_only_overall_on_time_rate(spark):
    rows = [
        timed_consultation(0, 72),
        timed_consultation(0, 73),
        *[timed_consultation(0, None, current_status="created")] * 2,
    ]
    assert_rows(
        desk_kpis.on_time_resolution_rate(make_int_consultations(spark, rows)),
        [(True, 1, 2, 4, 0.25, 0.5)],
    )


def test_rate_is_null_when_all_ids_are_null(spark):
    rate = desk_kpis.consultation_resolution_rate(
        make_int_consultations(spark, [consultation(None, assignee=None)]), ["assignee"]
    )
    assert_rows(rate, [(False, None, 1, 0, None), (True, None, 1, 0, None)])


def test_repeat_contact_rates_and_workload(spark):
    contacts = [
        consultation(order_id=order_id)
        for order_id in ("A", "A", "A", "B", "B", "unknown", None)
    ]
    layers = make_layers(
        spark,
        shop_orders=[order(order_id) for order_id in "ABC"],
        consultations=contacts,
    )
    orders = layers.int_orders
    consultations = layers.int_consultations
    assert_rows(desk_kpis.repeat_contact_rate(consultations), [(True, 3, 6, 0.5)])
    assert_rows(
        order_kpis.repeat_contact_order_rate(orders, consultations),
        [(True, 1, 3, 1 / 3)],
    )
    workload = queues.repeat_contact_workload(orders, consultations).select(
        "contact_level", "workload_factor"
    )
    assert_rows(workload, [(0, 0.0), (2, 1.2), (3, 1.8)])


def test_scorecard_compares_only_consecutive_months(spark):
    months = ["2024-12-01", "2025-01-01", "2025-01-01", "2025-03-01"]
    layers = make_layers(
        spark, shop_orders=[order(order_date=month) for month in months]
    )
    scorecard = monthly_kpi_scorecard(
        layers.int_orders, layers.int_consultations
    ).filter("kpi = 'total_orders'")
    assert_rows(
        scorecard.select("report_month", "value", "change"),
        [
            (day(months[0]), 1.0, None),
            (day(months[1]), 2.0, 1.0),
            (day(months[3]), 1.0, None),
        ],
    )


def test_rolling_sla_includes_report_date_and_interpolates_across_buckets(spark):
    rows = [
        timed_consultation(0, 1),
        timed_consultation(-976, 24),
        timed_consultation(46, 48),
    ]
    assert_rows(
        resolution.rolling_resolution_sla(make_int_consultations(spark, rows), days=2),
        [
            (day("2025-01-13"), 1, 1, 1.0, 1.0),
            (day("2025-01-14"), 2, 1, 0.5, 900.1),
            (day("2025-01-15"), 2, 1, 0.5, 900.2),
        ],
    )


def test_backlog_includes_days_without_activity_for_every_stage(spark):
    rows = [
        timed_consultation(0, 50),
        timed_consultation(
            30, 31, current_status="created", consultation_type="initial"
        ),
        timed_consultation(9, 1),
    ]
    backlog = queues.daily_open_backlog(make_int_consultations(spark, rows))
    days = [day(f"2025-01-{day_of_month}") for day_of_month in (13, 14, 15)]
    counts = {
        "3_treatment": [(1, 0, 1), (0, 0, 1), (0, 1, 0)],
        "1_acquisition": [(0, 0, 0), (1, 0, 1), (0, 0, 1)],
    }
    assert_rows(
        backlog,
        [
            (date, stage, *row)
            for stage, series in counts.items()
            for date, row in zip(days, series)
        ],
    )


def test_peak_load_treats_adjacent_cases_as_non_overlapping(spark):
    rows = [
        timed_consultation(0, 2),
        timed_consultation(2, 5),
        timed_consultation(3, 4),
        timed_consultation(6, 8),
        timed_consultation(7, 9),
        timed_consultation(3, 3),
    ]
    assert_rows(
        queues.assignee_peak_load(make_int_consultations(spark, rows)),
        [("care_1", 5, 2, at("2025-01-13 03:00"))],
    )


def test_worklist_excludes_cases_closed_in_another_row(spark):
    rows = [
        timed_consultation(
            hour, None, consultation_id=case_id, current_status="created"
        )
        for hour, case_id in enumerate("ABCD")
    ]
    worklist = queues.oldest_stuck_worklist(
        make_int_consultations(spark, [*rows, rows[1], consultation("A")]),
        day("2025-01-20"),
        2,
    )
    assert_rows(
        worklist.select("queue_position", "consultation_id", "age_days", "queue_size"),
        [(1, "B", 7, 3), (2, "C", 7, 3)],
    )


def test_new_episode_starts_only_when_inactivity_exceeds_gap(spark):
    rows = [timed_consultation(hour, None) for hour in (0, 0, 72, 144, 216.001)]
    episodes = journeys.contact_episodes(
        make_int_consultations(spark, rows), gap_hours=72
    )
    assert_rows(
        episodes.select("episode_no", "contact_count", "is_repeat_contact"),
        [(1, 3, True), (2, 1, False)],
    )


def test_stage_transitions_ignore_duplicate_contacts(spark):
    rows = [
        timed_consultation(0, None, consultation_type="initial"),
        timed_consultation(6, None),
        timed_consultation(6, None),
        timed_consultation(8, None),
    ]
    assert_rows(
        journeys.lifecycle_stage_transitions(make_int_consultations(spark, rows)),
        [
            ("1_acquisition", "3_treatment", 1, 1, 1.0, 6.0),
            ("3_treatment", "3_treatment", 1, 1, 1.0, 2.0),
        ],
    )


def test_cohort_counts_distinct_monthly_customers_and_only_paid_revenue(spark):
    reorders = [
        order(order_date="2025-03-31"),
        order(order_date="2025-03-01", order_paid_date=None),
    ]
    orders = make_layers(
        spark, shop_orders=[order(), order(customer_id="leaves"), *reorders]
    ).int_orders
    january = day("2025-01-01")
    assert_rows(
        retention.cohort_retention(orders),
        [(january, 0, 2, 2, 1.0, 98), (january, 2, 1, 2, 0.5, 49)],
    )
