"""Tests for reports on a small two-month dataset, with all expected values calculated by hand."""

import pytest

from careledger.catalog import get_all_queries
from tests.builders import (
    invoice_event,
    change,
    consultation,
    day,
    invoice,
    order,
    write_tables,
)
from tests.compare import assert_rows

QUERIES = get_all_queries()
JAN, FEB = day("2025-01-01"), day("2025-02-01")
JAN_10 = day("2025-01-10")
FEB_3 = day("2025-02-03")
FEB_5 = day("2025-02-05")
FEBRUARY_ORDER_FIELDS = {"customer_id": "D", "order_date": "2025-02-03 09:00"}

# A is invoiced and partly refunded, B (109 EUR) has no invoice, C is invoiced but unpaid, and D is paid after 40 days.
TABLES = {
    "shop_orders": [
        order("A", refund_amount=9),
        order(
            "B",
            order_amount=100,
            order_currency="CHF",
            user_country="CH",
            order_paid_date="2025-01-14",
        ),
        order(
            "C",
            **FEBRUARY_ORDER_FIELDS,
            order_paid_date=None,
            order_status="payment_due",
            product_name="occ_once",
        ),
        order(
            "D",
            customer_id="D",
            order_paid_date="2025-02-19",
            order_status="partially_paid",
        ),
    ],
    "invoices": [
        invoice("A"),
        invoice("A", gross=0, refund=9, refund_date="2025-02-05"),
        invoice("C", gross=20, invoice_id="INV-2", invoice_date="2025-02-03"),
        invoice("d ", gross=0, refund=5, invoice_date="2025-02-03"),
    ],
    "consultations": [
        consultation("K1"),
        consultation(
            "K2",
            consultation_date="2025-01-17 15:00",
            resolution_time="2025-01-20 23:00",
        ),
        consultation(
            "K3",
            assignee="care_2",
            current_status="paymentPending",
            resolution_time=None,
        ),
        consultation(
            "K4",
            order_id=None,
            consultation_date="2025-02-03",
            current_status="created",
        ),
        consultation(
            "K5",
            order_id="X",
            consultation_date="2025-02-03",
            current_status="rejected",
        ),
    ],
    "order_changes": [change(1, "update", order("A", refund_amount=19))],
    "invoice_additions": [
        invoice_event(1, invoice("B", 100, invoice_currency="CHF")),
        invoice_event(2, invoice("D", 40)),
    ],
    "consultation_changes": [
        change(
            1,
            "insert",
            consultation("K6", current_status="created"),
            "2025-07-01 08:00",
        ),
        change(
            2,
            "insert",
            consultation("K7", current_status="created"),
            "2025-07-01 08:00",
        ),
        change(3, "update", consultation("K6"), "2025-07-01 09:00"),
        change(4, "delete", {"consultation_id": "K7"}, "2025-07-01 19:00"),
    ],
}

MISSING = "3. missing_invoice"
SETTLED = "6. no_mismatch"
PAID_ORDERS = [
    (JAN, "DE", SETTLED, 0),
    (JAN, "CH", MISSING, 109),
    (FEB, "DE", MISSING, 49),
]
DESK_METRICS_JANUARY = (3, 2, 1, 1, 2 / 3, 1 / 3, 0.5, 41.0, 72.2)
DESK_METRICS_FEBRUARY = (2, 0, 1, 0, 0.0, 0.5, None, None, None)
DESK_METRICS_OVERALL = (5, 2, 2, 1, 0.4, 0.4, 0.5, 41.0, 72.2)

EXPECTED = {
    "order_volume_by_product": [("occ_monthly", 3, 0.75), ("occ_once", 1, 0.25)],
    "order_status_distribution": [
        ("paid", 2, 0.5),
        ("partially_paid", 1, 0.25),
        ("other", 1, 0.25),
    ],
    "consultation_status_distribution": [
        ("done", 2, 0.4),
        ("payment_pending", 1, 0.2),
        ("canceled_or_rejected", 1, 0.2),
        ("other", 1, 0.2),
    ],
    "stuck_queue_breakdown": [
        (False, "3_treatment", 2, 1, 0, 0.5, 0.0),
        (True, None, 2, 1, 0, 0.5, 0.0),
    ],
    "assignee_load": [
        ("care_1", JAN, 2, 2, 0, 1.0, 0.0, 41.0),
        ("care_2", JAN, 1, 0, 1, 0.0, 1.0, None),
        ("care_1", FEB, 2, 0, 1, 0.0, 0.5, None),
    ],
    "month_end_revenue_comparison": [(JAN, 2, 1, 149, 49, 100), (FEB, 1, 3, 49, 6, 43)],
    "refund_rate": [
        (JAN, "occ_monthly", 2, 1, 0.5, 158, 9, 9 / 158),
        (FEB, "occ_monthly", 1, 0, 0.0, 49, 0, 0.0),
    ],
    "invoice_group_attributes": [
        ("A", JAN_10, "EUR", "INV-1", FEB_5, FEB_5, FEB),
        ("C", FEB_3, "EUR", "INV-2", None, FEB_3, FEB),
        ("d ", FEB_3, "EUR", None, None, FEB_3, FEB),
    ],
    "has_multiple_invoice_events": [
        ("A", "INV-1", 2, True),
        ("B", None, None, None),
        ("C", "INV-2", 1, False),
        ("D", None, None, None),
        ("d ", None, 1, False),
    ],
    "join_consultation_counts": [
        ("A", "K1", 3),
        ("A", "K2", 3),
        ("A", "K3", 3),
        (None, "K4", None),
        ("X", "K5", 1),
    ],
    "lag_band_distribution": [
        ("payment", JAN, "b. 0-30 days", 2, 1.0),
        ("payment", FEB, "c. 31-60 days", 1, 0.5),
        ("payment", FEB, "e. Unpaid", 1, 0.5),
        ("invoice", JAN, "a. not_invoiced", 1, 0.5),
        ("invoice", JAN, "b. 0-30 days", 1, 0.5),
        ("invoice", FEB, "a. not_invoiced", 3, 1.0),
        ("resolution", JAN, "a. same_day", 1, 0.5),
        ("resolution", JAN, "c. within_week", 1, 0.5),
    ],
    "revenue_gap_drilldown": [
        (0, None, None, None, None, 5, 0.2, 143, 183),
        (1, JAN, None, None, None, 2, 0.5, 109, 109),
        (1, FEB, None, None, None, 3, 0.0, 34, 74),
        *[(depth, FEB, None, None, None, 2, 0.0, -15, 25) for depth in (2, 3)],
        (4, FEB, None, None, "1. invoice_without_order", 1, 0.0, -20, 20),
        (4, FEB, None, None, "2. refund_without_order", 1, 0.0, 5, 5),
        *[
            (
                depth,
                month,
                country,
                product,
                kind if depth == 4 else None,
                1,
                float(kind == SETTLED),
                gap,
                gap,
            )
            for month, country, kind, gap in PAID_ORDERS
            for depth, product in [(2, None), (3, "occ_monthly"), (4, "occ_monthly")]
        ],
    ],
    "order_invoice_ledger": [
        ("A", JAN_10, 1, 49, 0, 49, False),
        ("A", FEB_5, 1, 0, 9, 40, False),
        ("C", FEB_3, 1, 20, 0, 20, False),
        ("d ", FEB_3, 1, 0, 5, -5, True),
    ],
    "orphan_invoice_causes": [
        ("INV-2", "C", FEB_3, None, 20, "order_unpaid", None),
        (None, "d ", FEB_3, None, -5, "mistyped_id", "D"),
    ],
    "reconciliation_run_diff": [
        ("A", "opened", 0, 1, 0, 10),
        ("B", "cleared", 1, 0, 109, 0),
        ("D", "changed", 1, 1, 49, 9),
    ],
    # K2 is open from 16:00 on Friday to midnight on Monday, Berlin time: 80 calendar hours, 11 business hours.
    "business_vs_calendar_sla": [
        (False, 1, 1, 2.0, 2.0, 2.0, 2.0),
        (False, 5, 1, 80.0, 80.0, 11.0, 11.0),
        (True, None, 2, 41.0, 72.2, 6.5, 10.1),
    ],
    "business_hours_sla": [
        (False, JAN, 2, 1, 1, 0, 0, 0, 0.0, 1),
        (True, None, 2, 1, 1, 0, 0, 0, 0.0, 1),
    ],
    "payment_blocked_revenue": [
        ("occ_monthly", "paid", 2, 1, 149, 40, 40 / 149),
        ("occ_monthly", "partially_paid", 1, 0, 49, 0, 0.0),
        ("occ_once", "payment_due", 1, 0, 49, 0, 0.0),
    ],
    "ops_kpi_cube": [
        row
        for bit, stage in [(0, "3_treatment"), (2, None)]
        for row in [
            (bit, JAN, stage, "occ_monthly", *DESK_METRICS_JANUARY),
            (bit, FEB, stage, None, *DESK_METRICS_FEBRUARY),
            (bit + 1, JAN, stage, None, *DESK_METRICS_JANUARY),
            (bit + 1, FEB, stage, None, *DESK_METRICS_FEBRUARY),
            (bit + 4, None, stage, "occ_monthly", *DESK_METRICS_JANUARY),
            (bit + 4, None, stage, None, *DESK_METRICS_FEBRUARY),
            (bit + 5, None, stage, None, *DESK_METRICS_OVERALL),
        ]
    ],
    "time_in_status": [
        ("created", 2, 0, 6.0, 6.0, 10.0),
        ("done", 0, 1, None, None, None),
    ],
    "customer_profile": [
        ("C", "DE", JAN_10, JAN_10, 2, 149, 5, 2),
        ("D", "DE", JAN_10, FEB_3, 2, 49, 0, 0),
    ],
    "repeat_contact_outcomes": [(0, 2, 0, 1, 0.0, 0.5), (3, 1, 1, 1, 1.0, 1.0)],
}

# KPI name -> (area, January value, February value).
EXPECTED_SCORECARD = {
    "total_orders": ("volume", 3.0, 1.0),
    "total_consultations": ("volume", 3.0, 2.0),
    "on_time_rate": ("headline", 1 / 3, 0.0),
    "order_completion_rate": ("order_fulfilment", 2 / 3, 0.0),
    "partial_payment_rate": ("order_fulfilment", 1 / 3, 0.0),
    "median_days": ("order_fulfilment", 4.0, None),
    "p90_days": ("order_fulfilment", 32.8, None),
    "consultation_resolution_rate": ("desk", 2 / 3, 0.0),
    "median_hours": ("desk", 41.0, None),
    "p90_hours": ("desk", 72.2, None),
    "sla_breach_rate": ("desk", 0.5, None),
    "stuck_queue_rate": ("quality", 1 / 3, 0.5),
    "repeat_contact_rate": ("quality", 1.0, 0.0),
    "repeat_contact_order_rate": ("quality", 1 / 3, 0.0),
    "active_assignees": ("team_capacity", 2.0, 1.0),
    "mean_assignee_load": ("team_capacity", 1.5, 2.0),
    "highest_assignee_load": ("team_capacity", 2.0, 2.0),
    "mean_assignee_resolution_rate": ("team_capacity", 0.5, 0.0),
    "mean_assignee_stuck_rate": ("team_capacity", 0.5, 0.5),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("two-months"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_rows(QUERIES[name](spark, data_dir), EXPECTED[name])


def test_scorecard_returns_expected_kpis(spark, data_dir):
    expected = [
        row
        for kpi, (area, jan, feb) in EXPECTED_SCORECARD.items()
        for row in [
            (JAN, area, kpi, jan, None),
            (FEB, area, kpi, feb, None if feb is None else feb - jan),
        ]
    ]
    assert_rows(QUERIES["monthly_kpi_scorecard"](spark, data_dir), expected)


def test_consultation_join_returns_linked_and_matched_order_ids(
    spark, data_dir, either_plan
):
    joined_df = QUERIES["join_consultations_orders"](spark, data_dir)
    assert_rows(
        joined_df.select(
            "consultation_id", "linked_order_id", "order_id", "order_net_revenue_eur"
        ),
        [
            *[(key, "A", "A", 40) for key in ("K1", "K2", "K3")],
            ("K4", None, None, None),
            ("K5", "X", None, None),
        ],
    )


def test_raw_data_quality_report_counts_failed_rows(spark, data_dir):
    report_df = QUERIES["raw_data_quality_report"](spark, data_dir)
    assert report_df.count() == 16
    assert_rows(
        report_df.filter("failed_rows > 0"),
        [
            ("invoices", "unknown_order", 1, 4),
            ("consultations", "unknown_order", 1, 5),
            ("consultations", "ends_before_start", 2, 5),
        ],
    )


def test_daily_gap_history_tracks_opened_overdue_and_cleared_discrepancies(
    spark, tmp_path
):
    def jan_date(day_of_month):
        return f"2025-01-0{day_of_month}"

    orders = [
        order(key, order_paid_date=jan_date(1), order_amount=10)
        for key in ("slow", "quick", "prompt", None)
    ]
    invoice_days = {"slow": 5, "quick": 3, "prompt": 1, "orphan": 6}
    data_dir = write_tables(
        tmp_path,
        shop_orders=orders,
        invoices=[
            invoice(key, 10, invoice_date=jan_date(d))
            for key, d in invoice_days.items()
        ],
    )
    history = [
        (2, 2, 0, 0, 20, 20),
        (2, 0, 0, 0, 20, 20),
        (1, 0, 1, 1, 10, 10),
        (1, 0, 0, 1, 10, 10),
    ]
    history += [(0, 0, 1, 0, 0, 0), (1, 1, 0, 0, -10, 10)]
    expected = [
        (day(jan_date(day_of_month)), *metrics)
        for day_of_month, metrics in enumerate(history, 1)
    ]
    assert_rows(QUERIES["daily_gap_history"](spark, data_dir), expected)


@pytest.mark.parametrize(("hours", "breaches", "excused"), [(27, 1, 1), (26.99, 2, 0)])
def test_business_hours_sla_across_dst_transition(
    spark, tmp_path, hours, breaches, excused
):
    # Opened at 17:00 CET on the Friday before DST starts. Wednesday 17:00 CEST is 27 business hours later.
    end_times = ["2025-03-30 12:00", "2025-04-02 15:00", "2025-04-02 15:01", None]
    contacts = [
        consultation(consultation_date="2025-03-28 16:00", resolution_time=end_time)
        for end_time in end_times
    ]
    report_df = QUERIES["business_hours_sla"](
        spark, write_tables(tmp_path, consultations=contacts), hours
    )
    assert_rows(
        report_df.filter("is_total"),
        [(True, None, 4, 1, 1, 1, 1, breaches, breaches / 4, excused)],
    )
