"""Test that the daily jobs are idempotent and recover from interruption."""

import pytest

from careledger.plans.queries import (
    daily_reconciliation_from_csv,
    ops_dashboard_from_csv,
    refresh_marts,
)
from careledger.plans.refresh import CONTROL_AMOUNTS, control_totals
from careledger.sources.export_format import header_line
from tests.builders import day
from tests.compare import (
    assert_rows,
    assert_same_rows,
    to_records,
    run_sql_spec,
    to_tuples,
)
from tests.sessions import Stopped, stopping_at_commit


def order_line(order_id, status="paid"):
    return f"{order_id},C,occ_once,2025-01-10 09:00:00,2025-01-12 09:00:00,DE,EUR,49.00,0,{status}"


def write_exports(data_dir, **lines_by_entity):
    for entity, lines in lines_by_entity.items():
        (data_dir / f"{entity}_csv").mkdir()
        (data_dir / f"{entity}_csv" / "export.csv").write_text(
            "\n".join([header_line(entity), *lines])
        )
    return str(data_dir)


def test_interrupted_refresh_keeps_old_tables_until_rerun(
    spark, odd_dir, small_dir, target, warehouse
):
    old_totals = refresh_marts(spark, odd_dir, target).toArrow()
    with stopping_at_commit(1), pytest.raises(Stopped):
        refresh_marts(spark, small_dir, target)
    assert_same_rows(control_totals(warehouse.snapshot()), old_totals)

    refresh_marts(spark, small_dir, target)
    for table in CONTROL_AMOUNTS:
        assert_same_rows(spark.table(table), run_sql_spec(table, small_dir))


def test_malformed_invoice_is_reported_as_missing_on_every_run(
    spark, tmp_path, target, warehouse
):
    # The second invoice has a deliberately invalid amount.
    invoices = [
        "INV-1,A,2025-01-12,,49.00,EUR,0,issued",
        "INV-2,B,2025-01-12,,n/a,EUR,0,issued",
    ]
    data_dir = write_exports(
        tmp_path, orders=[order_line("A"), order_line("B")], invoices=invoices
    )
    with stopping_at_commit(1), pytest.raises(Stopped):
        daily_reconciliation_from_csv(spark, data_dir, target)
    assert not warehouse.snapshot().tables

    month = day("2025-01-01")
    for _ in range(2):
        report = daily_reconciliation_from_csv(spark, data_dir, target)
        assert_rows(
            report,
            [
                (month, "6. no_mismatch", 1, 1, 0, 0),
                (month, "3. missing_invoice", 1, 0, 49, 49),
            ],
        )
        assert_rows(
            warehouse.read("invoices_quarantine"),
            [("export.csv", "bad_value", invoices[1])],
        )


def test_dashboard_aggregates_orders_and_consultations_at_their_own_grain(
    spark, tmp_path, target, warehouse
):
    resolved = [
        f"K{i},C,A,2025-01-13 10:00:00,2025-01-13 12:00:00,care_1,checkin,done"
        for i in range(3)
    ]
    stuck = "K9,C,B,2025-01-13 10:00:00,,care_2,checkin,created"
    orders = [
        order_line("A"),
        order_line("B", "partially_paid"),
        order_line("B", "partially_paid"),
        order_line("C"),
    ]
    data_dir = write_exports(tmp_path, orders=orders, consultations=[*resolved, stuck])

    (kpis,) = to_records(ops_dashboard_from_csv(spark, data_dir, target))

    assert kpis == {
        "total_orders": 4,
        "total_consultations": 4,
        "on_time_rate": 0.75,
        "order_completion_rate": 0.5,
        "partial_payment_rate": 0.5,
        "median_days": 2.0,
        "p90_days": 2.0,
        "consultation_resolution_rate": 0.75,
        "median_hours": 2.0,
        "p90_hours": 2.0,
        "sla_breach_rate": 0.0,
        "stuck_queue_rate": 0.25,
        "repeat_contact_rate": 0.75,
    }
    expected_counts = {"int_orders": 4, "mart_ops_kpis": 5, "mart_assignee_load": 2}
    assert {
        table: len(to_tuples(warehouse.read(table))) for table in expected_counts
    } == expected_counts
