"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from careledger.catalog import get_all_queries
from careledger.models.layers import Layers
from careledger.sources.exports import parse_valid_lines
from careledger.sources.raw import read_table
from tests.sessions import plan_of

QUERIES = get_all_queries()


def get_scanned_columns(plan):
    return sorted(
        sorted(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("partial_payment_rate", "order_id order_status user_country"),
        (
            "month_end_receivables_aging",
            "order_amount order_currency order_date order_paid_date",
        ),
        (
            "sla_breach_rate",
            "consultation_date consultation_type current_status resolution_time",
        ),
        (
            "resolution_time_percentiles",
            "consultation_date current_status resolution_time",
        ),
        ("repeat_contact_rate", "consultation_date consultation_id order_id"),
        ("consultation_volume_forecast", "consultation_date consultation_type"),
    ],
)
def test_report_scans_table_once_with_column_pruning(spark, small_dir, name, columns):
    assert get_scanned_columns(plan_of(QUERIES[name](spark, small_dir))) == [
        columns.split()
    ]


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("revenue_gap_by_type", "IsNotNull(order_paid_date)"),
        ("uninvoiced_paid_orders", "GreaterThan(total_invoice_gross,0.00)"),
        ("business_vs_calendar_sla", "EqualTo(current_status,done)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, either_plan, odd_dir, name, condition):
    assert condition in " ".join(
        re.findall(r"PushedFilters: .*", plan_of(QUERIES[name](spark, odd_dir)))
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_level_reconciliation",
        "month_end_revenue_comparison",
        "month_end_revenue_bridge",
    ],
)
def test_orders_and_invoices_are_reconciled_without_join(spark, small_dir, name):
    assert "Join" not in plan_of(QUERIES[name](spark, small_dir))


def test_salting_adds_no_shuffle_to_reconciliation(spark, either_plan, odd_dir):
    plan = plan_of(Layers.read(spark, odd_dir).mart_revenue_reconciliation)
    assert [
        count_operators(plan, name)
        for name in ("Scan parquet", "Exchange", "SortMergeJoin")
    ] == [2, 3, 1]


@pytest.mark.parametrize(
    "name",
    [
        "link_unlinked_consultations",
        "revenue_at_daily_fx",
        "orphan_invoice_matching",
        "rolling_resolution_sla",
    ],
)
def test_time_based_matching_avoids_nested_loop_joins_and_python_udfs(
    spark, small_dir, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas",
        plan_of(QUERIES[name](spark, small_dir)),
    )


def test_export_line_is_parsed_once(spark, small_dir):
    assert (
        plan_of(
            parse_valid_lines(read_table(spark, small_dir, "orders_csv"), "orders")
        ).count("from_csv(")
        == 1
    )
