"""Tests for querying published tables by name and building period reports."""

import re
from pathlib import Path

import pytest

from careledger.incremental.changes import apply_change_feed
from careledger.models.layers import Layers
from careledger.models.operations import join_order_details, mart_ops_kpis
from careledger.plans.period_report import Period
from careledger.plans.queries import period_report_from_marts, publish_marts
from tests.builders import change, consultation, day, invoice, order, write_tables
from tests.compare import assert_rows, assert_same_rows, run_sql_spec, to_tuples
from tests.sessions import Stopped, plan_of, count_shuffled_rows, stopping_at_commit

JANUARY = day("2025-01-01")
JULY = day("2025-07-01")


def test_publish_is_atomic_and_removes_superseded_version(spark, tmp_path, target):
    changes = [change(1, "update", order(order_paid_date="2025-07-02"))]
    data_dir = write_tables(tmp_path, shop_orders=[order()] * 2, order_changes=changes)
    with stopping_at_commit(2), pytest.raises(Stopped):
        publish_marts(spark, data_dir, f"{target}-stopped")
    assert_rows(
        spark.sql("SELECT order_revenue_month FROM int_orders"), [(JANUARY,)] * 2
    )

    versions = [(1, JANUARY, 2, 1, 98), (2, JULY, 1, 1, 49)]
    tables = ("int_orders", "mart_revenue_reconciliation")
    expected = [
        (version, table, *totals) for version, *totals in versions for table in tables
    ]
    assert_rows(publish_marts(spark, data_dir, target), expected)
    assert [folder.name for folder in Path(target).glob("int_orders/*/*=*")] == [
        "order_revenue_month=2025-07-01"
    ]
    july_df = spark.sql(
        "SELECT order_id FROM mart_revenue_reconciliation WHERE revenue_month = DATE '2025-07-01'"
    )
    assert to_tuples(july_df) == [("A",)] and re.search(
        "PartitionFilters: .*2025-07-01", plan_of(july_df)
    )


def test_period_report_reads_only_matching_mart_partitions(spark, tmp_path, target):
    orders = [
        order("A"),
        order("B", order_date="2024-12-30"),
        order("C", order_paid_date="2025-02-01"),
    ]
    contacts = [
        consultation(consultation_date=f"2025-0{month}-13 10:00") for month in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=orders, invoices=[invoice("A")], consultations=contacts
    )
    period_report_from_marts(spark, data_dir, target, ["all"])

    report_df = period_report_from_marts(
        spark, f"{tmp_path}/absent", target, ["2025-01"]
    )
    overall = {
        metric: value for _, kind, metric, value in to_tuples(report_df) if kind is None
    }
    expected = {
        "total_orders": 2,
        "median_days": 11,
        "net_revenue_eur": 98,
        "gap_share": 0.5,
        "repeat_contact_rate": 1,
    }
    assert {name: overall[name] for name in expected} == expected and len(overall) == 18
    plan = plan_of(report_df)
    scans = re.findall(
        r"Location: .*\n(.*)\n(?:PushedFilters.*\n)?ReadSchema: .*(?:_diff_|consultation_id)",
        plan,
    )
    assert (
        "Join" not in plan
        and len(scans) >= 4
        and all("PartitionFilters" in scan for scan in scans)
    )


def test_period_parses_month_quarter_and_range():
    periods = {
        name: Period.named(name)
        for name in ("all", "2025-01", "2025-Q3", "2025-01..2025-07")
    }
    assert [(period.first_month, period.last_month) for period in periods.values()] == [
        (None, None),
        (JANUARY, JANUARY),
        (JULY, day("2025-09-01")),
        (JANUARY, JULY),
    ]
    with pytest.raises(ValueError, match="a quarter"):
        Period.named("2025-Q5")


def test_change_feed_merge_does_not_shuffle_unchanged_rows(spark, at_scale):
    snapshot_df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS key", "'old' AS state"
    )
    op_expr = "IF(id = 1, 'delete', 'update') AS op"
    changes_df = spark.range(10).selectExpr(
        "id AS change_id", op_expr, "nullif(id, 0) AS key", "'new' AS state"
    )
    merged_df = apply_change_feed(snapshot_df, changes_df, "key")
    assert 0 < count_shuffled_rows(spark, merged_df.toArrow) < 100
    assert_rows(
        merged_df,
        [
            (key or None, "new" if 1 < key < 10 else "old")
            for key in range(10_000)
            if key != 1
        ],
    )


def test_skewed_join_key_does_not_shuffle_other_orders_twice(spark, at_scale):
    contacts_df = spark.range(12_000).selectExpr(
        "id AS consultation_id", "IF(id < 10000, id, 0) AS order_id"
    )
    joined_df = join_order_details(contacts_df, spark.range(10_000).toDF("order_id"))
    assert 32_000 <= count_shuffled_rows(spark, joined_df.toArrow) < 33_000


def test_ops_mart_matches_sql_spec_when_rules_are_applied_after_join(
    spark, either_plan, odd_dir
):
    layers = Layers.read(spark, odd_dir)
    mart_df = mart_ops_kpis(layers.stg_consultations, layers.int_orders, staged=True)
    assert_same_rows(mart_df, run_sql_spec("mart_ops_kpis", odd_dir))
