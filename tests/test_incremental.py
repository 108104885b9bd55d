"""Test that incremental loads match a full rebuild regardless of batch boundaries, ordering or replays."""

from random import Random

import pytest

from careledger.incremental import keyed, queries
from careledger.incremental.marts import CurrentOpsMart, CurrentReconciliation
from careledger.incremental.restatement import PUBLISHED_MART
from careledger.incremental.tables import CurrentOrders, InvoiceRollup, StatusHistory
from careledger.models.layers import Layers
from careledger.sources.raw import read_table
from tests.builders import (
    invoice_event,
    at,
    change,
    consultation,
    day,
    make_df,
    invoice,
    append_files,
    order,
    write_tables,
)
from tests.compare import assert_rows, assert_same_rows, run_sql_spec
from tests.sessions import (
    Stopped,
    make_unreadable,
    count_shuffled_rows,
    stopping_at_commit,
)

JOBS = {
    "merge_order_changes": CurrentOrders(),
    "incremental_invoice_rollup": InvoiceRollup(),
    "consultation_status_history": StatusHistory(),
    "incremental_reconciliation_mart": CurrentReconciliation(),
    "incremental_ops_mart": CurrentOpsMart(),
}


def start(spark, warehouse, job, **snapshots):
    with warehouse.transaction() as txn:
        job.start(
            txn,
            *[make_df(spark, name, snapshots.get(name, [])) for name in job.snapshots],
        )


def apply(spark, warehouse, job, **feeds):
    with warehouse.transaction() as txn:
        job.apply(
            txn, *[make_df(spark, name, feeds.get(name, [])) for name in job.feeds]
        )
    return job.rows(warehouse.snapshot())


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_and_replayed_batches(
    spark, warehouse, odd_dir, odd_rows, monkeypatch, name
):
    monkeypatch.setattr(keyed, "FOLD_SHARE", 100)
    job, rng = JOBS[name], Random(1)
    with warehouse.transaction() as txn:
        job.start(txn, *[read_table(spark, odd_dir, table) for table in job.snapshots])
    shuffled_feeds = {
        feed: rng.sample(odd_rows[feed], len(odd_rows[feed])) for feed in job.feeds
    }
    for offset in (0, 1, 0):
        result_df = apply(
            spark,
            warehouse,
            job,
            **{feed: rows[offset::2] for feed, rows in shuffled_feeds.items()},
        )
    assert_same_rows(result_df, run_sql_spec(name, odd_dir))


@pytest.mark.parametrize(
    "name", ["merge_order_changes", "incremental_reconciliation_mart"]
)
def test_interrupted_job_resumes_from_first_uncommitted_batch(
    spark, small_dir, target, warehouse, name
):
    with stopping_at_commit(3), pytest.raises(Stopped):
        getattr(queries, name)(spark, small_dir, target, batches=3)
    assert_same_rows(
        getattr(queries, name)(spark, small_dir, target, batches=3),
        run_sql_spec(name, small_dir),
    )
    assert len((warehouse.root / "_commits").names("*.json")) == 4


def test_rerun_reads_only_new_feed_files_and_includes_late_arriving_rows(
    spark, tmp_path, target
):
    initial_changes = [
        change(5, "delete", {"order_id": "A"}),
        change(6, "insert", order("B"), "2025-07-09"),
    ]
    data_dir = append_files(
        tmp_path, shop_orders=[order("A")], order_changes=initial_changes
    )
    assert_rows(
        queries.merge_order_changes(spark, data_dir, target).select("order_id"),
        [("B",)],
    )

    make_unreadable(tmp_path, "shop_orders", "order_changes")
    append_files(
        tmp_path,
        order_changes=[
            change(1, "insert", order("C"), "2025-06-01"),
            change(2, "update", order("A")),
        ],
    )
    assert_rows(
        queries.merge_order_changes(spark, data_dir, target).select("order_id"),
        [("B",), ("C",)],
    )


def test_change_replaces_all_rows_for_key_and_null_key_is_quarantined_once(
    spark, warehouse
):
    job = CurrentOrders()
    start(
        spark,
        warehouse,
        job,
        shop_orders=[order("A"), order("A"), order(None), order("B"), order("B")],
    )
    changes = [
        change(1, "update", order("A", order_amount=None)),
        change(2, "delete", {"order_id": None}),
    ]
    for _ in range(2):
        current_df = apply(spark, warehouse, job, order_changes=changes * 2)
    assert_rows(
        current_df.select("order_id", "order_amount"),
        [("A", None), (None, 49), ("B", 49), ("B", 49)],
    )
    assert_rows(warehouse.read(f"{job.table}_quarantine").select("change_id"), [(2,)])


def test_late_arriving_change_splits_existing_validity_interval(spark, warehouse):
    def make_change(change_id, status):
        return change(
            change_id,
            "update",
            consultation(current_status=status),
            f"2025-07-0{change_id}",
        )

    apply(
        spark,
        warehouse,
        StatusHistory(),
        consultation_changes=[make_change(1, "created"), make_change(3, "created")],
    )
    history_df = apply(
        spark, warehouse, StatusHistory(), consultation_changes=[make_change(2, "done")]
    )
    assert_rows(
        history_df.select("change_id", "current_status", "valid_to"),
        [
            (1, "created", at("2025-07-02")),
            (2, "done", at("2025-07-03")),
            (3, "created", None),
        ],
    )


def test_reconciliation_rewrites_only_affected_orders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_SHARE", 100)
    job = CurrentReconciliation()
    unchanged_ids = [f"quiet {i}" for i in range(20)]
    orders = [
        order(order_id) for order_id in ("late", "reversed", None, *unchanged_ids)
    ]
    start(spark, warehouse, job, shop_orders=orders, invoices=[invoice("reversed")])
    mart_df = apply(
        spark,
        warehouse,
        job,
        order_changes=[change(1, "update", order("reversed", order_paid_date=None))],
        invoice_additions=[
            invoice_event(1, invoice("late")),
            invoice_event(2, invoice(None)),
        ],
    )
    orphan_type = "1. invoice_without_order"
    changed_rows = [
        ("late", "6. no_mismatch"),
        ("reversed", orphan_type),
        (None, orphan_type),
    ]
    unchanged_rows = [
        (order_id, "3. missing_invoice") for order_id in (None, *unchanged_ids)
    ]
    assert_rows(
        mart_df.select("order_id", "discrepancy_type"), changed_rows + unchanged_rows
    )

    assert_rows(
        warehouse.read(f"{job.table}_changed").select("order_id"),
        [("late",), ("reversed",), (None,)],
    )


def test_reassigning_consultation_updates_counts_for_both_orders(spark, warehouse):
    job = CurrentOpsMart()
    links = {"K1": "A", "K2": "A", "K3": "A", "K4": "B", "K5": None, "K6": None}
    consultations = [
        consultation(id_, order_id=order_id) for id_, order_id in links.items()
    ]
    start(
        spark,
        warehouse,
        job,
        consultations=consultations,
        shop_orders=[order("A"), order("B")],
    )
    changes = [
        change(i, "update", consultation(id_, order_id="B"))
        for i, id_ in enumerate(["K3", "K5"])
    ]
    mart_df = apply(spark, warehouse, job, consultation_changes=changes)
    assert_rows(
        mart_df.select("consultation_id", "order_consultation_count"),
        [("K1", 2), ("K2", 2), ("K3", 3), ("K4", 3), ("K5", 3), ("K6", None)],
    )


def test_ops_mart_initial_load_does_not_shuffle_unlinked_consultations(
    spark, warehouse
):
    job = CurrentOpsMart()
    consultations = [consultation(f"K{i}", order_id=None) for i in range(500)]
    assert (
        count_shuffled_rows(
            spark, lambda: start(spark, warehouse, job, consultations=consultations)
        )
        < 50
    )
    assert job.rows(warehouse.snapshot()).count() == 500


def test_updating_existing_bucketed_ops_mart_leaves_no_stale_rows(spark, warehouse):
    job = CurrentOpsMart()
    snapshots = {
        "consultations": [consultation("K1", order_id="A")],
        "shop_orders": [order("B")],
    }
    start(spark, warehouse, job, **snapshots)
    layers = Layers.of(
        **{name: make_df(spark, name, rows) for name, rows in snapshots.items()}
    )
    with warehouse.transaction() as txn:
        keyed.KeyedTable(job.table, "consultation_id").fill(txn, layers.mart_ops_kpis)
    mart_df = apply(
        spark,
        warehouse,
        job,
        consultation_changes=[change(1, "update", consultation("K1", order_id="B"))],
    )
    assert_rows(mart_df.select("consultation_id", "order_id"), [("K1", "B")])


def test_backfill_leaves_other_month_partitions_unchanged(
    spark, tmp_path, target, warehouse
):
    paid_dates = {"may": "2025-05-05", "june": "2025-06-05", "moved": "2025-06-06"}
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            order(order_id, order_paid_date=paid_date)
            for order_id, paid_date in paid_dates.items()
        ],
        order_changes=[
            change(1, "update", order("moved", order_paid_date="2025-07-02"))
        ],
        invoice_additions=[
            invoice_event(1, invoice("may")),
            invoice_event(2, invoice("june")),
        ],
    )
    may_files = []
    for _ in range(2):
        report_df = queries.backfill_revenue_month(
            spark, data_dir, target, day("2025-06-01")
        )
        may = (day("2025-05-01"), "3. missing_invoice", 1, 49, 49)
        june = (day("2025-06-01"), "6. no_mismatch", 1, 0, 0)
        assert_rows(report_df, [may, june])
        may_files.append(
            [
                path
                for path in warehouse.read(PUBLISHED_MART).inputFiles()
                if "=2025-05-01" in path
            ]
        )
    assert may_files[0] == may_files[1] != []

    with pytest.raises(ValueError, match="first day"):
        queries.backfill_revenue_month(spark, data_dir, target, day("2025-06-15"))
