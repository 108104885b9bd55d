"""Tests for exactly-once streaming writes regardless of arrival order, batch boundaries and restarts."""

from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from careledger.incremental.queries import incremental_reconciliation_mart
from careledger.sources.raw import read_table, stream_table
from careledger.streaming import desk, queries, revenue
from tests.builders import (
    invoice_event,
    archive_rows,
    at,
    change,
    consultation,
    day,
    invoice,
    append_files,
    order,
)
from tests.compare import assert_rows, assert_same_rows, run_sql_spec
from tests.sessions import configured, make_unreadable, stopping_at_commit

# Job name -> (streaming input tables, static input tables).
STREAMS = {
    "stream_invoice_ingest": (["invoice_additions"], []),
    "stream_currency_gate": (["invoice_additions"], ["shop_orders", "order_changes"]),
    "stream_daily_invoice_revenue": (["invoices"], []),
    "stream_order_balance": (
        ["order_changes", "invoice_additions"],
        ["shop_orders", "invoices"],
    ),
    "stream_reconciliation_mart": (
        ["order_changes", "invoice_additions"],
        ["shop_orders", "invoices"],
    ),
    "stream_uninvoiced_alerts": (["order_changes", "invoice_additions"], ["invoices"]),
    "stream_stuck_queue": (["consultation_changes"], ["consultations"]),
    "stream_repeat_contact_orders": (["consultations"], []),
    "stream_sla_overdue_alerts": (["consultation_changes"], []),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_with_restarts(run_job, write_batch):
    """Run the job over three input batches, injecting a failure just before one commit and just after another."""
    write_batch(0)
    run_job()
    for batch_index, fail_after_commit in [(1, False), (2, True)]:
        write_batch(batch_index)
        with stopping_at_commit(1, fail_after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_job()
    return run_job()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_spec_with_restarts_and_out_of_order_input(
    spark, tmp_path, target, odd_rows, odd_dir, name
):
    streaming_tables, static_tables = STREAMS[name]
    data_dir = append_files(
        tmp_path, **{table: odd_rows[table] for table in static_tables}
    )
    shuffled_rows = {
        table: Random(1).sample(odd_rows[table], len(odd_rows[table]))
        for table in streaming_tables
    }

    def write_batch(batch_index):
        append_files(
            tmp_path,
            **{table: rows[batch_index::3] for table, rows in shuffled_rows.items()},
        )

    result_df = run_with_restarts(
        partial(getattr(queries, name), spark, data_dir, target), write_batch
    )
    assert_same_rows(result_df, run_sql_spec(name, odd_dir))


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, odd_dir, target, chosen
):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(
            conf_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    original_provider = session.conf.get(conf_key, None)
    result_df = queries.stream_daily_invoice_revenue(session, odd_dir, target)
    assert_same_rows(result_df, run_sql_spec("stream_daily_invoice_revenue", odd_dir))
    (offset_file,) = Path(target).glob("_checkpoints/*/offsets/0")
    assert (chosen or "RocksDBStateStoreProvider") in offset_file.read_text()
    assert session.conf.get(conf_key, None) == original_provider


def test_each_export_file_is_loaded_once(spark, tmp_path, target, warehouse):
    csv_dir = tmp_path / "consultations_csv"
    csv_dir.mkdir()

    def write_batch(batch_index):
        # The last line is intentionally truncated.
        (csv_dir / f"{batch_index}.csv").write_text(
            "K,C,A,2025-01-13 23:30:00,,care_1,checkin,created\n" * 2 + "K,C"
        )

    loaded_df = run_with_restarts(
        partial(queries.stream_csv_folder_ingest, spark, str(tmp_path), target),
        write_batch,
    )
    names = [f"{batch_index}.csv" for batch_index in range(3)]
    assert_rows(
        loaded_df.select("file_name", "consultation_date"),
        [(name, day("2025-01-13")) for name in names * 2],
    )
    assert_rows(
        warehouse.read("ingested_consultations_quarantine"),
        [(name, "bad_width", "K,C") for name in names],
    )


def test_each_archived_export_is_loaded_once(spark, tmp_path, target, warehouse):
    names = ["a b+%41=*.csv", "", "é/2.csv"]
    # The last line is intentionally truncated.
    lines = ["K,C,A,2025-01-13 23:30:00,,care_1,checkin,created"] * 2 + ["K,C"]
    run_job = partial(queries.stream_csv_folder_ingest, spark, str(tmp_path), target)
    run_with_restarts(
        run_job,
        lambda i: append_files(
            tmp_path, consultations_csv=archive_rows(names[i], lines)
        ),
    )
    assert_rows(run_job().select("file_name"), [(name,) for name in names * 2])
    assert_rows(
        warehouse.read("ingested_consultations_quarantine"),
        [(name, "bad_width", "K,C") for name in names],
    )


def test_currency_check_and_alerts_do_not_reread_snapshots_or_processed_files(
    spark, tmp_path, target
):
    run_check = partial(
        queries.stream_currency_gate, spark, str(tmp_path), f"{target}/gate"
    )
    run_alerts = partial(
        queries.stream_uninvoiced_alerts, spark, str(tmp_path), f"{target}/alerts"
    )
    initial_tables = {
        "shop_orders": [order("A")],
        "invoices": [invoice("A")],
        "order_changes": [change(1, "insert", order("B"))],
        "invoice_additions": [invoice_event(1, invoice("C", gross=0))],
    }
    append_files(tmp_path, **initial_tables)
    run_check(), run_alerts()
    make_unreadable(tmp_path, *initial_tables)
    append_files(
        tmp_path,
        order_changes=[
            change(2, "update", order("A")),
            change(3, "insert", order("C", order_currency="CHF")),
        ],
        invoice_additions=[
            invoice_event(2, invoice("A", gross=0)),
            invoice_event(3, invoice("C", gross=0)),
        ],
    )
    assert_rows(
        run_check().select("event_id", "verdict"),
        [(1, "unknown_order"), (2, "passed"), (3, "currency_mismatch")],
    )
    assert_rows(run_alerts().select("order_id"), [("B",), ("C",)])


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, warehouse):
    for gross in (10, 20, 30):
        data_dir = append_files(tmp_path, invoices=[invoice(gross=gross)])
    job = revenue.daily_invoice_revenue(
        stream_table(spark, data_dir, "invoices", batch_bytes=1)
    )
    assert_rows(job.catch_up(warehouse).select("event_count", "net_eur"), [(3, 60)])
    assert warehouse.snapshot().bookmarks[job.table] == 2


def test_small_stateful_batch_writes_single_file(spark, odd_dir):
    assert len(queries.stream_daily_invoice_revenue(spark, odd_dir).inputFiles()) == 1


def test_state_is_updated_once_when_batch_is_reused(spark, tmp_path, warehouse):
    payment = change(1, "insert", order())
    data_dir = append_files(
        tmp_path, invoices=[invoice("B")], invoice_additions=[], order_changes=[payment]
    )
    feeds = [
        stream_table(spark, data_dir, name)
        for name in ("order_changes", "invoice_additions")
    ]
    query = revenue.uninvoiced_payments(
        *feeds, read_table(spark, data_dir, "invoices")
    ).start(warehouse)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [1]


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    contacts = [
        consultation(consultation_date=f"2025-01-0{day_of_month}")
        for day_of_month in (5, 3, 4, 1)
    ]
    job = desk.repeat_contact_orders(
        stream_table(
            spark, append_files(tmp_path, consultations=contacts[:2]), "consultations"
        )
    )
    query = job.start(warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(warehouse.read(job.table), [])
        append_files(tmp_path, consultations=contacts[2:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.read(job.table),
        [("A", 4, at("2025-01-01"), at("2025-01-04"), at("2025-01-05"))],
    )


def test_stream_resumes_from_mart_written_by_batch_job(spark, tmp_path, target):
    data_dir = append_files(
        tmp_path, shop_orders=[order()], invoices=[], order_changes=[]
    )
    append_files(tmp_path, invoice_additions=[invoice_event(1, invoice(gross=40))])
    incremental_reconciliation_mart(spark, data_dir, target)
    append_files(tmp_path, invoice_additions=[invoice_event(2, invoice(gross=9))])
    mart_df = queries.stream_reconciliation_mart(spark, data_dir, target)
    assert_rows(mart_df.select("total_invoice_events", "is_reconciled"), [(2, True)])


def test_late_arriving_invoice_retracts_alert_if_event_time_is_before_deadline(
    spark, tmp_path, target
):
    payments = [
        change(i, "insert", order(order_id, order_paid_date="2025-07-01"))
        for i, order_id in enumerate("AB")
    ]
    data_dir = append_files(
        tmp_path, invoices=[], invoice_additions=[], order_changes=payments
    )
    assert_rows(
        queries.stream_uninvoiced_alerts(spark, data_dir, target).select("order_id"),
        [("A",), ("B",)],
    )

    events = [
        invoice_event(1, invoice("A"), "2025-07-03 23:59:59"),
        invoice_event(2, invoice("B"), "2025-07-04"),
    ]
    append_files(tmp_path, invoice_additions=events)
    assert_rows(
        queries.stream_uninvoiced_alerts(spark, data_dir, target).select("order_id"),
        [("B",)],
    )


def test_overdue_alert_fires_without_new_events(spark, tmp_path, target):
    open_consultation = consultation(
        consultation_date="2025-07-01", current_status="created"
    )
    data_dir = append_files(
        tmp_path, consultation_changes=[change(1, "insert", open_consultation)]
    )
    assert_rows(
        queries.stream_sla_overdue_alerts(spark, data_dir, target, day("2025-07-04")),
        [],
    )
    assert_rows(
        queries.stream_sla_overdue_alerts(spark, data_dir, target, day("2025-07-05")),
        [("K", at("2025-07-01"), at("2025-07-04"), None)],
    )


def test_reassignment_moves_consultation_between_queues(spark, tmp_path, target):
    reassigned = consultation(assignee=None, current_status="paymentPending")
    data_dir = append_files(
        tmp_path,
        consultations=[consultation(current_status="created")] * 2,
        consultation_changes=[change(1, "update", reassigned)],
    )
    assert_rows(
        queries.stream_stuck_queue(spark, data_dir, target), [(None, 1, 1, 0, 0)]
    )
