"""Tests for the command-line interface."""

import csv

import pytest

from careledger import cli
from tests.builders import invoice, order, write_tables
from tests.compare import assert_rows


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_tables(
        tmp_path / "raw", shop_orders=[order("A"), order("B")], invoices=[invoice("A")]
    )


def test_prints_report(data_dir, capsys):
    cli.main(["revenue_gap_by_type", data_dir])
    assert "3. missing_invoice" in capsys.readouterr().out


@pytest.mark.parametrize(("grace_days", "flagged"), [("2", ["B"]), ("3", [])])
def test_applies_report_options_and_writes_output(
    data_dir, tmp_path, grace_days, flagged
):
    options = ["--as-of", "2025-01-13", "--grace-days", grace_days]
    cli.main(
        [
            "uninvoiced_paid_orders",
            data_dir,
            *options,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    readers = [
        csv.DictReader(part_file.read_text().splitlines())
        for part_file in (tmp_path / "out").glob("*.csv")
    ]
    assert [row["order_id"] for reader in readers for row in reader] == flagged


def test_groups_kpi_by_custom_columns(spark, data_dir, tmp_path):
    cli.main(
        [
            "order_completion_rate",
            data_dir,
            "--by",
            "customer_id",
            "user_country",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(False, "C", "DE", 2, 2, 1.0), (True, None, None, 2, 2, 1.0)],
    )


def test_exports_table_written_by_previous_run(spark, data_dir, target, tmp_path):
    cli.main(["stg_customers", data_dir, "--target", target])
    cli.main(
        [
            "scan_table",
            data_dir,
            "--target",
            target,
            "--table",
            "stg_customers",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("C", "DE")])


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream_stuck_queue" in capsys.readouterr().out
