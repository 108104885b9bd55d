"""Test parsing and validation of export files. All lines are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from careledger.sources import exports, queries
from careledger.sources.export_format import header_line, verdict
from tests.builders import archive_rows, at, day, make_df, order
from tests.compare import assert_rows, assert_same_rows

VALID_INVOICE_LINE = "INV-1,A,2025-01-10,,49.00,EUR,0,issued"


def make_lines_df(spark, lines):
    return make_df(spark, "invoices_csv", archive_rows("export.csv", lines))


def assert_line_statuses(spark, entity, expected):
    lines = make_lines_df(spark, expected)
    assert_rows(lines.select("line", verdict(lines.line, entity)), expected.items())


def test_classifies_lines_by_validation_error(spark):
    expected = {
        VALID_INVOICE_LINE: "accepted",
        ",,,,,,,": "accepted",
        '"","","","","","","",""': "accepted",
        '"a,""b""",A,"2025-01-10",,"-49.5",EUR,9999999999999999.99, x ': "accepted",
        "": "skipped",
        header_line("invoices"): "skipped",
        '"open' + VALID_INVOICE_LINE: "bad_quote",
        'a"b,too,short': "bad_quote",
        '"a" ,,,,,,,': "bad_quote",
        " ": "bad_width",
        VALID_INVOICE_LINE + ",": "bad_width",
        VALID_INVOICE_LINE.replace("49.00", "49,00"): "bad_width",
        header_line("invoices").upper(): "bad_value",
    }
    bad_amounts = [
        "n/a",
        '"49,00"',
        "€49",
        "49.001",
        "49.",
        ".5",
        "+49",
        " 49",
        "1e3",
        "1" * 17,
        "٤٩",
    ]
    expected |= {
        VALID_INVOICE_LINE.replace("49.00", amount): "bad_value"
        for amount in bad_amounts
    }
    bad_dates = ["10.01.2025", "2025-1-10", "2025-01-10 00:00:00", "12025-01-10"]
    expected |= {
        VALID_INVOICE_LINE.replace("2025-01-10", text): "bad_value"
        for text in bad_dates
    }
    assert_line_statuses(spark, "invoices", expected)


def test_accepts_only_valid_times_of_day(spark):
    bad_times = [
        "24:00:00",
        "10:60:00",
        "23:59:60",
        "1:00:00",
        "10:00",
        "10:00:00.5",
        "10:00:00Z",
    ]
    expected = dict.fromkeys(bad_times, "bad_value") | dict.fromkeys(
        ["00:00:00", "19:09:09", "23:59:59"], "accepted"
    )
    assert_line_statuses(
        spark,
        "consultations",
        {f"K,C,A,2025-01-10 {text},,,,": status for text, status in expected.items()},
    )


def test_accepts_only_valid_calendar_dates(spark):
    candidates = [
        (year, month, day_num)
        for year in (2023, 2024)
        for month in range(14)
        for day_num in range(33)
    ]
    candidates += [(year, 2, 29) for year in range(10_000)]
    valid_dates = []
    for date_parts in candidates:
        try:
            valid_dates.append((date(*date_parts),))
        except ValueError:
            continue
    lines = make_lines_df(
        spark,
        [
            f",,{year:04}-{month:02}-{day_num:02},,,,,"
            for year, month, day_num in candidates
        ],
    )
    assert_rows(
        exports.parse_valid_lines(lines, "invoices").select("invoice_date"), valid_dates
    )


def test_arbitrary_text_round_trips_through_export_files(spark, at_scale):
    rng = Random(1)
    invisible_chars = [" ", "\t", "\r", "\0", "\uffff", "\ufeff"]
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        "#",
        "'",
        "a",
        "ü",
        "\U0001f9f4",
        "null",
        *invisible_chars,
    ]
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(6)]
        for _ in range(3000)
    ]
    rows.append(['""' * 50_000, "x" * 100_000, "", "", "", ""])
    # This timestamp falls in a DST gap in the session time zone.
    timestamp = "2025-03-09 02:30:00"

    def to_csv_line(fields):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            [*fields[:3], timestamp, "", *fields[3:]]
        )
        return buffer.getvalue().removesuffix("\r\n")

    export_dir = exports.restore_exports(make_lines_df(spark, map(to_csv_line, rows)))
    values = [[text or None for text in fields] for fields in rows]
    expected = [(*fields[:3], at(timestamp), None, *fields[3:]) for fields in values]
    assert_rows(
        exports.parse_valid_lines(
            exports.read_lines(spark, export_dir), "consultations"
        ),
        expected,
    )


def test_loads_directory_and_quarantines_malformed_lines(
    spark, tmp_path, target, warehouse
):
    export_dir = tmp_path / "invoices_csv"
    export_dir.mkdir()
    unclosed_quote = '"INV-2,A'
    windows_text = "\r\n".join(
        [header_line("invoices"), unclosed_quote, VALID_INVOICE_LINE, ""]
    )
    (export_dir / "50% + more.csv").write_bytes(windows_text.encode("utf-8-sig"))
    (export_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"{VALID_INVOICE_LINE}\n\nINV-3,A".encode())
    )

    loaded = queries.load_invoices_csv(spark, str(tmp_path), target)

    assert_rows(
        loaded,
        [
            (
                "INV-1",
                "A",
                day("2025-01-10"),
                None,
                Decimal(49),
                "EUR",
                Decimal(0),
                "issued",
            )
        ]
        * 2,
    )
    assert_rows(
        warehouse.read("invoices_quarantine"),
        [
            ("50% + more.csv", "bad_quote", unclosed_quote),
            ("packed.csv.gz", "bad_width", "INV-3,A"),
        ],
    )


def test_restore_preserves_file_names(spark):
    names = ["", "_hidden.csv", ".dot", "a/b=c %41+ü.csv", "007", "star*[1].csv"]
    archive = make_df(
        spark,
        "orders_csv",
        [row for name in names for row in archive_rows(name, ["line"])],
    )
    assert_rows(
        exports.read_lines(spark, exports.restore_exports(archive)),
        [(name, "line") for name in names],
    )


def test_restore_preserves_leading_bom_on_any_line(spark):
    export_dir = exports.restore_exports(
        make_lines_df(spark, ["\ufeff" + VALID_INVOICE_LINE] * 2).coalesce(1)
    )
    loaded = exports.parse_valid_lines(
        exports.read_lines(spark, export_dir), "invoices"
    )
    assert_rows(loaded.select("invoice_id"), [("\ufeffINV-1",)] * 2)


def test_audit_requires_header_on_first_line(spark):
    header = header_line("invoices")
    rows = archive_rows("good", [header, VALID_INVOICE_LINE, "", "x"]) + archive_rows(
        "late", [VALID_INVOICE_LINE, header, '"']
    )
    assert_rows(
        exports.audit_archive(make_df(spark, "invoices_csv", rows), "invoices"),
        [
            ("invoices", "good", True, 4, 2, 0, 1, 0, 1),
            ("invoices", "late", False, 3, 1, 1, 0, 0, 1),
        ],
    )


def test_csv_round_trip_is_lossless(spark, at_scale, tmp_path):
    edge_case = order(
        product_name=' say "hi", \\ ',
        order_date="2025-03-09 02:30:00.123456",
        order_amount="-0.01",
    )
    orders = make_df(spark, "shop_orders", [order(), edge_case, {}])
    exports.write_csv(orders, str(tmp_path / "orders"))
    assert_same_rows(
        exports.read_raw_csv(spark, str(tmp_path / "orders"), "orders"), orders
    )


def test_strict_reader_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text(
        f"{header_line('invoices')}\n{VALID_INVOICE_LINE.replace('49.00', 'n/a')}\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING"):
        exports.read_raw_csv(spark, str(tmp_path), "invoices").collect()
