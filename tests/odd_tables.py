"""Small synthetic raw tables that cover the edge cases the sources allow.

Values are drawn from small pools to produce duplicate IDs, tied timestamps and offsetting amounts.
The data also has nulls in any column, duplicate rows and key skew: one order and one customer
account for about a third of the rows.
"""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from careledger import rules
from careledger.sources.export_format import header_line
from tests.builders import archive_rows, at

# The last two sort differently by code point and UTF-16 code unit; the previous two are one name in NFC and NFD.
EDGE_CASE_TEXTS = [
    "",
    " ",
    'say "hi", then go',
    "back\\slash",
    "Zoë",
    "Zoë",
    "～",
    "\U0001f9f4",
]
AMOUNTS = ["49.00"] * 6 + [
    "44.00",
    "100.00",
    "109.00",
    "0.00",
    "-12.50",
    "0.01",
    "9999999999999999.99",
]
REFUNDS = ["0.00"] * 8 + ["49.00", "10.00", "5.00", "-1.00"]
CURRENCIES = ["EUR"] * 6 + ["CHF"] * 3 + ["GBP", "chf", ""]
STATUSES = ["done"] * 9 + [
    *rules.LOST_STATUSES,
    *rules.OPEN_STATUSES,
    "Done",
    "onHold",
    "",
]
TYPES = [name for names in rules.LIFECYCLE_STAGES.values() for name in names] + [
    "INQUIRY",
    "",
]

# Month boundaries, DST transitions and report cutoffs.
BASE_TIMESTAMPS = [
    "2024-10-26 22:00",
    "2024-12-31 23:30",
    "2025-02-03 08:00",
    "2025-03-28 16:00",
    "2025-04-01",
    "2025-06-26",
]
SECOND_OFFSETS = [
    0,
    0,
    0.5,
    17.999,
    18,
    522,
    3600,
    86_400,
    86_418,
    172_800,
    259_200,
    259_217,
    259_218,
    604_818,
]
DAY_OFFSETS = [0, 0, 0, 1, 2, 3, -1, 30, 31, 60, 61, 90, 91]

# Malformed values deliberately injected into export lines.
BAD_FIELDS = [
    "n/a",
    "49,00",
    "1.234",
    "2025-02-30",
    "31.01.2025",
    "2025-01-01 24:00:00",
    '"open',
    'a"b',
    " 1",
    "+1",
]


class _RowGenerator:
    def __init__(self, seed: int, size: int):
        self.random = Random(seed)
        self.size = size

    def pick(self, values):
        return self.random.choice(values)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def identifier(self, prefix: str, pool_size: int, hot_share: float = 0.3) -> str:
        if self.chance(hot_share):
            return f"{prefix}-0"
        base_id = f"{prefix}-{self.random.randrange(pool_size):X}"
        return self.pick(
            [base_id] * 20
            + [base_id.lower(), f"{base_id} ", self.pick(EDGE_CASE_TEXTS)]
        )

    def instant(self) -> datetime:
        return at(self.pick(BASE_TIMESTAMPS)) + timedelta(
            seconds=self.pick(SECOND_OFFSETS)
        )

    def arrival(self) -> datetime:
        return at("2025-06-26") + timedelta(
            days=self.random.randrange(36), seconds=self.pick(SECOND_OFFSETS)
        )

    def exchange_rate(self) -> Decimal:
        return Decimal(self.random.randrange(10**5, 10**7)) / 10**6

    def with_nulls(self, row: dict) -> dict:
        return {
            column: None if self.chance(0.06) else value
            for column, value in row.items()
        }

    def order(self) -> dict:
        ordered_at = self.instant()
        return self.with_nulls(
            {
                "order_id": self.identifier("ORD", self.size, hot_share=0.1),
                "customer_id": self.identifier("CUS", self.size // 2),
                "product_name": self.pick(
                    [*rules.SUBSCRIPTION_PRODUCTS] * 5
                    + ["occ_once"] * 3
                    + EDGE_CASE_TEXTS[:4]
                ),
                "order_date": ordered_at,
                "order_paid_date": (
                    None
                    if self.chance(0.1)
                    else ordered_at + timedelta(self.pick(DAY_OFFSETS), 3600)
                ),
                "user_country": self.pick(
                    ["DE", "DE", "AT", "CH", *EDGE_CASE_TEXTS[-2:], ""]
                ),
                "order_currency": self.pick(CURRENCIES),
                "order_amount": Decimal(self.pick(AMOUNTS)),
                "refund_amount": Decimal(self.pick(REFUNDS)),
                "order_status": self.pick(
                    ["paid", "paid", "partially_paid", "not_paid", "PAID", "paid "]
                ),
            }
        )

    def invoice(self) -> dict:
        invoice_date = self.instant().date() + timedelta(self.pick(DAY_OFFSETS))
        number = self.random.randrange(self.size * 2)
        is_refund = self.chance(0.25)
        padded_ids = [f"INV-{number:018d}", f"INV-{number:019d}"]
        edge_case_ids = [
            *padded_ids,
            f"inv-{number}",
            f"INV-{number}\n",
            "INV-" + "9" * 18,
            "",
        ]
        return self.with_nulls(
            {
                "invoice_id": (
                    None
                    if is_refund
                    else self.pick([f"INV-{number}"] * 30 + edge_case_ids)
                ),
                "order_id": self.identifier("ORD", self.size),
                "invoice_date": invoice_date,
                "refund_date": (
                    invoice_date + timedelta(self.pick(DAY_OFFSETS))
                    if is_refund
                    else None
                ),
                "total_invoice_gross": Decimal(
                    "0.00" if is_refund else self.pick(AMOUNTS)
                ),
                "invoice_currency": self.pick(CURRENCIES),
                "refund_amount": Decimal(
                    self.pick(REFUNDS[-4:] if is_refund else REFUNDS)
                ),
                "invoice_status": self.pick(["issued", "refunded", "void", ""]),
            }
        )

    def consultation(self) -> dict:
        opened_at = self.instant()
        duration = timedelta(
            seconds=self.pick(SECOND_OFFSETS) * self.pick([1] * 7 + [-1])
        )
        return self.with_nulls(
            {
                "consultation_id": self.identifier(
                    "CON", self.size // 2, hot_share=0.15
                ),
                "customer_id": self.identifier("CUS", self.size // 2),
                "order_id": (
                    None if self.chance(0.2) else self.identifier("ORD", self.size // 3)
                ),
                "consultation_date": opened_at,
                "resolution_time": (
                    at("1970-01-01") if self.chance(0.01) else opened_at + duration
                ),
                "assignee": self.pick(
                    ["queue"] * 8 + ["care_1", "care_2", "care_3"] * 2 + EDGE_CASE_TEXTS
                ),
                "consultation_type": self.pick(TYPES),
                "current_status": self.pick(STATUSES),
            }
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 15
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def snapshot(self, make_row, count: int) -> list[dict]:
        return self.with_repeats([make_row() for _ in range(count)])

    def changes(self, make_row, key_column: str) -> list[dict]:
        rows = []
        for change_id in range(self.size):
            op = self.pick(
                ["insert"] * 3 + ["update"] * 4 + ["delete", "delete", "DELETE"]
            )
            row = make_row()
            payload = (
                {key_column: row[key_column]}
                if op == "delete" and self.chance(0.7)
                else row
            )
            cdc_metadata = {
                "change_id": change_id,
                "changed_at": self.arrival(),
                "op": op,
            }
            rows.append({**dict.fromkeys(row), **payload, **cdc_metadata})
        return self.with_repeats(rows)

    def additions(self) -> list[dict]:
        events = [
            {"event_id": i, "received_at": self.arrival(), **self.invoice()}
            for i in range(self.size)
        ]
        return self.with_repeats(events + [{**events[0], "event_id": self.size}])

    def export_line(self, row: dict, entity: str) -> str:
        values = [
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
            for value in row.values()
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(values)
        line = buffer.getvalue().replace("\n", "")
        fields = line.split(",")
        fields[self.random.randrange(len(fields))] = self.pick(BAD_FIELDS)
        truncated = line[: self.random.randrange(len(line))]
        return self.pick(
            [line] * 16
            + [",".join(fields)] * 3
            + [truncated, line + ",", "", " ", header_line(entity)]
        )

    def exports(self, make_row, entity: str) -> list[dict]:
        rows = []
        for file_name in (f"{entity}_1.csv", f"{entity} 50%+=ü.csv", "_headless.csv"):
            lines = [
                self.export_line(make_row(), entity) for _ in range(self.size // 3)
            ]
            rows += archive_rows(
                file_name,
                lines if file_name.startswith("_") else [header_line(entity), *lines],
            )
        return rows


def generate_edge_case_tables(seed: int, size: int = 240) -> dict[str, list[dict]]:
    """Generate roughly ``size`` rows for each raw table, keyed by table name."""
    generator = _RowGenerator(seed, size)
    rate_dates = sorted({generator.instant().date() for _ in range(12)})[1:]
    return {
        "shop_orders": generator.snapshot(generator.order, size),
        "invoices": generator.snapshot(generator.invoice, size),
        "consultations": generator.snapshot(generator.consultation, size * 2),
        "order_changes": generator.changes(generator.order, "order_id"),
        "consultation_changes": generator.changes(
            generator.consultation, "consultation_id"
        ),
        "invoice_additions": generator.additions(),
        "orders_csv": generator.exports(generator.order, "orders"),
        "invoices_csv": generator.exports(generator.invoice, "invoices"),
        "consultations_csv": generator.exports(generator.consultation, "consultations"),
        "fx_rates": [
            {
                "rate_date": rate_date,
                "currency": currency,
                "eur_rate": generator.exchange_rate(),
            }
            for rate_date in rate_dates
            for currency in ("CHF", "GBP", "EUR")
        ],
    }
