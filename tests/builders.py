"""Test data builders for the raw tables. All IDs, names and amounts are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from careledger.models.layers import Layers
from careledger.sources.schemas import AMOUNT, DAY, TIMESTAMP, RAW_TABLES


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


day = date.fromisoformat


def order(order_id: str | None = "A", **overrides) -> dict:
    """Build an order row. Defaults to a paid order of 49 EUR."""
    defaults = {
        "customer_id": "C",
        "product_name": "occ_monthly",
        "order_date": "2025-01-10 09:00",
        "order_paid_date": "2025-01-10 10:00",
        "user_country": "DE",
        "order_currency": "EUR",
        "order_amount": 49,
        "refund_amount": 0,
        "order_status": "paid",
    }
    return {"order_id": order_id, **defaults, **overrides}


def invoice(order_id: str | None = "A", gross=49, refund=0, **overrides) -> dict:
    """Build an invoice row. The defaults match the default order."""
    defaults = {
        "invoice_id": "INV-1" if gross else None,
        "invoice_date": "2025-01-10",
        "invoice_currency": "EUR",
        "invoice_status": "issued" if gross else "refunded",
    }
    return {
        "order_id": order_id,
        "total_invoice_gross": gross,
        "refund_amount": refund,
        **defaults,
        **overrides,
    }


def consultation(consultation_id: str | None = "K", **overrides) -> dict:
    """Build a consultation row. Defaults to a check-in on the default order, resolved in two hours."""
    defaults = {
        "customer_id": "C",
        "order_id": "A",
        "consultation_date": "2025-01-13 10:00",
        "resolution_time": "2025-01-13 12:00",
        "assignee": "care_1",
        "consultation_type": "checkin",
        "current_status": "done",
    }
    return {"consultation_id": consultation_id, **defaults, **overrides}


def change(
    change_id: int, op: str, row: dict, changed_at: str = "2025-07-01 12:00"
) -> dict:
    """Build a change feed (CDC) record."""
    return {"change_id": change_id, "changed_at": changed_at, "op": op, **row}


def invoice_event(
    event_id: int, row: dict, received_at: str = "2025-07-01 12:00"
) -> dict:
    """Build an invoice feed event."""
    return {"event_id": event_id, "received_at": received_at, **row}


def archive_rows(file_name: str, lines: Iterable[str]) -> list[dict]:
    """Build the archive table rows for an export file, one per line."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Dates and times may be strings; amounts, strings or integers."""
    parsers = {TIMESTAMP: at, DAY: day, AMOUNT: Decimal}

    def coerce_value(value, data_type):
        return (
            parsers[data_type](value)
            if data_type in parsers and isinstance(value, str | int)
            else value
        )

    schema = RAW_TABLES[table]
    columns = {
        field.name: [coerce_value(row.get(field.name), field.dataType) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with a raw table's schema."""
    return spark.createDataFrame(arrow_table(table, rows), RAW_TABLES[table])


def pairs(
    spark: SparkSession, rows: Sequence[tuple], key_type: pa.DataType = pa.string()
) -> DataFrame:
    """Build a DataFrame with ``key`` and ``value`` columns."""
    keys = [key for key, _ in rows]
    values = [value for _, value in rows]
    return spark.createDataFrame(
        pa.table(
            {"key": pa.array(keys, key_type), "value": pa.array(values, pa.int64())}
        )
    )


def make_layers(spark: SparkSession, **tables: Sequence[dict]) -> Layers:
    """Build the model layers from the given raw rows; other tables are empty."""
    return Layers(lambda name: make_df(spark, name, tables.get(name, [])))


def read_raw_rows(data_dir: str, table: str) -> list[dict]:
    """Read a raw table's rows from a data directory."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a data directory with one Parquet file per raw table; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_files(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each of the given raw tables in a data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        file_name = f"{uuid4().hex}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(arrow_table(name, rows), table_dir / f"_{file_name}")
        (table_dir / f"_{file_name}").rename(table_dir / file_name)
    return str(data_dir)
