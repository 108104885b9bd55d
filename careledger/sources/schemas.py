"""Declared schemas of the inputs. The source systems enforce no key constraints, and every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DAY = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
POSITION = LongType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


ORDERS = StructType(
    _fields(
        order_id=TEXT,
        customer_id=TEXT,
        product_name=TEXT,
        order_date=TIMESTAMP,
        order_paid_date=TIMESTAMP,
        user_country=TEXT,
        order_currency=TEXT,
        order_amount=AMOUNT,
        refund_amount=AMOUNT,
        order_status=TEXT,
    )
)
INVOICES = StructType(
    _fields(
        invoice_id=TEXT,
        order_id=TEXT,
        invoice_date=DAY,
        refund_date=DAY,
        total_invoice_gross=AMOUNT,
        invoice_currency=TEXT,
        refund_amount=AMOUNT,
        invoice_status=TEXT,
    )
)
CONSULTATIONS = StructType(
    _fields(
        consultation_id=TEXT,
        customer_id=TEXT,
        order_id=TEXT,
        consultation_date=TIMESTAMP,
        resolution_time=TIMESTAMP,
        assignee=TEXT,
        consultation_type=TEXT,
        current_status=TEXT,
    )
)

_CHANGE_HEADER = _fields(change_id=POSITION, changed_at=TIMESTAMP, op=TEXT)
_EXPORT_ARCHIVE = StructType(_fields(file_name=TEXT, line_no=POSITION, line=TEXT))

# Record schema of each entity's export files.
ENTITIES = {"orders": ORDERS, "invoices": INVOICES, "consultations": CONSULTATIONS}

# Schema of each raw table, keyed by its name in the data folder.
RAW_TABLES = {
    "shop_orders": ORDERS,
    "invoices": INVOICES,
    "consultations": CONSULTATIONS,
    "order_changes": StructType(_CHANGE_HEADER + ORDERS.fields),
    "consultation_changes": StructType(_CHANGE_HEADER + CONSULTATIONS.fields),
    "invoice_additions": StructType(
        _fields(event_id=POSITION, received_at=TIMESTAMP) + INVOICES.fields
    ),
    "orders_csv": _EXPORT_ARCHIVE,
    "invoices_csv": _EXPORT_ARCHIVE,
    "consultations_csv": _EXPORT_ARCHIVE,
    "fx_rates": StructType(
        _fields(rate_date=DAY, currency=TEXT, eur_rate=DecimalType(10, 6))
    ),
}
