"""Streaming ingestion jobs that validate and append incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.basics import case_when
from careledger.incremental.changes import append_new_rows, deduplicate_batch
from careledger.incremental.tables import OrderCurrencies
from careledger.models.intermediate import int_invoices
from careledger.models.staging import stg_consultations, stg_invoices
from careledger.operators.joins import find_hot_keys, salted_join
from careledger.sources.exports import parse_valid_lines, get_rejected_lines
from careledger.sources.warehouse import Transaction
from careledger.streaming.sink import StreamJob


def ingest_consultation_exports(
    lines: DataFrame, table: str = "ingested_consultations"
) -> StreamJob:
    """Stage and append the valid lines of consultation exports. Malformed lines go to ``TABLE_quarantine``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lineage_columns = ("file_name",)
        txn.append(
            table,
            stg_consultations(
                parse_valid_lines(batch_df, "consultations", lineage_columns),
                lineage_columns,
            ),
        )
        txn.append(f"{table}_quarantine", get_rejected_lines(batch_df, "consultations"))

    return StreamJob(table, lines, process_batch)


def invoice_events(
    additions: DataFrame, table: str = "ingested_invoice_events"
) -> StreamJob:
    """Apply the invoice rules and append the events, deduplicated by ``event_id``.

    An event can be redelivered after any delay, so each batch is deduplicated against the stored table.
    """
    transformed_df = int_invoices(
        stg_invoices(additions, keep=("event_id", "received_at"))
    )
    return StreamJob(
        table,
        transformed_df,
        lambda txn, batch_df: append_new_rows(txn, table, batch_df, "event_id"),
    )


def validate_invoice_currencies(
    additions: DataFrame,
    currencies: OrderCurrencies,
    table: str = "gated_invoice_events",
) -> StreamJob:
    """Append events that match a current or past currency of their order. The rest go to ``TABLE_quarantine``.

    ``currencies`` must be stored in the same warehouse.
    """
    quarantine_table = f"{table}_quarantine"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        events = deduplicate_batch(txn, batch_df, "event_id", table, quarantine_table)
        validated_df = txn.keep(
            with_currency_status(events, currencies.rows_named_in(txn, batch_df))
        )
        txn.append(table, validated_df.filter(F.col("verdict") == "passed"))
        txn.append(quarantine_table, validated_df.filter(F.col("verdict") != "passed"))

    return StreamJob(table, additions, process_batch)


def with_currency_status(events: DataFrame, order_states: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to the events: ``passed``, ``currency_mismatch`` or ``unknown_order``."""
    # Wrap the currency in a struct to make the join key null-safe.
    order_currencies = order_states.select(
        "order_id", F.struct(F.col("order_currency").alias("code")).alias("currency")
    )
    known_orders = (
        order_currencies.select("order_id")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    allowed_currencies = order_currencies.distinct().withColumn(
        "is_allowed", F.lit(True)
    )
    enriched_df = events.withColumn(
        "currency", F.struct(F.col("invoice_currency").alias("code"))
    )
    hot_keys = find_hot_keys(events, ["order_id"])
    enriched_df = salted_join(
        enriched_df,
        known_orders,
        ["order_id"],
        "left",
        hot_keys,
        spread_by=["event_id"],
    )
    enriched_df = salted_join(
        enriched_df,
        allowed_currencies,
        ["order_id", "currency"],
        "left",
        hot_keys,
        spread_by=["event_id"],
    )
    status = case_when(
        [(F.col("is_allowed"), "passed"), (F.col("is_known"), "currency_mismatch")],
        "unknown_order",
    )
    return enriched_df.select(*events.columns, status.alias("verdict"))
