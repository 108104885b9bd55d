"""Load and validate the inputs in ``data_dir``. Loaded tables are stored in the warehouse at ``target``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from careledger.sources import exports
from careledger.sources.quality import build_quality_report
from careledger.sources.raw import read_table
from careledger.sources.schemas import ENTITIES
from careledger.sources.warehouse import Warehouse


def scan_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "shop_orders",
) -> DataFrame:
    """Read a table from the target warehouse or, if no target is given, a raw table with its declared schema."""
    return (
        Warehouse(spark, target).read(table)
        if target
        else read_table(spark, data_dir, table)
    )


def replace_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "invoices",
) -> DataFrame:
    """Copy a raw table to the warehouse, for example to snapshot the input of a month-end close."""
    return Warehouse(spark, target).replace(table, read_table(spark, data_dir, table))


def load_orders_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the order exports into a typed table and quarantine malformed lines."""
    return _load(spark, data_dir, target, "orders")


def load_invoices_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the invoice exports into a typed table and quarantine malformed lines."""
    return _load(spark, data_dir, target, "invoices")


def load_consultations_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the consultation exports into a typed table and quarantine malformed lines."""
    return _load(spark, data_dir, target, "consultations")


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived export's header and count its valid, skipped and malformed lines."""
    audits = [
        exports.audit_archive(read_table(spark, data_dir, f"{entity}_csv"), entity)
        for entity in ENTITIES
    ]
    return reduce(DataFrame.unionByName, audits)


def raw_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with null or duplicate ids, unknown orders or codes, and inconsistent dates."""
    return build_quality_report(
        *[
            read_table(spark, data_dir, name)
            for name in ("shop_orders", "invoices", "consultations")
        ]
    )


def _load(
    spark: SparkSession, data_dir: str, target: str | None, entity: str
) -> DataFrame:
    folder = exports.resolve_export_folder(spark, data_dir, entity)
    with Warehouse(spark, target).transaction() as txn:
        exports.load_exports(txn, {entity: exports.read_lines(spark, folder)})
        return txn.read(entity)
