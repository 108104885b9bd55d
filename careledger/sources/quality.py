"""Data quality checks that validate the raw tables against the models' implicit assumptions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import coalesce_false, coalesce_zero
from careledger.functions.billing import invoice_surrogate_key
from careledger.functions.clock import utc_date
from careledger.functions.desk import status_category


def build_quality_report(
    orders: DataFrame, invoices: DataFrame, consultations: DataFrame
) -> DataFrame:
    """Return the failed and total row counts for each raw table and check.

    A row may fail several checks, and all rows that share a duplicate id count as failed.
    """
    invoice_key = invoice_surrogate_key(
        "order_id", "invoice_id", "invoice_status", "refund_amount"
    )
    results = [
        _check_rows(
            "shop_orders",
            orders,
            null_id=F.isnull("order_id"),
            null_amount=F.isnull("order_amount") | F.isnull("refund_amount"),
            other_currency=_has_no_fx_rate("order_currency"),
            paid_before_order=utc_date("order_paid_date") < utc_date("order_date"),
        ),
        _check_rows(
            "invoices",
            invoices,
            null_order=F.isnull("order_id"),
            null_amount=F.isnull("total_invoice_gross") | F.isnull("refund_amount"),
            other_currency=_has_no_fx_rate("invoice_currency"),
        ),
        _check_rows(
            "consultations",
            consultations,
            null_id=F.isnull("consultation_id"),
            unknown_status=status_category("current_status") == rules.UNKNOWN_CATEGORY,
            done_without_end=(F.col("current_status") == rules.DONE)
            & F.isnull("resolution_time"),
            ends_before_start=F.col("resolution_time") < F.col("consultation_date"),
        ),
        _check_duplicates("invoices", invoices, invoice_key, "repeated_key"),
        _check_duplicates(
            "consultations", consultations, F.col("consultation_id"), "repeated_id"
        ),
        _check_order_ids(
            shop_orders=orders, invoices=invoices, consultations=consultations
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def _has_no_fx_rate(currency_column: str) -> Column:
    return ~coalesce_false(
        F.col(currency_column).isin(rules.REPORTING_CURRENCY, *rules.EUR_RATES)
    )


def _check_rows(table: str, df: DataFrame, **failure_conditions: Column) -> DataFrame:
    return _aggregate_checks(
        df,
        *[
            _check_result(table, check, is_invalid, F.lit(1))
            for check, is_invalid in failure_conditions.items()
        ]
    )


def _check_duplicates(table: str, df: DataFrame, key: Column, check: str) -> DataFrame:
    key_counts = df.groupBy(key.alias("key")).count()
    return _aggregate_checks(
        key_counts,
        _check_result(
            table, check, F.isnotnull("key") & (F.col("count") > 1), F.col("count")
        ),
    )


def _check_order_ids(**tables: DataFrame) -> DataFrame:
    """Check for duplicate and orphaned order ids. Counting rows per id over a union of the tables avoids a join."""
    order_id_dfs = [
        df.select("order_id", F.lit(name).alias("source"))
        for name, df in tables.items()
    ]
    row_counts = [F.count_if(F.col("source") == name).alias(name) for name in tables]
    has_id = F.isnotnull("order_id")
    order_count = F.col("shop_orders")
    return _aggregate_checks(
        reduce(DataFrame.union, order_id_dfs).groupBy("order_id").agg(*row_counts),
        _check_result(
            "shop_orders", "repeated_id", has_id & (order_count > 1), order_count
        ),
        _check_result(
            "invoices", "unknown_order", has_id & (order_count == 0), F.col("invoices")
        ),
        _check_result(
            "consultations",
            "unknown_order",
            has_id & (order_count == 0),
            F.col("consultations"),
        ),
    )


def _check_result(
    table: str, check: str, is_invalid: Column, row_count: Column
) -> Column:
    """Build the aggregate expression for one report row. Each input row represents ``row_count`` raw rows."""
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        coalesce_zero(F.sum(F.when(is_invalid, row_count))).alias("failed_rows"),
        coalesce_zero(F.sum(row_count)).alias("total_rows"),
    )


def _aggregate_checks(df: DataFrame, *check_results: Column) -> DataFrame:
    return df.agg(F.array(*check_results).alias("outcomes")).select(
        F.inline("outcomes")
    )
