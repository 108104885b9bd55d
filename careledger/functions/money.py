"""Exact decimal arithmetic on monetary amounts.

Orders and invoices are reconciled with zero tolerance, so this module avoids rounding and floating point.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import (
    ColumnOrName,
    as_column,
    case_when,
    coalesce_zero,
)

SOURCE_TOTAL_TYPE = "decimal(38,2)"
EUR_TOTAL_TYPE = "decimal(38,4)"

Rates = Mapping[str, Decimal]


def fixed_eur_rate(currency: ColumnOrName, rates: Rates = rules.EUR_RATES) -> Column:
    """Return the fixed rate in EUR per currency unit, defaulting to 1 for unknown or null currencies."""
    currency = as_column(currency)
    return case_when(
        ((currency == code, rate) for code, rate in rates.items()), Decimal("1.00")
    )


def fx_to_eur(
    amount: ColumnOrName, currency: ColumnOrName, rates: Rates = rules.EUR_RATES
) -> Column:
    """Convert an amount to EUR at its currency's fixed exchange rate."""
    return as_column(amount) * fixed_eur_rate(currency, rates)


def net_revenue(gross: ColumnOrName, refund: ColumnOrName) -> Column:
    """Return gross minus refund. A null refund yields null rather than being treated as 0."""
    return as_column(gross) - as_column(refund)


def sum_eur(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum EUR amounts, optionally filtered by ``where``, returning 0 if there are none."""
    if where is not None:
        amount = F.when(where, as_column(amount))
    return coalesce_zero(F.sum(amount)).cast(EUR_TOTAL_TYPE)
