"""Business rules for orders, invoice events and their reconciliation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import (
    ColumnOrName,
    as_column,
    case_when,
    coalesce_false,
    coalesce_zero,
)
from careledger.functions.money import EUR_TOTAL_TYPE


class Booking(NamedTuple):
    """The amounts and currency one system has booked for an order. All fields are null if it has no record."""

    net_eur: Column
    refund_eur: Column
    currency: Column


def invoice_type(gross: ColumnOrName, refund: ColumnOrName) -> Column:
    """Classify an invoice event as revenue, refund or other."""
    cases = [
        (as_column(gross) > 0, rules.REVENUE_INVOICE),
        (as_column(refund) > 0, rules.REFUND_INVOICE),
    ]
    return case_when(cases, rules.OTHER_INVOICE)


def invoice_surrogate_key(
    order_id: ColumnOrName,
    invoice_id: ColumnOrName,
    status: ColumnOrName,
    refund: ColumnOrName,
) -> Column:
    """Build a human-readable surrogate key for an invoice event, since refunds have no invoice number.

    Never use it as a join key: equal refunds on the same order collide, and it is null if any component is null.
    """
    return F.concat(
        order_id, F.coalesce(invoice_id, status), as_column(refund).cast("string")
    )


def is_single_purchase(product_name: ColumnOrName) -> Column:
    """Return whether a product is a one-time purchase, where no later order would reveal a billing error."""
    return coalesce_false(as_column(product_name) == rules.SINGLE_PURCHASE_PRODUCT)


def canonical_id(identifier: ColumnOrName) -> Column:
    """Normalize an id by trimming spaces and upper-casing ASCII letters; other letters are unchanged."""
    return F.translate(
        F.trim(identifier), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )


def revenue_diff(order_net: ColumnOrName, invoice_net: ColumnOrName) -> Column:
    """Return order net revenue minus invoice net revenue, treating null as 0."""
    return (coalesce_zero(order_net) - coalesce_zero(invoice_net)).cast(EUR_TOTAL_TYPE)


def is_reconciled(order_net: ColumnOrName, invoice_net: ColumnOrName) -> Column:
    """Return whether an invoiced amount exists and equals the order's net revenue. Never null."""
    return coalesce_zero(order_net).eqNullSafe(as_column(invoice_net))


def discrepancy_type(order: Booking, invoice: Booking) -> Column:
    """Classify an order's discrepancy between the order and invoicing systems.

    A side counts as missing when its net is null, including when a source amount is null. If both
    sides are present and differ, a currency mismatch takes precedence over a refund mismatch.
    """
    unmatched_invoice = case_when(
        [
            (invoice.net_eur > 0, rules.INVOICE_WITHOUT_ORDER),
            (invoice.net_eur < 0, rules.REFUND_WITHOUT_ORDER),
        ],
        rules.NO_MISMATCH,
    )
    return case_when(
        [
            (order.net_eur.isNull(), unmatched_invoice),
            (invoice.net_eur.isNull(), rules.MISSING_INVOICE),
            (order.net_eur == invoice.net_eur, rules.NO_MISMATCH),
            (order.currency != invoice.currency, rules.CURRENCY_MISMATCH),
            (
                coalesce_zero(order.refund_eur) != coalesce_zero(invoice.refund_eur),
                rules.REFUND_MISMATCH,
            ),
        ],
        rules.REVENUE_MISMATCH,
    )
