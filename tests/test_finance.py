"""Test the finance reports and controls against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

from careledger.finance import close, controls, gap
from tests.builders import at, day, make_df, invoice, make_layers, order
from tests.compare import assert_rows

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")
MARCH = day("2025-03-01")


def make_intermediate_models(spark, orders=(), invoices=()):
    models = make_layers(spark, shop_orders=orders, invoices=invoices)
    return models.int_orders, models.int_invoices


def test_instalments_inflate_mart_gap_but_not_revenue_or_order_level_gap(spark):
    instalments = [invoice(gross=40), invoice(gross=9, invoice_date="2025-02-01")]
    models = make_layers(spark, shop_orders=[order()], invoices=instalments)
    total_df = gap.revenue_gap_total(
        models.mart_revenue_reconciliation, models.int_orders
    )
    assert_rows(total_df, [(49, 49, 49, 1.0, 1.0)])
    per_order_df = gap.order_level_reconciliation(
        models.int_orders, models.int_invoices
    )
    assert_rows(per_order_df, [("A", 1, 2, 49, 49, 0, "match")])


def test_discrepancy_types_are_ranked_by_absolute_gap_within_group(spark):
    orders = [
        order("over"),
        order("under"),
        order("unbilled", order_amount=20),
        order("abroad", user_country="AT"),
    ]
    models = make_layers(
        spark, shop_orders=orders, invoices=[invoice("over", 79), invoice("under", 19)]
    )
    assert_rows(
        gap.revenue_gap_by_type(models.mart_revenue_reconciliation, ["user_country"]),
        [
            ("DE", "7. revenue_mismatch", 2, 0, 60, 0.75, 1),
            ("DE", "3. missing_invoice", 1, 20, 20, 0.25, 2),
            ("AT", "3. missing_invoice", 1, 49, 49, 1.0, 1),
        ],
    )


def test_revenue_bridge_separates_timing_from_permanent_differences(spark):
    orders = [
        order("timing"),
        order("wrong"),
        order("unbilled", order_amount=7),
        order(None, order_amount=1),
    ]
    invoices = [
        invoice("timing", invoice_date="2025-02-02"),
        invoice("wrong", 44),
        invoice(None, 3),
    ]
    bridge_df = close.month_end_revenue_bridge(
        *make_intermediate_models(spark, orders, invoices)
    )
    assert_rows(bridge_df, [(JANUARY, 59, 8, -3, 49, 5), (FEBRUARY, -49, 0, 0, -49, 0)])


def test_refund_is_restated_to_month_of_latest_event(spark):
    events = [
        invoice("A", 0, 5, refund_date=date) for date in ("2025-02-02", "2025-03-03")
    ]
    orders = [order("A", refund_amount=10), order("never invoiced", refund_amount=9)]
    restated_df = close.refund_period_restatement(
        *make_intermediate_models(spark, orders, events)
    )
    assert_rows(restated_df, [(JANUARY, 79, 10, 0, 89), (MARCH, 0, 0, 10, -10)])


def test_payment_uses_latest_fx_rate_as_of_paid_date(spark):
    fx_rates = [
        {"currency": "CHF", "rate_date": "2025-01-10", "eur_rate": Decimal("1.050001")},
        {"currency": "CHF", "rate_date": "2025-01-13", "eur_rate": Decimal(2)},
    ]
    payments = [
        order(order_currency="CHF", order_amount=100, order_paid_date=f"2025-01-{n:02}")
        for n in (9, 10, 12)
    ]
    revalued_df = close.revenue_at_daily_fx(
        make_intermediate_models(spark, payments)[0],
        make_df(spark, "fx_rates", fx_rates),
    )
    assert_rows(
        revalued_df,
        [(JANUARY, "CHF", 3, 1, 218, Decimal("210.0002"), Decimal("-7.9998"))],
    )


def test_receivables_aging_includes_order_at_each_month_end_before_payment(spark):
    orders = [
        order(order_date="2025-01-01", order_paid_date="2025-03-01"),
        order(order_date="2025-01-01", order_paid_date="2025-01-31 23:59"),
        order(order_date="2025-03-31", order_paid_date=None, order_amount=None),
    ]
    assert_rows(
        close.month_end_receivables_aging(make_intermediate_models(spark, orders)[0]),
        [
            (day("2025-01-31"), "0-30", 1, 49),
            (day("2025-02-28"), "31-60", 1, 49),
            (day("2025-03-31"), "0-30", 1, 0),
        ],
    )


def test_flags_paid_orders_without_revenue_invoice_by_deadline(spark):
    orders = [
        order("in time"),
        order("late"),
        order("refund only"),
        order("never", product_name="occ_once"),
    ]
    invoices = [
        invoice("in time", invoice_date="2025-01-12"),
        invoice("late", invoice_date="2025-01-13"),
        invoice("refund only", 0, 49),
    ]
    flagged_df = controls.uninvoiced_paid_orders(
        *make_intermediate_models(spark, orders, invoices), as_of=day("2025-01-13")
    )
    assert_rows(
        flagged_df.select("order_id", "first_invoice_date", "is_priority"),
        [
            ("late", day("2025-01-13"), False),
            ("refund only", None, False),
            ("never", None, True),
        ],
    )
    assert_rows(
        controls.uninvoiced_paid_orders(
            *make_intermediate_models(spark, orders, invoices), as_of=day("2025-01-12")
        ),
        [],
    )


def test_currency_mismatch_is_flagged_even_when_eur_amounts_match(spark):
    orders = [
        order("equal value", order_currency="CHF", order_amount=100),
        order("unknown", order_currency=None),
    ]
    invoices = [
        invoice("equal value", 109),
        invoice("unknown"),
        invoice("unknown", invoice_currency=None),
    ]
    violations_df = controls.currency_consistency_violations(
        *make_intermediate_models(spark, orders, invoices)
    )
    assert_rows(
        violations_df.select("order_currency", "invoice_currency"),
        [("CHF", "EUR"), (None, "EUR")],
    )


def test_refund_mismatches_are_classified_by_cause(spark):
    refunds = {
        "agreed": (10, [4, 6]),
        "unbilled": (10, []),
        "unrecorded": (0, [7]),
        "short": (10, [4]),
    }
    orders = [
        order("agreed"),
        *[
            order(order_id, refund_amount=amount)
            for order_id, (amount, _) in refunds.items()
        ],
    ]
    events = [
        invoice(order_id, 0, amount)
        for order_id, (_, amounts) in refunds.items()
        for amount in amounts
    ]
    mismatches_df = controls.refund_mismatches(
        *make_intermediate_models(spark, orders, [*events, invoice("orphan", 0, 5)])
    )
    assert_rows(
        mismatches_df.select("order_id", "difference_eur", "cause"),
        [
            ("unbilled", 10, "not_invoiced"),
            ("unrecorded", -7, "not_on_order"),
            ("short", 6, "amounts_differ"),
        ],
    )


def test_duplicate_rows_do_not_count_as_duplicate_billing(spark):
    invoices = [invoice("copied")] * 2 + [
        invoice("billed", invoice_id=f"INV-{number}") for number in (2, 3, 3, 4)
    ]
    suspects_df = controls.duplicate_billing_suspects(
        make_intermediate_models(spark, invoices=invoices)[1]
    )
    assert_rows(
        suspects_df.select("order_id", "invoice_count", "excess_eur"),
        [("billed", 3, 98)],
    )


def test_finds_invoice_number_gaps_within_and_across_blocks(spark, either_plan):
    block_size = controls.NUMBERS_PER_BLOCK
    numbers = [
        1,
        2,
        3,
        3,
        5,
        *range(block_size - 2, block_size + 3),
        2 * block_size - 1,
        2 * block_size + 1,
        10**17,
    ]
    ids = [f"INV-{number:06}" for number in numbers] + ["inv-4", "INV-4 ", None]
    gaps_df = controls.invoice_number_gaps(
        make_intermediate_models(
            spark, invoices=[invoice(invoice_id=id_) for id_ in ids]
        )[1]
    )
    assert_rows(
        gaps_df.select("first_missing", "last_missing"),
        [
            (4, 4),
            (6, block_size - 3),
            (block_size + 3, 2 * block_size - 2),
            (2 * block_size, 2 * block_size),
            (2 * block_size + 2, 10**17 - 1),
        ],
    )


def test_only_failed_billing_run_is_flagged_as_outlier(spark):
    orders, invoices = [], []
    for offset in range(10):
        order_ids = [f"{offset}/{i}" for i in range(20)]
        orders += [
            order(order_id, order_paid_date=at("2025-01-10") + timedelta(offset))
            for order_id in order_ids
        ]
        invoices += [
            invoice(order_id)
            for order_id in order_ids[15 if offset == 4 else offset % 3 :]
        ]
    daily_df = controls.missing_invoice_outlier_days(
        *make_intermediate_models(spark, orders, invoices)
    )
    assert_rows(
        daily_df.filter("is_outlier").select("paid_date", "uninvoiced_share"),
        [(day("2025-01-14"), 0.75)],
    )
