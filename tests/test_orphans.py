"""Test orphan invoice matching and refund attribution against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from random import Random

import pytest

from careledger.finance import refunds
from careledger.finance.queries import (
    orphan_invoice_matching,
    orphan_refund_attribution,
)
from careledger.models.layers import Layers
from tests.builders import (
    at,
    consultation,
    day,
    invoice,
    order,
    read_raw_rows,
    write_tables,
)
from tests.compare import assert_rows, to_records, to_tuples


def greedy_pairs(data_dir):
    orders = read_raw_rows(data_dir, "shop_orders")
    invoices = read_raw_rows(data_dir, "invoices")
    invoiced_ids, known_ids = (
        {row["order_id"] for row in rows} - {None} for rows in (invoices, orders)
    )

    def filter_unambiguous(records):
        complete_records = {record for record in records if None not in record}
        id_counts = Counter(record[0] for record in complete_records)
        return [record for record in complete_records if id_counts[record[0]] == 1]

    uninvoiced_orders = filter_unambiguous(
        (
            row["order_id"],
            row["order_currency"],
            row["order_amount"],
            row["order_paid_date"].date(),
        )
        for row in orders
        if row["order_paid_date"] and row["order_id"] not in invoiced_ids
    )
    orphan_invoices = filter_unambiguous(
        (
            row["invoice_id"],
            row["invoice_currency"],
            row["total_invoice_gross"],
            row["invoice_date"],
        )
        for row in invoices
        if (row["total_invoice_gross"] or 0) > 0 and row["order_id"] not in known_ids
    )
    candidate_pairs = sorted(
        (
            (invoice_date - paid_date).days,
            order_id,
            invoice_id,
            *order_price,
            paid_date,
            invoice_date,
        )
        for order_id, *order_price, paid_date in uninvoiced_orders
        for invoice_id, *invoice_price, invoice_date in orphan_invoices
        if order_price == invoice_price and 0 <= (invoice_date - paid_date).days <= 2
    )
    pairs = []
    matched_order_ids = set()
    matched_invoice_ids = set()
    for lag, order_id, invoice_id, *fields in candidate_pairs:
        if order_id not in matched_order_ids and invoice_id not in matched_invoice_ids:
            matched_order_ids.add(order_id)
            matched_invoice_ids.add(invoice_id)
            pairs.append((order_id, invoice_id, *fields, lag))
    return pairs


def test_invoice_matching_equals_greedy_reference(
    spark, either_plan, tmp_path, odd_rows
):
    rng = Random(1)
    day_offsets = [0, 1, 1, 1, 2, 3, 5, 6, 6, 9, 10, 11]
    orders = list(odd_rows["shop_orders"])
    invoices = list(odd_rows["invoices"])
    for _ in range(300):
        paid_at, invoiced_at = (
            at("2025-01-27") + timedelta(rng.choice(day_offsets)) for _ in range(2)
        )
        price = rng.choice([49, 49, 49, 44, 59])
        orders.append(
            order(
                f"free {rng.randrange(2000)}",
                order_amount=price,
                order_paid_date=paid_at,
            )
        )
        fields = {
            "invoice_id": f"lost {rng.randrange(2000)}",
            "invoice_date": invoiced_at.date() + timedelta(1),
        }
        invoices.append(invoice(rng.choice([None, "unknown"]), price, **fields))
    data_dir = write_tables(
        tmp_path, shop_orders=orders + orders[-20:], invoices=invoices + invoices[-20:]
    )

    expected = greedy_pairs(data_dir)
    assert {pair[-1] for pair in expected} == {0, 1, 2}
    assert_rows(orphan_invoice_matching(spark, data_dir), expected)


def test_invoice_matching_equals_greedy_reference_on_sample_data(spark, medium_dir):
    assert_rows(orphan_invoice_matching(spark, medium_dir), greedy_pairs(medium_dir))


def test_refund_attribution_recovers_most_masked_order_ids(spark, tmp_path, medium_dir):
    tables = {
        name: read_raw_rows(medium_dir, name)
        for name in ("shop_orders", "invoices", "consultations")
    }
    known_ids = {row["order_id"] for row in tables["shop_orders"]} - {None}
    linked_refunds = [
        row
        for row in tables["invoices"]
        if (row["refund_amount"] or 0) > 0 and row["order_id"] in known_ids
    ]
    ground_truth = {}
    for i, row in enumerate(Random(1).sample(linked_refunds, len(linked_refunds) // 5)):
        ground_truth[f"hidden {i}"] = row["order_id"]
        row["order_id"] = f"hidden {i}"

    ranked = to_records(
        orphan_refund_attribution(spark, write_tables(tmp_path, **tables))
    )

    ranks = [
        row["candidate_rank"]
        for row in ranked
        if (row["stated_order_id"], row["order_id"]) in ground_truth.items()
    ]
    assert len(ground_truth) > 50
    assert ranks.count(1) > 0.6 * len(ground_truth) and len(ranks) > 0.75 * len(
        ground_truth
    )


def test_candidate_pruning_matches_brute_force_ranking(spark, either_plan, odd_dir):
    models = Layers.read(spark, odd_dir)
    events_df = refunds.get_refund_events(models.int_invoices)
    profiles_df = refunds.order_profiles(
        models.stg_orders, events_df, models.stg_consultations
    )
    linked_df = events_df.join(profiles_df, "order_id")
    mismatch_rate = refunds.estimate_currency_mismatch_rate(linked_df)
    candidates = to_records(refunds.compute_order_weights(profiles_df))
    percent_odds = to_tuples(refunds.estimate_refund_percent_odds(linked_df))
    delay_counts = {
        (is_backdated, delay): count
        for is_backdated, delay, count in to_tuples(
            refunds.count_refund_delays(linked_df)
        )
    }

    def compute_likelihood(refund, candidate):
        invoice_date = refund["invoice_date"]
        refund_date = refund["refund_date"]
        if refund["currency"] is None or not (invoice_date or refund_date):
            return 0
        delay = ((invoice_date or refund_date) - candidate["paid_date"]).days
        if delay < 0:
            return 0
        amount_odds = 0
        for evidence, percent, odds in percent_odds:
            exact_amount = candidate["refundable"] * percent / 100
            rounded_amounts = [
                exact_amount.quantize(Decimal("0.01"), mode)
                for mode in (ROUND_FLOOR, ROUND_CEILING)
            ]
            amount_odds += odds * (
                evidence == candidate["evidence"]
                and refund["refund_amount"] in rounded_amounts
            )
        is_backdated = not refund_date or bool(
            invoice_date and invoice_date < refund_date
        )
        delay_odds = delay_counts.get((is_backdated, delay), 0) + 1 / (delay + 1) ** 2
        currency_odds = (
            1 - mismatch_rate
            if refund["currency"] == candidate["priced_in"]
            else mismatch_rate
        )
        return candidate["weight"] * amount_odds * delay_odds * currency_odds

    rankings = defaultdict(list)
    for row in to_records(
        orphan_refund_attribution(spark, odd_dir, per_refund=2).orderBy(
            "candidate_rank"
        )
    ):
        if row["evidence"] != refunds.MISTYPED_ID:
            rankings[tuple(row.values())[:6]].append(row)
    assert sum(len(ranking) == 2 for ranking in rankings.values()) > 5
    for ranking in rankings.values():
        scores = {
            row["order_id"]: score
            for row in candidates
            if (score := compute_likelihood(ranking[0], row))
        }
        matches = [row for row in ranking if row["order_id"] is not None]
        assert [scores[row["order_id"]] for row in matches] == pytest.approx(
            sorted(scores.values(), reverse=True)[:2]
        )
        for row in matches:
            assert row["probability"] == pytest.approx(
                scores[row["order_id"]] / sum(scores.values())
            )
            assert row["candidate_count"] == len(scores)


def test_keeps_only_top_payment_days_but_totals_include_all_candidates(spark):
    price_exprs = [
        "'share_of_price' AS evidence",
        "49 AS refundable",
        "'EUR' AS priced_in",
    ]
    candidate_exprs = [
        "1D AS total",
        "1L AS candidate_count",
        "array(named_struct('cost', -1D)) AS shortlist",
    ]
    payment_days_df = spark.range(500).selectExpr(
        *price_exprs,
        "date_sub(DATE '2025-06-30', int(id)) AS paid_date",
        *candidate_exprs,
    )
    refund_days_df = spark.range(1).selectExpr(
        *price_exprs, "DATE '2025-06-20' AS dated", "true AS is_backdated"
    )
    delays_df = spark.range(1).selectExpr(
        "true AS is_backdated", "32 AS delay", "5L AS times_seen"
    )

    top_days = to_records(
        refunds.find_candidate_payment_days(
            refund_days_df, payment_days_df, delays_df, per_refund=3
        )
    )

    expected_total = pytest.approx(
        5 + sum(1 / (delay + 1) ** 2 for delay in range(490))
    )
    assert sorted(row["delay"] for row in top_days) == [0, 1, 32]
    assert [(row["candidate_count"], row["total"]) for row in top_days] == [
        (490, expected_total)
    ] * 3


def test_refund_attribution_ranks_candidates_by_evidence(spark, tmp_path):
    orders = [
        order("TYPO", order_amount=70),
        order("awaits refund", refund_amount=49),
        order("complained"),
        *[order(f"quiet {i}") for i in range(5)],
        order("paid afterwards", refund_amount=49, order_paid_date="2025-03-01"),
        order("other currency", refund_amount=49, order_currency="CHF"),
    ]
    events = [
        invoice(stated_order_id, 0, amount, refund_date=day("2025-01-20"))
        for stated_order_id, amount in [
            ("typo ", 1000),
            ("lost", 49),
            ("lost", 49),
            (None, 5000),
        ]
    ]
    consultations = [consultation(order_id="complained")] * 3
    data_dir = write_tables(
        tmp_path, shop_orders=orders, invoices=events, consultations=consultations
    )
    ranked_df = orphan_refund_attribution(spark, data_dir)
    assert_rows(
        ranked_df.select(
            "stated_order_id", "event_count", "candidate_rank", "order_id"
        ),
        [
            ("typo ", 1, 1, "TYPO"),
            ("lost", 2, 1, "awaits refund"),
            ("lost", 2, 2, "complained"),
            ("lost", 2, 3, "quiet 0"),
            (None, 1, None, None),
        ],
    )


def test_refund_is_attributed_despite_currency_mismatch(spark, tmp_path):
    orders = [
        order("Swiss", refund_amount=49, order_currency="CHF"),
        order("other price", order_amount=30),
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=orders, invoices=[invoice("lost", 0, 49)]
    )
    assert_rows(
        orphan_refund_attribution(spark, data_dir).select("order_id", "probability"),
        [("Swiss", 1.0)],
    )
