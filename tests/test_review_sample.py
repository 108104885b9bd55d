"""Tests that the review sample includes small strata in full, samples larger ones uniformly and is reproducible."""

from collections import Counter, defaultdict
from statistics import mean

from careledger.finance import gap
from careledger.finance.queries import discrepancy_review_sample
from tests.builders import make_layers, order
from tests.compare import assert_same_rows, to_records, run_sql_spec


def test_sample_rows_sizes_and_weights_match_full_mart(spark, either_plan, odd_dir):
    strata = defaultdict(Counter)
    for row in to_records(run_sql_spec("mart_revenue_reconciliation", odd_dir)):
        if row["order_id"] is not None and row["discrepancy_type"] != "6. no_mismatch":
            strata[row["discrepancy_type"]][row["order_id"]] += row[
                "absolute_revenue_diff_eur"
            ]
    samples_per_type = 20
    assert (
        min(map(len, strata.values()))
        < samples_per_type
        < max(map(len, strata.values()))
    )

    sample = to_records(discrepancy_review_sample(spark, odd_dir, samples_per_type))

    assert {row["discrepancy_type"] for row in sample} == strata.keys()
    for discrepancy_type, gaps in strata.items():
        stratum_sample = [
            row for row in sample if row["discrepancy_type"] == discrepancy_type
        ]
        assert sorted(row["draw_no"] for row in stratum_sample) == list(
            range(1, min(samples_per_type, len(gaps)) + 1)
        )
        assert len({row["order_id"] for row in stratum_sample} & gaps.keys()) == len(
            stratum_sample
        )
        for row in stratum_sample:
            expected = gaps[row["order_id"]], len(gaps), len(gaps) / len(stratum_sample)
            assert (
                row["absolute_gap_eur"],
                row["population_size"],
                row["sample_weight"],
            ) == expected


def test_sample_is_deterministic_per_seed_and_unbiased(spark):
    mart_df = make_layers(
        spark, shop_orders=[order(f"{i:04}") for i in range(1000)]
    ).mart_revenue_reconciliation
    samples = [
        gap.discrepancy_review_sample(mart_df, 200, seed).toArrow() for seed in (1, 2)
    ]
    assert_same_rows(
        gap.discrepancy_review_sample(mart_df.repartition(7), 200, 1), samples[0]
    )

    first_ids, second_ids = (
        {int(row["order_id"]) for row in to_records(sample)} for sample in samples
    )
    assert 440 < mean(first_ids) < 560 and 440 < mean(second_ids) < 560
    assert 20 < len(first_ids & second_ids) < 60
