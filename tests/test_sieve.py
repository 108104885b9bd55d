"""Tests that the Bloom filter has no false negatives and rejects most non-matching keys."""

import pytest

from careledger.operators import sieve


@pytest.mark.parametrize(("words", "most_strangers"), [(128, 400), (1, 9000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_strangers
):
    monkeypatch.setattr(sieve, "WORDS", words)
    splits = sieve.split_by_bloom_filter(spark.range(10_000), spark.range(1000), "id")
    candidate_ids, rejected_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + rejected_ids) == list(range(10_000))
    assert (
        set(range(1000)) <= set(candidate_ids)
        and len(candidate_ids) <= 1000 + most_strangers
    )
