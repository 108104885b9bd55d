"""Tests for source mixing: hand-computed targets and sampling properties."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careledger.llm import mixing, queries
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_df,
    make_text,
    is_jvm_only,
    with_conflicting_columns,
)


def make_weights(spark, rows):
    return make_df(spark, rows, source=pa.string(), weight=pa.float64())


def collect_targets(plan):
    return {row.source: row.target for row in plan.collect()}


def test_assigns_weights_in_code_point_order_with_nulls_last(spark, either_plan):
    docs = documents(
        spark, [(1, "", source) for source in (None, "b", "B", "é", "", "b")]
    )
    assert dict(mixing.assign_round_robin_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_plan):
    sizes = {"a": 10, "b": 90, None: 900, "silent": 0}
    docs = documents(
        spark, [(size, make_text(0, size), source) for source, size in sizes.items()]
    )
    plan = mixing.plan_mix(
        docs,
        make_weights(
            spark, [("a", 5), ("b", 1), ("b", 1), (None, 1), ("silent", 4), ("gone", 9)]
        ),
    )
    assert collect_targets(plan) == pytest.approx(
        {"a": 30, "b": 270, None: 700, "silent": 0}
    )
    copies = Counter(row.source for row in mixing.mix_sources(docs, plan).collect())
    assert copies == {"a": 3, "b": 3, None: 1}


def test_excludes_unweighted_sources_and_caps_others_when_budget_is_unreachable(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, make_text(0, 50_000), "y"), (3, "c", "z")]
    )
    assert collect_targets(
        mixing.plan_mix(docs, make_weights(spark, [("x", 1), ("z", None)]))
    ) == {"x": 6, "y": 0, "z": 0}


def test_copy_counts_use_stochastic_rounding_independent_of_partitioning(
    spark, at_scale
):
    source = F.when(F.col("id") % 4 == 0, "rare").otherwise("hot").alias("source")
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), source
    )
    plan = mixing.plan_mix(
        docs, make_weights(spark, [("rare", 3), ("hot", 2)]), seeds=1
    )
    copy_counts = mixing.count_copies(docs, plan).collect()
    histogram = Counter((row.source, row.copies) for row in copy_counts)
    expected = {
        ("rare", 2): 3000,
        ("rare", 3): 2000,
        ("hot", 0): 7000,
        ("hot", 1): 8000,
    }
    assert histogram == pytest.approx(expected, abs=200)
    assert sorted(mixing.count_copies(docs.repartition(5), plan).collect()) == sorted(
        copy_counts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (2, "", None),
        (3, "c", None),
        (3, "c", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "rate", "seed")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, (1,)), budget=2
    )
    copy_counts = mixing.count_copies(docs, plan).collect()
    mixed_rows = mixing.mix_sources(docs, plan).collect()
    assert [(row.rate, row.copies) for row in copy_counts] == [
        (2, 2)
    ] * 5 and preserves_conflicting_columns(copy_counts, "seed")
    assert len(mixed_rows) == 10 and preserves_conflicting_columns(
        mixed_rows, "rate", "seed"
    )

    empty_df = documents(spark, [])
    assert (
        mixing.mix_sources(
            empty_df,
            mixing.plan_mix(
                empty_df, mixing.assign_round_robin_weights(empty_df, (1,))
            ),
        ).collect()
        == []
    )


def test_sampled_source_sizes_approximate_targets_on_sample_data(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    assert is_jvm_only(mix_df) and mix_df.filter("taken > 3 * size").isEmpty()
    sources = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"))
        .collect()
    )
    assert all(
        size == total and sampled == pytest.approx(target, rel=0.1)
        for _, size, target, total, sampled in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
