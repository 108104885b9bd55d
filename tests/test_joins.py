"""Test that salted joins match plain joins and distribute hot keys across tasks."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careledger.operators import joins
from careledger.operators.joins import (
    find_hot_keys,
    lookup_join,
    filter_by_keys,
    null_safe_join,
    salted_join,
)
from tests.compare import assert_rows, assert_same_rows, to_tuples
from tests.sessions import configured, largest_task_share, plan_of

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_keyed_df(spark, keys, index_col):
    """Build a DataFrame with one row per entry in ``keys`` and a row index in ``index_col``."""
    return spark.createDataFrame(
        pa.table({"key": pa.array(keys, pa.string()), index_col: range(len(keys))})
    )


def random_cold_keys(seed, count):
    rng = Random(seed)
    return [str(rng.randrange(60)) for _ in range(count)]


@pytest.fixture
def facts(spark):
    return make_keyed_df(
        spark,
        ["hot"] * 90 + ["lonely"] * 50 + [None] * 50 + random_cold_keys(1, 80),
        "fact",
    )


@pytest.fixture
def skewed(spark):
    """Return a large DataFrame where a third of the rows share one key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(150_000, numPartitions=2).select(
        key.alias("key"), F.col("id").alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", [[], ["fact"]])
def test_lookup_join_matches_plain_join(spark, at_scale, facts, how, spread_by):
    lookup_df = make_keyed_df(
        spark, ["hot", "hot", None, "unused", *random_cold_keys(2, 40)], "detail"
    )
    assert_same_rows(
        lookup_join(facts, lookup_df, ["key"], how, spread_by),
        facts.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_handles_hot_keys_on_either_or_both_sides(
    spark, at_scale, facts, how
):
    right_df = make_keyed_df(
        spark,
        ["hot"] * 30
        + ["7"] * 30
        + ["unused"] * 30
        + [None] * 30
        + random_cold_keys(3, 40),
        "detail",
    )
    salted_df = salted_join(
        facts,
        right_df,
        ["key"],
        how,
        find_hot_keys(facts, ["key"]),
        find_hot_keys(right_df, ["key"]),
        ["fact"],
    )
    assert_same_rows(salted_df, facts.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["right", "left_semi"])
def test_salted_join_rejects_join_types_unsafe_with_replicated_rows(
    at_scale, facts, how
):
    with pytest.raises(ValueError, match=f"not {how}"):
        salted_join(facts, facts, ["key"], how, hot_right=find_hot_keys(facts, ["key"]))


def test_partially_null_composite_key_does_not_match(spark, at_scale, facts):
    left_df = facts.withColumn("part", F.lit(1))
    right_df = make_keyed_df(spark, ["hot", None], "detail").withColumn(
        "part", F.lit(1)
    )
    keys = ["key", "part"]
    assert_same_rows(
        lookup_join(left_df, right_df, keys, "full", ["fact"]),
        left_df.join(right_df, keys, "full"),
    )


def test_sampling_detects_only_hot_keys(spark, skewed):
    with configured(spark, NO_BROADCASTS):
        salt_bucket_counts = dict(to_tuples(find_hot_keys(skewed, ["key"])))
        assert find_hot_keys(skewed, ["fact"]) is None
    assert salt_bucket_counts.keys() == {0, None}
    assert salt_bucket_counts[0] == pytest.approx(
        32 * joins.SALT_BUCKETS_PER_PARTITION / 3, rel=0.2
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_lookup_join_distributes_hot_keys_across_tasks(spark, skewed, how):
    lookup_df = spark.range(1000).toDF("key").withColumn("detail", F.lit("x"))
    with configured(spark, NO_BROADCASTS):
        assert largest_task_share(skewed.join(lookup_df, "key", how)) > 0.3
        assert (
            largest_task_share(lookup_join(skewed, lookup_df, ["key"], how, ["fact"]))
            < 0.1
        )


def test_small_lookup_is_broadcast_without_salting(spark, facts):
    plan = plan_of(lookup_join(facts, make_keyed_df(spark, ["hot"], "detail"), ["key"]))
    assert "BroadcastHashJoin" in plan and "Generate" not in plan


def test_filter_by_keys_returns_each_matching_row_once(spark, either_plan, facts):
    filtered_df = filter_by_keys(
        facts, make_keyed_df(spark, ["hot", "hot", None], "detail"), ["key"], ["fact"]
    )
    assert_same_rows(filtered_df, facts.filter("key = 'hot' OR key IS NULL"))


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    joined_df = null_safe_join(
        make_keyed_df(spark, [None, "", "a"], "fact"),
        make_keyed_df(spark, ["", None], "detail"),
        ["key"],
        "left",
    )
    assert_rows(joined_df, [(None, 0, 1), ("", 1, 0), ("a", 2, None)])
