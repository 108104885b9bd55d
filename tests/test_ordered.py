"""Test running aggregates and as-of joins against plain Python reference implementations."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careledger.operators.joins import find_hot_keys
from careledger.operators.ordered import (
    asof_join,
    top_n_per_key,
    previous_non_null,
    running_max,
    running_total,
    with_running_values,
    with_running_in_ranges,
)
from tests.compare import assert_rows
from tests.sessions import largest_task_share, plan_of

KEYS = ["hot"] * 36 + [None] * 12 + [""] * 3 + list("abcdefghz")


def random_rows(seed, count=400):
    rng = Random(seed)
    values = [None] * 12 + list(range(-5, 20))
    # Give the hot key a long run of nulls so that values must carry forward across entire range partitions.
    return [
        {
            "key": rng.choice(KEYS),
            "step": step,
            "value": None if 80 < step < 320 else rng.choice(values),
        }
        for step in rng.sample(range(count), count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_match_python_reference(spark, either_plan, keys):
    rows = random_rows(seed=1)
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda row: row["step"]):
        seen_values = values_by_key.setdefault(row["key"] if keys else None, [])
        previous_value = seen_values[-1] if seen_values else None
        if row["value"] is not None:
            seen_values.append(row["value"])
        expected.append(
            (
                *row.values(),
                sum(seen_values),
                max(seen_values, default=None),
                previous_value,
            )
        )

    outputs = {
        "total": running_total("value"),
        "highest": running_max("value"),
        "before": previous_non_null("value"),
    }
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert_rows(with_running_in_ranges(df, keys, ["step"], **outputs), expected)
    if keys:
        assert_rows(
            with_running_values(df, keys, ["step"], find_hot_keys(df, keys), **outputs),
            expected,
        )


def test_single_hot_key_is_distributed_across_tasks(spark, at_scale):
    df = spark.range(40_000).withColumn("key", F.lit("only"))
    totals_df = with_running_values(
        df, ["key"], ["id"], find_hot_keys(df, ["key"]), total=running_total("id")
    )
    assert largest_task_share(totals_df) < 0.25


def test_duplicate_rows_are_distributed_and_numbered_consecutively(spark, at_scale):
    df = spark.range(4000, numPartitions=16).select(
        F.lit("only").alias("key"), (F.col("id") * 0).alias("step")
    )
    numbered_df = with_running_values(
        df, ["key"], ["step"], find_hot_keys(df, ["key"]), place=running_total(F.lit(1))
    )
    assert largest_task_share(numbered_df) <= 0.25
    assert_rows(
        numbered_df.select("place"), [(row_number,) for row_number in range(1, 4001)]
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, either_plan, forward):
    rng = Random(2)
    seconds = [None, *range(15)]
    left_rows = [
        (rng.choice(KEYS), rng.choice(seconds), row_id) for row_id in range(200)
    ]
    right_rows = [
        (rng.choice(KEYS[:-1]), rng.choice(seconds), row_id) for row_id in range(60)
    ]

    def find_asof_match(key, ts):
        if key is None or ts is None:
            return None
        key_rows = [
            (right_ts, row_id)
            for right_key, right_ts, row_id in right_rows
            if right_key == key and right_ts is not None
        ]
        candidates = [
            (-abs(right_ts - ts), row_id)
            for right_ts, row_id in key_rows
            if (right_ts > ts) == forward
        ]
        return max(candidates)[1] if candidates else None

    def make_timestamped_df(rows, time_col, id_col):
        df = spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=["key", time_col, id_col])
        )
        return df.withColumn(time_col, F.timestamp_seconds(time_col))

    left_df = make_timestamped_df(left_rows, "asked", "probe")
    right_df = make_timestamped_df(right_rows, "set", "mark")
    joined_df = asof_join(
        left_df,
        right_df,
        ["key"],
        "asked",
        "set",
        find_hot_keys(left_df, ["key"]),
        forward,
    )
    assert_rows(
        joined_df.select("probe", "mark"),
        [(row_id, find_asof_match(key, ts)) for key, ts, row_id in left_rows],
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_key(df, ["key"], [F.desc("id")], 2, "place")
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in plan_of(top_df)
