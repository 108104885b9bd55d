"""Test upserts, lookups and compaction on keyed tables."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from careledger.incremental import keyed
from careledger.incremental.keyed import KeyedTable
from careledger.operators import sieve
from tests.builders import pairs
from tests.compare import assert_rows
from tests.sessions import largest_task_share, plan_of

TABLE = KeyedTable("ledger", "to_json(array(key))")


def keys(spark, *values):
    return pairs(spark, [(value, None) for value in values]).selectExpr(TABLE.key)


@pytest.mark.parametrize("fold_share", [0, 100])
def test_upserts_match_python_reference(spark, warehouse, monkeypatch, fold_share):
    monkeypatch.setattr(keyed, "FOLD_SHARE", fold_share)
    rng = Random(1)
    all_keys = [None, "", "a", "b", "c", "d", "e"]
    expected = [(key, 0) for key in all_keys * 2]
    with warehouse.transaction() as txn:
        TABLE.fill(txn, pairs(spark, expected))
    for step in range(1, 6):
        new_rows, deleted_keys = [
            (key, step) for key in rng.choices(all_keys, k=3)
        ], rng.sample(all_keys, 1 - step % 2)
        with warehouse.transaction() as txn:
            TABLE.upsert(
                txn,
                pairs(spark, new_rows),
                clear=keys(spark, *deleted_keys) if deleted_keys else None,
            )
            assert_rows(txn.before.read(TABLE.name), expected)
        expected = [
            row for row in expected if row[0] not in {*deleted_keys, *dict(new_rows)}
        ] + new_rows
        assert_rows(spark.table(TABLE.name), expected)
    lookup_keys = all_keys[:5]
    assert_rows(
        TABLE.lookup(warehouse.snapshot(), keys(spark, *lookup_keys)),
        [row for row in expected if row[0] in lookup_keys],
    )
    if fold_share:
        assert_rows(
            warehouse.read("ledger_changed").drop(keyed.ROW_KEY),
            [row for row in expected if row[1]],
        )

    with warehouse.transaction() as txn:
        TABLE.fold(txn)
    assert_rows(warehouse.read(TABLE.name), expected)
    assert list(warehouse.snapshot().tables) == ["ledger_base"]


def test_base_table_reads_avoid_sampling_shuffle_and_null_key_skew(
    spark, warehouse, at_scale
):
    table = KeyedTable("large", "key")
    key = F.when(F.col("id") % 2 == 0, F.col("id")).cast("string").alias("key")
    with warehouse.transaction() as txn:
        table.fill(
            txn,
            spark.range(200_000, numPartitions=8).select(
                key, F.xxhash64("id").alias("value")
            ),
        )
        table.upsert(txn, pairs(spark, [("0", 0)]))

    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    full_df = warehouse.read(table.name)
    matched_df = table.lookup(
        warehouse.snapshot(),
        pairs(spark, [("0", 0), ("2", 0), (None, 0)]).select("key"),
    )
    for plan in map(plan_of, (full_df, matched_df)):
        (base_column,) = re.findall(
            r"Output .*(value#\w+).*\nBatched: .*\nBucketed: true", plan
        )
        assert not re.search(rf"\) (Exchange|Sort)\nInput.*{base_column}", plan)
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    assert (full_df.count(), matched_df.count()) == (200_000, 2) and largest_task_share(
        full_df
    ) < 0.2


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_unbucketed_table_is_exact_despite_prefilter_false_positives(
    spark, warehouse, monkeypatch, words
):
    monkeypatch.setattr(keyed, "FOLD_SHARE", 100)
    monkeypatch.setattr(sieve, "WORDS", words)
    table = KeyedTable("plain", TABLE.key, bucketed=False)
    with warehouse.transaction() as txn:
        table.fill(txn, pairs(spark, [(str(key), 0) for key in range(300)]))
        table.upsert(txn, pairs(spark, [(str(key), 1) for key in range(200)]))
        table.upsert(
            txn,
            pairs(spark, [(str(key), 2) for key in range(100)]),
            clear=keys(spark, "199", "299"),
        )
    expected = [(str(key), 2 - key // 100) for key in range(299) if key != 199]
    assert_rows(spark.table(table.name), expected)
    assert_rows(
        table.lookup(warehouse.snapshot(), keys(spark, "0", "199", "200")),
        [("0", 2), ("200", 0)],
    )
    with warehouse.transaction() as txn:
        table.fold(txn)
    assert_rows(warehouse.read(table.name), expected)
