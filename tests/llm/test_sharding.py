"""Tests for jump consistent hashing against the published algorithm, and for shard and slot invariants."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from careledger.llm import queries, sharding
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_text,
    is_jvm_only,
    with_conflicting_columns,
)
from tests.sessions import configured, largest_task_share


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    hashed_df = documents(spark, [(key,) for key in keys]).select(
        "doc_id", sharding.jump_hash(F.col("doc_id"), shards)
    )
    assert dict(hashed_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    moved = sharding.find_rows_to_move(spark.range(20_000), 16, 20, key="id").collect()
    assert Counter(row.grown_shard for row in moved) == pytest.approx(
        dict.fromkeys(range(16, 20), 1000), abs=120
    )


def test_hot_key_slot_assignment_is_distributed_and_independent_of_partitioning(
    spark, at_scale
):
    docs = spark.range(9000).select(
        F.when(F.col("id") < 3000, F.col("id")).alias("doc_id"),
        F.col("id").alias("text"),
    )
    sharded_df = sharding.assign_shards(docs, 2, then_by=["text"])
    rows = sharded_df.collect()
    assert slots_are_contiguous(rows) and largest_task_share(sharded_df) < 0.25
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert set(
            sharding.assign_shards(docs.repartition(7), 2, then_by=["text"]).collect()
        ) == set(rows)


def test_slot_assignment_is_distributed_for_identical_rows(spark, at_scale):
    sharded_df = sharding.assign_shards(
        spark.range(9000, numPartitions=8).select(F.lit(7).alias("doc_id")), 4
    )
    assert (
        slots_are_contiguous(sharded_df.collect())
        and largest_task_share(sharded_df) < 0.3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(
        spark, [(None, None), (None, ""), (1, "a"), (1, "a"), (2, make_text(0, 50_000))]
    )
    rows = sharding.assign_shards(
        with_conflicting_columns(docs, "Shard", "stretch"), 4
    ).collect()
    assert (
        len(rows) == 5
        and slots_are_contiguous(rows)
        and preserves_conflicting_columns(rows, "stretch")
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == 3
    assert sharding.assign_shards(documents(spark, []), 4).collect() == []


def test_output_files_contain_consecutive_slots_in_order(spark, tmp_path):
    docs = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (1, ""),
            *((doc_id, make_text(doc_id, 3)) for doc_id in range(97)),
        ],
    )
    sharded_df = sharding.assign_shards(
        with_conflicting_columns(docs, "first_slot"), 3, then_by=["text"]
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=16)
    for shard, row_count in Counter(row.shard for row in sharded_df.collect()).items():
        for first_slot in range(0, row_count, 16):
            (file,) = (
                tmp_path / "shards" / f"shard={shard}" / f"first_slot={first_slot}"
            ).glob("*.parquet")
            assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(
                range(first_slot, min(first_slot + 16, row_count))
            )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    assert Counter(written_df.select(columns).collect()) == Counter(
        sharded_df.select(columns).collect()
    )
    assert preserves_conflicting_columns(written_df.collect())


def test_empty_input_writes_no_files_and_existing_path_raises(spark, tmp_path):
    empty_df = sharding.assign_shards(documents(spark, []), 3)
    sharding.write_shards(empty_df, str(tmp_path / "shards"))
    assert not list(tmp_path.rglob("*.parquet"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sharding.write_shards(empty_df, str(tmp_path / "shards"))


def test_sample_data(spark, medium_dir):
    sharded_df = queries.shard_assignments(spark, medium_dir)
    rows = sharded_df.collect()
    assert (
        is_jvm_only(sharded_df)
        and slots_are_contiguous(rows)
        and {row.shard for row in rows} == set(range(16))
    )
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected = {
        doc.doc_id: (len(doc.text.encode()) + 1, crc32(doc.text.encode()))
        for doc in docs
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
