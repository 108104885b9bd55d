"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from careledger.runtime.scratch import materialize
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_df,
    make_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = make_text("item", 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_returns_expected_rows_and_preserves_columns(spark, data_dir):
    clean = [
        (1, make_text(1, 100), "a"),
        (2, make_text(2, 30_000), None),
        (None, make_text(3, 100), "b"),
    ]
    low_quality = [(4, None, "a"), (5, "", "a"), (6, "spam " * 99, "a")]
    duplicates = [clean[0], (7, make_text(1, 100) + " end", "b")]
    contaminated = [(8, f"{make_text(8, 50)} {BENCHMARK_ITEM}", "a")]
    docs = with_conflicting_columns(
        documents(spark, clean + low_quality + duplicates + contaminated),
        "kept",
        "leaks",
        "copies",
    )
    columns, id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    mixed_counts = {1: 3, None: 3, 2: 1}
    assert id_counts == [
        Counter([1, 1, 2, None, 7, 8]),
        Counter([1, 2, None, 8]),
        Counter([1, 2, None]),
        mixed_counts,
        mixed_counts,
    ]
    assert docs.columns == [
        *columns,
        "shard",
        "slot",
    ] and preserves_conflicting_columns(docs.collect(), "kept", "leaks", "copies")


def test_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_sample_data(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) > 100
    assert len({row.text for row in rows}) == len({row.doc_id for row in rows})
    assert max(Counter(row.doc_id for row in rows).values()) <= 3
