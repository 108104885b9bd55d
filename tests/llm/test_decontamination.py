"""Tests for benchmark decontamination against a reference edit distance implementation."""

import gc
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careledger.llm import decontamination, queries
from careledger.llm.decontamination import find_best_match, decontaminate, find_leaks
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_df,
    make_text,
    with_conflicting_columns,
)

QUESTION = "Which river flows through the old town of Straße, and why?"


def make_benchmark(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_token != text_token),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 2), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_chars", [200, 10**6])
def test_finds_all_matches_within_edit_distance_threshold(spark, block_chars):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randrange(5, 22)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randrange(120)) for _ in range(120)]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text)[0]) <= len(item) * 30 // 100
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    rows = find_leaks(
        docs, benchmark, error_percent=30, block_chars=block_chars
    ).collect()
    assert {
        (row.doc_id, leak.item_id, leak.edits) for row in rows for leak in row.leaks
    } == expected
    assert len(rows) == len(texts) and {edits for *_, edits in expected} >= {
        0,
        1,
        2,
        3,
        4,
    }


def test_large_benchmark_indexes_are_not_all_in_memory_at_once(spark, monkeypatch):
    index_type = decontamination._PieceIndex
    live_counts = []

    def build_tracked_index(*args):
        gc.collect()
        live_counts.append(sum(type(obj) is index_type for obj in gc.get_objects()))
        return index_type(*args)

    monkeypatch.setattr(decontamination, "_PieceIndex", build_tracked_index)
    items = [(item_id, make_text(item_id, 20)) for item_id in range(8)]
    docs = documents(
        spark, [*items, (None, items[0][1]), (8, make_text(8, 20)), (9, None)]
    )
    assert {
        row.doc_id
        for row in decontaminate(
            docs, make_benchmark(spark, items), block_chars=300
        ).collect()
    } == {8, 9}
    assert len(live_counts) == 4 and max(live_counts) <= live_counts[0] + 1


def test_span_offsets_refer_to_original_text(spark):
    passages = ["WHICH river\nflows -- through the OLD town of STRASSE and why"]
    passages.append(QUESTION[:-1].replace("old", "very new"))
    texts = [f"😀 İ… {passage}? Next" for passage in passages] + [
        "问：今天天气怎么样？",
        QUESTION[:30],
    ]
    rows = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark(spark, [(7, QUESTION), (8, "今天天气怎么样")]),
    ).collect()
    actual = [
        [
            (leak.item_id, leak.edits, row.text[leak.start : leak.end])
            for leak in row.leaks
        ]
        for row in rows
    ]
    assert actual == [
        [(7, 0, passages[0])],
        [(7, 2, passages[1])],
        [(8, 0, "今天天气怎么样")],
        [],
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    benchmark = make_benchmark(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    rows = [(None, None), (1, ""), (2, "too short"), (3, QUESTION), (3, QUESTION)]
    rows.append((4, f"{make_text(0, 50_000)} {QUESTION}"))
    docs = with_conflicting_columns(documents(spark, rows), "leaks")
    scanned_rows = find_leaks(docs, benchmark).collect()
    assert [[leak.item_id for leak in row.leaks] for row in scanned_rows] == [
        []
    ] * 3 + [[None, 1]] * 3
    clean_rows = decontaminate(docs, benchmark).collect()
    assert (
        [row.doc_id for row in clean_rows] == [None, 1, 2]
        and preserves_conflicting_columns(scanned_rows)
        and preserves_conflicting_columns(clean_rows, "leaks")
    )
    assert decontaminate(docs, make_benchmark(spark, [])).count() == len(rows)
    assert decontaminate(documents(spark, []), benchmark).collect() == []


def test_flags_verbatim_leaks_in_sample_data(spark, medium_dir):
    items = [
        item.text
        for item in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
