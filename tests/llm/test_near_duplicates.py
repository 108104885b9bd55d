"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from careledger.llm import queries
from careledger.llm.minhash import SimilarityConfig, sketch
from careledger.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_text,
    with_conflicting_columns,
)

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def brute_force_clusters(rows, similarity):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        width = min(similarity.shingle_words, len(words))
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
            if words
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_ids = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    clustered = zip(rows, shingle_sets, map(min_ids.get, labels))
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in clustered
    )


def labelled(spark, rows, similarity, **kwargs):
    return Counter(
        map(
            tuple,
            label_near_duplicates(
                documents(spark, rows), similarity, **kwargs
            ).collect(),
        )
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["the", make_text(rng.random(), 1)]
        )
    return " ".join(words[: len(words) - rng.choice([0, 0, 4, 12, 20])])


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    words = make_text(0, 300).split()
    docs = documents(spark, [(1, " ".join(words[:200])), (2, " ".join(words[50:250]))])
    rows = docs.select(
        sketch(F.col("text"), SimilarityConfig(shingle_words=1)).signature
    ).collect()
    signature_a, signature_b = (np.frombuffer(row[0], np.uint16) for row in rows)
    assert (signature_a == signature_b).mean() == pytest.approx(150 / 250, abs=0.1)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    words = make_text(1, 400).split()
    long_text = make_text(2, 60_000)
    rows = [
        (1, " ".join(words[:22])),
        (2, " ".join(words[:19])),
        (3, " ".join(words[4:22])),
    ]
    rows += [
        (200 - step, " ".join(words[100 + 4 * step : 180 + 4 * step]))
        for step in range(40)
    ]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Two Words"),
        (9, "two\twords\n"),
        (10, "É"),
        (11, "é"),
    ]
    rows += [
        (12, long_text),
        (13, long_text + " more"),
        (9, "two words"),
        (9, "another text"),
        (None, "É"),
        (None, "unnamed"),
    ]
    assert labelled(spark, rows, NEAR_DUPLICATE_SIMILARITY) == brute_force_clusters(
        rows, NEAR_DUPLICATE_SIMILARITY
    )


def test_splitting_groups_into_blocks_preserves_clusters(spark, at_scale):
    rng = random.Random(3)
    original = make_text(3, 100)
    passage = make_text(4, 60)
    texts = [apply_random_edits(original, rng.randrange(7), rng) for _ in range(250)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:60]]
    texts += [
        f"{passage} {make_text(seed, rng.randrange(25))}" for seed in range(10, 130)
    ]
    rows = list(enumerate(texts + [make_text(5, 30)] * 200))
    assert labelled(
        spark, rows, NEAR_DUPLICATE_SIMILARITY, block_shingles=15_000
    ) == brute_force_clusters(rows, NEAR_DUPLICATE_SIMILARITY)


def test_outliers_join_cluster_through_single_bridge_document(spark):
    def apply_edits(*edits):
        return " ".join(
            dict(edits).get(position, word)
            for position, word in enumerate(make_text(8, 100).split())
        )

    # Documents still match after two word edits, but not three. Each outlier has its bridge's two edits plus two more.
    bridge_edits = [[(5 + i % 20, f"a{i}"), (30, f"b{i}")] for i in range(60)]
    outlier_edits = [
        [*edits, (50, f"c{i}"), (70, f"d{i}")] for i, edits in enumerate(bridge_edits)
    ]
    rows = list(
        enumerate(
            apply_edits(*edits) for edits in [[], *bridge_edits[:50], *outlier_edits]
        )
    )
    expected = brute_force_clusters(rows, NEAR_DUPLICATE_SIMILARITY)
    assert (
        labelled(spark, rows, NEAR_DUPLICATE_SIMILARITY, block_shingles=3000)
        == expected
    )
    assert sum(component == 0 for _, _, component, _ in expected) == 101


def test_keeps_one_row_per_cluster(spark):
    text = make_text(6, 100)
    other_text = make_text(7, 100)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (None, text),
        (None, other_text),
        (None, other_text),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (4, None), (5, "")]), "stays")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [rows[1], rows[4], (4, None), (5, "")]
    )
    assert preserves_conflicting_columns(deduplicated, "stays")


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_components(spark, medium_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        rows, NEAR_DUPLICATE_SIMILARITY
    )
