"""Tests for quality signals against a Python reference, and for rule cascade ordering and verdicts."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from careledger.llm import quality, queries
from careledger.llm.quality import ProfileOutcome, QualityRule
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_text,
    is_jvm_only,
    with_conflicting_columns,
    split_words,
)
from tests.sessions import plan_of

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b\n",
        "\n",
        " \t\n",
        "😀# ",
        "x\xa0y\x0b",
        "\r\n",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        (make_text(0, 40_000) + " ") * 2 + make_text(1, 20_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    signals_df = quality.apply_cascade(
        documents(spark, enumerate(texts)), [], SIGNALS
    ).select("doc_id", *SIGNALS)
    assert {row[0]: row[1:] for row in signals_df.collect()} == dict(
        enumerate(map(counted, texts))
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    assert crc32(b"plumless") == crc32(b"buckeroo")
    ngram_a, ngram_b = (
        f"{word} {make_text(0, 7)}" for word in ("plumless", "buckeroo")
    )
    docs = documents(
        spark,
        enumerate(
            [f"{ngram_a} and {ngram_b}", f"{ngram_a} and {ngram_b} or {ngram_a}"]
        ),
    )
    assert [
        row.n_repeat_words for row in quality.apply_cascade(docs, [], SIGNALS).collect()
    ] == [0, 16]


# Synthetic low-quality documents, keyed by the rule that should reject them.
JUNK = {
    "too_short": make_text(1, 19),
    "repetitive": (make_text(2, 10) + " ") * 2 + make_text(3, 46),
    "odd_word_length": " ".join(word * 3 for word in make_text(4, 30).split()),
    "symbols": make_text(5, 30).replace(" ", "## ", 2),
    "duplicate_lines": make_text(6, 60) + "\nhome page" * 4,
    "shouting": make_text(7, 30).upper(),
    "digits": " ".join(map(str, range(1000, 1030))),
    "abusive": make_text(8, 30) + " you Stupid clown!",
}
CLEAN = [
    make_text(9, 20),
    (make_text(2, 9) + " ") * 2 + make_text(3, 42),
    make_text(10, 30) + " a clown and trashy clowns",
]


@pytest.mark.parametrize("step", [1, -1])
def test_each_rule_rejects_expected_document_regardless_of_order(spark, step):
    docs = documents(spark, enumerate([*JUNK.values(), *CLEAN]))
    rows = (
        quality.apply_cascade(docs, quality.DEFAULT_RULES[::step])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (name, False) for name in JUNK
    ] + [(None, True)] * 3


def test_later_rules_do_not_run_on_rejected_documents(spark):
    divide_by_zero_rule = QualityRule("trap", lambda signal: 1 / signal("n_words") > 1)
    result_df = quality.apply_cascade(
        documents(spark, [(1, ""), (2, CLEAN[0])]).repartition(1),
        [quality.TOO_SHORT, divide_by_zero_rule],
    )
    assert sorted(row.kept for row in result_df.collect()) == [False, True]


def test_rule_ordering_ignores_already_rejected_documents():
    rules = [QualityRule(name, None) for name in ("dear", "twin", "idle", "cheap")]
    cost = {"dear": 50, "twin": 2, "idle": 1, "cheap": 1}
    groups = [({"cheap", "twin"}, 40), ({"dear"}, 10), (set(), 50)]
    outcomes = [
        ProfileOutcome(frozenset(names), n, {name: n * cost[name] for name in cost})
        for names, n in groups
    ]
    assert [rule.name for rule in quality.order_rules(rules, outcomes)] == [
        "cheap",
        "dear",
        "idle",
        "twin",
    ]


def test_profiling_orders_equally_selective_rules_by_cost(spark):
    docs = documents(
        spark, [(doc_id, (make_text(doc_id, 2000) + " ") * 2) for doc_id in range(20)]
    ).repartition(2)
    rules = [
        quality.REPETITIVE,
        QualityRule("long", lambda signal: signal("n_words") > 100),
    ]
    outcomes = quality.profile_rules(docs, rules)
    assert [(outcome.rejected_by, outcome.documents) for outcome in outcomes] == [
        ({"repetitive", "long"}, 20)
    ]
    assert quality.order_rules(rules, outcomes) == rules[::-1]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, CLEAN[0]), (1, CLEAN[0]), (1, CLEAN[0]), (2, None), (3, "")]
        ),
        "kept",
    )
    evaluated = quality.evaluate_quality(docs).collect()
    assert [row.kept for row in evaluated] == [
        True,
        True,
        True,
        False,
        False,
    ] and preserves_conflicting_columns(evaluated)
    filtered = quality.drop_low_quality(docs).collect()
    assert [row.doc_id for row in filtered] == [
        None,
        1,
        1,
    ] and preserves_conflicting_columns(filtered, "kept")
    assert quality.evaluate_quality(documents(spark, [])).collect() == []


def test_sample_data_verdicts_match_reference_counts_and_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    assert is_jvm_only(verdicts) and "Exchange" not in plan_of(verdicts)
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = verdicts.join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    assert all(
        tuple(row[name] for name in SIGNALS) == counted(row.text) for row in rows
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    low_quality_passed = [row.kept for row in rows if row.quality == 0]
    clean_passed = [
        row.kept
        for row in rows
        if row.quality == 1 and row.toxic == 0 and not row.base_failed
    ]
    assert sum(low_quality_passed) <= 0.05 * len(low_quality_passed) and sum(
        clean_passed
    ) >= 0.99 * len(clean_passed)
