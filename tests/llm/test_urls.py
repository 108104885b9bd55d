"""Tests for URL rule matching, language model invariants and held-out accuracy. All URLs here are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careledger.llm import queries
from careledger.llm.url_model import PRIORS, MarkovModel, fit_url_model
from careledger.llm.urls import ALLOW, BLOCK, UrlRule, apply_rules, classify_urls
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_df,
    pages,
    make_text,
    with_conflicting_columns,
)
from tests.sessions import plan_of

EXPECTED_URL_DECISIONS = {
    "https://WWW.Example.ORG/es/1?q=/x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "x://É.com/de/a\nb://c#": ("É.com", "/de/a\nb://c", "com/de/", BLOCK),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_urls(seed, count):
    rng = random.Random(seed)
    topics = {
        True: ["casino", "pills", "free-cash"],
        False: ["library", "museum", "science"],
    }
    for i in range(count):
        is_spam = i % 3 == 0
        url = f"https://{make_text(rng.random(), 1)}-{rng.choice(topics[is_spam])}.test/{rng.randrange(999)}"
        yield url, is_spam != (rng.random() < 0.1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_df(spark, generate_urls(1, 4000), url=pa.string(), is_rejected=pa.bool_())
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = apply_rules(
        pages(spark, enumerate(EXPECTED_URL_DECISIONS)), queries.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_URL_DECISIONS


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/ab")]
    assert (
        apply_rules(pages(spark, [(1, "http://a.org/ab")]), rules).first().verdict
        == BLOCK
    )


@pytest.mark.parametrize("context", ["https", "-casi", "never"])
def test_next_character_probabilities_sum_to_one(model, context):
    rejected_model = MarkovModel(model.counts.toArrow(), is_rejected=True)
    for prior in PRIORS:
        assert sum(
            rejected_model.probability(context + chr(code), prior)
            for code in range(256)
        ) == pytest.approx(1)


def test_counts_contain_only_observed_ngrams_and_their_suffixes(model):
    ngrams = {
        row.gram for row in model.counts.filter("is_rejected AND seen > 0").collect()
    }
    assert "casino" in ngrams and "casinx" not in ngrams
    assert all(ngram[1:] in ngrams for ngram in ngrams if len(ngram) > 1)


def test_classifies_rare_hosts_despite_skewed_training_data(spark):
    hosts = {make_text(i, 1): i % 2 == 0 for i in range(40)}
    rows = [
        (f"http://{host}.test/{page}", is_spam)
        for host, is_spam in hosts.items()
        for page in range(8)
    ]
    hot_host_df = spark.range(200_000).select(
        F.concat(F.lit("http://hot.test/"), F.col("id") % 7), F.col("id") % 2 == 0
    )
    fitted_model = fit_url_model(
        make_df(spark, rows, url=pa.string(), is_rejected=pa.bool_()).union(hot_host_df)
    )
    classified_df = classify_urls(
        pages(spark, enumerate(f"http://{host}.test/9" for host in hosts)),
        [],
        fitted_model,
    )
    assert [
        row.verdict == BLOCK for row in classified_df.orderBy("page_id").collect()
    ] == list(hosts.values())


def test_scores_match_reference_regardless_of_block_size(spark, model, either_plan):
    def get_transitions(url):
        padded = "\x02" * 5 + (url or "").lower() + "\x03"
        return [
            ([padded[i - order : i] for order in range(6)], padded[i])
            for i in range(5, len(padded))
        ]

    def log_likelihood(is_rejected, contexts, character):
        estimate = 1 / 256
        for counts in filter(
            None, (next_char_counts[is_rejected, context] for context in contexts)
        ):
            escape = len(counts) + model.prior
            estimate = (counts[character] + escape * estimate) / (
                counts.total() + escape
            )
        return math.log(estimate)

    next_char_counts = defaultdict(Counter)
    labelled_df = make_df(
        spark, generate_urls(1, 4000), url=pa.string(), is_rejected=pa.bool_()
    )
    for url, is_rejected in labelled_df.filter(
        "pmod(xxhash64(lower(url)), 5) != 0"
    ).collect():
        for contexts, character in get_transitions(url):
            for context in contexts:
                next_char_counts[is_rejected, context][character] += 1

    urls = (
        [url for url, _ in generate_urls(3, 100)]
        + [None, "", "HTTP://É.test/😀\n"]
        + ["https://hot.test/"] * 100
    )
    expected = [
        sum(
            log_likelihood(True, *step) - log_likelihood(False, *step)
            for step in get_transitions(url)
        )
        / len(get_transitions(url))
        for url in urls
    ]
    for block_characters in (300, 10**6):
        scored_df = model.with_scores(
            pages(spark, enumerate(urls)), block_characters
        ).orderBy("page_id")
        assert [row.score for row in scored_df.collect()] == pytest.approx(
            expected, abs=1e-12
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    holdout_df = make_df(
        spark, generate_urls(2, 2000), url=pa.string(), is_rejected=pa.bool_()
    )
    scored_df = model.with_scores(holdout_df)
    rows = scored_df.select("is_rejected", model.probability(F.col("score"))).collect()
    assert sum(
        label == (probability > 0.5) for label, probability in rows
    ) > 0.86 * len(rows)
    for prediction in (True, False):
        labels, probabilities = zip(
            *[row for row in rows if (row[1] > 0.5) == prediction]
        )
        assert sum(probabilities) / len(labels) == pytest.approx(
            sum(labels) / len(labels), abs=0.06
        )


def test_falls_back_to_model_only_when_no_rule_matches(spark, model):
    urls = [
        "https://bada-casino.test/1",
        "https://bada-museum.test/1",
        "https://bada-casino.test/2",
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), [UrlRule(ALLOW, "test", "/2")], model
    )
    assert [row.verdict for row in classified_df.orderBy("page_id").collect()] == [
        BLOCK,
        ALLOW,
        ALLOW,
    ]


def test_handles_edge_case_rows_and_conflicting_columns_without_calibration_data(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.org/"),
        (2, "http://a.org/"),
        (3, "http://a.org/" + "😀x" * 50_000),
    ]
    classified = classify_urls(
        with_conflicting_columns(pages(spark, rows), "verdict", "score"),
        queries.URL_RULES,
    ).collect()
    assert [(row.verdict, row.block_probability) for row in classified] == [
        (ALLOW, 0.5)
    ] * 5 and preserves_conflicting_columns(classified)
    assert classify_urls(pages(spark, []), queries.URL_RULES).collect() == []


def test_classifies_every_page_in_sample_data(spark, medium_dir):
    classified_df = queries.url_verdicts(spark, medium_dir)
    assert "html" not in plan_of(classified_df)
    rows = classified_df.collect()
    assert len(rows) == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}
