"""Tests for the license containment join against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from careledger.llm import queries
from careledger.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from careledger.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_text, is_jvm_only, with_conflicting_columns


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_license_matches(text, templates, percent, stride):
    tokens, matches = words(text), set()
    for start in range(0, max(len(tokens) - stride, 1), stride):
        for template in templates:
            template_tokens = set(words(template.text))
            overlap = len(template_tokens & set(tokens[start : start + 2 * stride]))
            if 100 * overlap >= percent * len(template_tokens):
                matches.add((start, template.label, overlap / len(template_tokens)))
    return sorted(matches)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, at_scale, percent):
    rng = random.Random(percent)
    vocabulary = make_text(0, 24).split()
    frequencies = range(1, 25)
    templates = [
        LicenseTemplate(f"t{n}", "all", " ".join(rng.sample(vocabulary[4:], 2 + n % 9)))
        for n in range(18)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, frequencies, k=rng.randrange(70)))
        for _ in range(100)
    ]
    rows = scan_licenses(
        documents(spark, enumerate(texts)), templates, {}, percent, stride=10
    ).collect()
    expected = {
        doc_id: brute_force_license_matches(text, templates, percent, 10)
        for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.notices for row in rows} == expected and any(
        expected.values()
    )


def test_rewrapped_notice_gets_closest_label_at_any_offset(spark):
    notice = next(
        template.text for template in LICENSE_TEMPLATES if template.label == "lgpl"
    ).replace(" it ", "\n# it ")
    texts = [
        f"{make_text(1, offset)} This library {notice.replace('modify', 'change')}"
        for offset in range(0, 200, 9)
    ]
    assert {
        tuple(row.labels)
        for row in scan_licenses(documents(spark, enumerate(texts))).collect()
    } == {("lgpl",)}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "CC-BY cc_by"),
        (3, "MIT license"),
        (3, "MIT license"),
        (3, "émit license"),
    ]
    rows.append((4, f"{make_text(0, 50_000)} All Rights Reserved."))
    actual = (
        scan_licenses(
            with_conflicting_columns(documents(spark, rows), "words", "labels")
        )
        .orderBy("doc_id", "labels")
        .collect()
    )
    assert [(row.doc_id, row.n_words, row.mentions, row.labels) for row in actual] == [
        (None, 4, [(0, "cc-by"), (2, "cc-by")], ["cc-by"]),
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 2, [], []),
        *[(3, 2, [(0, "mit")], ["mit"])] * 2,
        (4, 50_003, [], ["reserved"]),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_findings_match_brute_force_on_sample_data(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    findings = queries.license_findings(spark, medium_dir)
    for row in findings.collect():
        text = texts.pop(row.doc_id)
        tokens, phrases = words(text), [
            (name.split(), label) for name, label in LICENSE_NAMES.items()
        ]
        mentions = [
            (i, label)
            for i in range(len(tokens))
            for name, label in phrases
            if tokens[i : i + len(name)] == name
        ]
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        assert row[1:5] == (
            len(tokens),
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert row.score == max(
            (
                score
                for *_, score in brute_force_license_matches(
                    text, LICENSE_TEMPLATES, 90, 64
                )
            ),
            default=0,
        )
    assert not texts and is_jvm_only(findings)
