"""Tests that pseudonyms are format-preserving, valid, consistent and reversible. All PII here is synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from careledger.llm import pii, queries
from careledger.llm.feistel import FeistelPermutation
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_text,
    is_jvm_only,
    with_conflicting_columns,
)

VALID_PII = {
    "email": ["Jo.Doe+7@mail8.example.com", "jo.doe+7@mail8.example.com"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
    ],
    "card": ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (988) 555-2485", "988.555.2485", "+49 30 901820"],
    "ipv4": ["192.0.2.255", "0.0.0.0"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
}
INVALID_PII = "4111111111111112, DE88370400440532013000, 666-12-3456, 256.1.1.1, 1.2.3.4.5, 2023-02-29, 1899-12-31, a@b"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def shape(value):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [
        (kind, value) for kind, examples in VALID_PII.items() for value in examples
    ]
    docs = documents(spark, [(1, f"See {value}. Done") for _, value in values])
    rows = pii.pseudonymise(docs, "secret").collect()
    assert [row.pii for row in rows] == [[kind] for kind, _ in values]
    return {
        value: re.fullmatch("See (.*). Done", row.text)[1]
        for (_, value), row in zip(values, rows)
    }


def test_changes_values_and_preserves_format(pseudonyms):
    assert all(old != new for old, new in pseudonyms.items())
    assert all(
        shape(old) == shape(new)
        for old, new in pseudonyms.items()
        if old not in VALID_PII["ipv4"]
    )


def test_pseudonyms_are_valid(pseudonyms):
    assert all(passes_luhn(pseudonyms[card]) for card in VALID_PII["card"])
    for iban in (pseudonyms[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        int(octet) < 256
        for value in VALID_PII["ipv4"]
        for octet in pseudonyms[value].split(".")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms[VALID_PII["email"][0]].lower() == pseudonyms[VALID_PII["email"][1]]
    )
    for spaced, compact in (VALID_PII["card"][:2], VALID_PII["iban"][:2]):
        assert pseudonyms[spaced].replace(" ", "") == pseudonyms[compact]
    assert re.sub(r"\D", "", pseudonyms["+1 (988) 555-2485"]) == "1" + pseudonyms[
        "988.555.2485"
    ].replace(".", "")
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_iban_match_excludes_trailing_text_and_email_match_includes_accents(spark):
    iban = "AT61 1904 3002 3457 3201"
    email = "jörg.müller@bücher.example"
    texts = [iban, f"{iban} BIC", f"{iban} 1000 EUR", email]
    rows = pii.pseudonymise(documents(spark, enumerate(texts)), "secret").collect()
    assert [row.pii for row in rows] == [["iban"]] * 3 + [["email"]]
    iban_pseudonym, *with_suffix, email_pseudonym = (row.text for row in rows)
    assert iban_pseudonym != iban and with_suffix == [
        f"{iban_pseudonym} BIC",
        f"{iban_pseudonym} 1000 EUR",
    ]
    assert shape(email_pseudonym) == shape(email) and not re.search(
        "jörg|müller|bücher", email_pseudonym
    )
    restored_df = pii.reidentify(
        documents(spark, [(None, row.text) for row in rows]), "secret"
    )
    assert [row.text for row in restored_df.collect()] == texts


def test_feistel_network_is_a_keyed_permutation(spark):
    digits = F.array(F.col("id") % 7, F.col("id") % 10, F.col("id") % 13)
    permuted = [
        FeistelPermutation(secret).of_digits(digits, F.lit([7, 10, 13]), "test")
        for secret in ("one", "other")
    ]
    rows = [
        tuple(map(tuple, row))
        for row in spark.range(910).select(digits, *permuted).collect()
    ]
    assert (
        {row[0] for row in rows} == {row[1] for row in rows} == {row[2] for row in rows}
    )
    assert sum(len(set(row)) < 3 for row in rows) < 15


def test_day_radices_cover_exactly_two_centuries():
    assert (
        pii.DAY_RADICES[0] * pii.DAY_RADICES[1]
        == (date(2100, 1, 1) - pii.MIN_DATE).days
    )


def test_round_trip_with_edge_case_rows_and_conflicting_columns(spark):
    all_pii = (
        ", ".join(value for examples in VALID_PII.values() for value in examples)
        + " 2024-02-29T10:00 😀"
    )
    clean_texts = [None, "", INVALID_PII, "7" * 100_000 + " " + "a." * 50_000 + "@"]
    texts = [*clean_texts, all_pii, all_pii, f"{make_text(0, 50_000)} {all_pii}"]
    pseudonymised_df = pii.pseudonymise(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "pii"
        ),
        "secret",
    )
    rows = pseudonymised_df.collect()
    assert [(row.text, row.pii) for row in rows[:4]] == [
        (text, []) for text in clean_texts
    ] and preserves_conflicting_columns(rows)
    assert (
        rows[4] == rows[5]
        and rows[6].text.endswith(rows[4].text)
        and len(rows[6].pii) == 22
    )
    restored_df = pii.reidentify(
        documents(spark, [(None, row.text) for row in rows]), "secret"
    )
    assert [row.text for row in restored_df.collect()] == texts
    assert pii.pseudonymise(documents(spark, []), "secret").collect() == []


def test_replaces_pii_and_preserves_clean_text_in_sample_data(spark, medium_dir):
    with pytest.warns(UserWarning, match=queries.SECRET_SETTING):
        pseudonymised_df = queries.pseudonymised_documents(spark, medium_dir)
    assert is_jvm_only(pseudonymised_df)
    originals = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in pseudonymised_df.collect():
        original = originals[row.doc_id]
        pii_values = re.findall(
            r"\S+@\S+\.com\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b", original
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", original))
        assert not any(value in row.text for value in pii_values) and (
            row.text != original
        ) == bool(pii_values)
