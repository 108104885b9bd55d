"""Tests for secret scanning against reference regular expressions. All credentials here are synthetic."""

import base64
import hashlib
import random
import re
import zlib

from careledger.llm import checksums, queries
from careledger.llm.secret_scan import (
    CHECKSUM_RULES,
    GENERIC_RULES,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_text,
    with_conflicting_columns,
)

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_scan(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKeN",
        "passwd",
        "secretoken",
        "api_key",
        "APIKEY",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "ab",
        "İ😀",
    ]
    fragments += [
        "AKIA",
        "akia",
        "ABCDEFGH12",
        "0123456789abc",
        "0123456789abc",
        "ſecret",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    rows = find_secrets(documents(spark, enumerate(texts)), GENERIC_RULES).collect()
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        reference_secret_scan(text) for text in texts
    ]
    assert {span.kind for row in rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_only_tokens_with_valid_checksums(spark):
    body = "MadeUpForThisTest" + "x" * 13
    body_with_checksum = body + encode_base_n(
        zlib.crc32(body.encode()), checksums.BASE62, 6
    )
    key = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key = int.from_bytes(
        key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    )
    tokens = {
        "github_token": f"ghp_{body_with_checksum}",
        "npm_token": f"npm_{body_with_checksum}",
        "wallet_key": encode_base_n(wallet_key, checksums.BASE58, 111),
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    texts = [f"é {token} and {token[:-9]}7{token[-8:]}" for token in tokens.values()]
    rows = find_secrets(documents(spark, enumerate(texts)), CHECKSUM_RULES).collect()
    assert [row.secrets for row in rows] == [
        [(kind, 2, 2 + len(token))] for kind, token in tokens.items()
    ]


def make_pem_block(label, content, header="", trailer=""):
    return f"-----BEGIN {label}-----\n{header}{base64.encodebytes(content).decode()}{trailer}-----END {label}-----"


def web_token(header):
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=")
        for part in (header, b"{}", b"\xff" * 32)
    )


def test_detects_only_well_formed_private_keys_and_jwts(spark):
    assert checksums.crc24(b"123456789") == 0x21CF02
    der_sequence = b"\x30\x82\x01\x00" + bytes(256)
    packet = b"\x95" + bytes(99)
    pgp_label = "PGP PRIVATE KEY BLOCK"
    checksum = f"={base64.b64encode(checksums.crc24(packet).to_bytes(3)).decode()}\n"
    valid_secrets = [
        ("private_key", make_pem_block("RSA PRIVATE KEY", der_sequence)),
        (
            "private_key",
            make_pem_block("PRIVATE KEY", der_sequence).replace("\n", "\\n"),
        ),
        ("private_key", make_pem_block("EC PRIVATE KEY", b"\x30\x2e" + bytes(46))),
        (
            "private_key",
            make_pem_block("OPENSSH PRIVATE KEY", b"openssh-key-v1" + bytes(50)),
        ),
        (
            "pgp_key",
            make_pem_block(pgp_label, packet, "Comment: madé up\n\n", checksum).replace(
                "\n", "\r\n"
            ),
        ),
        ("pgp_key", make_pem_block(pgp_label, packet, "\n")),
        ("web_token", web_token(b'{"typ":"JWT","alg":"HS256"}')),
    ]
    non_secrets = [
        make_pem_block("RSA PRIVATE KEY", der_sequence[:-3]),
        make_pem_block("PRIVATE KEY", b"", "paste your own key here\n"),
        make_pem_block("PUBLIC KEY", der_sequence),
        make_pem_block(pgp_label, packet + b"\1", "\n", checksum),
        make_pem_block(pgp_label, b"", "\n"),
        web_token(b'{"name":"no header"}'),
        "eyJ-" * 50_000 + "-----BEGIN PRIVATE KEY-----" * 10_000,
    ]
    texts = [
        f"é {text} end"
        for text in [*(secret for _, secret in valid_secrets), *non_secrets]
    ]
    actual = [
        row.secrets
        for row in find_secrets(documents(spark, enumerate(texts))).collect()
    ]
    assert actual == [
        [(kind, 2, 2 + len(secret))] for kind, secret in valid_secrets
    ] + [[]] * len(non_secrets)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    secret_text = "token = '" + "0f" * 12 + "' end"
    long_text = make_text(0, 50_000) + " " + "AKIA" * 50_000
    docs = with_conflicting_columns(
        documents(
            spark,
            [(None, None), (1, ""), (2, secret_text), (2, secret_text), (3, long_text)],
        ),
        "secrets",
    )
    rows = find_secrets(docs).collect()
    assert [row.secrets for row in rows] == [
        reference_secret_scan(row.text) for row in rows
    ] and preserves_conflicting_columns(rows)
    redacted = [
        None,
        "",
        "token = '*' end",
        "token = '*' end",
        make_text(0, 50_000) + " *",
    ]
    assert [row.text for row in redact_secrets(docs, mask="*").collect()] == redacted
    assert find_secrets(documents(spark, [])).collect() == []


def test_reported_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        "😀 Token = '" + "0f" * 12 + "'",
        "api_key:AKIA" + "X" * 16,
        "password=short",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 1, 0, "assign:0:28,access:8:28"),
        *[(0, 0, 0, "")] * 2,
    ]
    assert [
        row[1:]
        for row in sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    ] == [
        (*counts, hashlib.sha256(findings.encode()).hexdigest(), findings)
        for *counts, findings in expected
    ]


def test_sample_data_matches_reference_scan(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.secret_findings(spark, medium_dir).collect():
        spans = reference_secret_scan(texts.pop(row.doc_id), whole_match=True)
        findings = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(findings.encode()).hexdigest(),
            findings,
        ]
    assert not texts
