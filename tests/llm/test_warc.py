"""Tests for WARC round trips and for reading hand-built archives, including deliberately corrupted ones."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from careledger.llm import queries, warc_format
from careledger.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpus import pages, make_text, with_conflicting_columns

HTTP = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n4;note=1\r\n\xff\x00ab\r\n3\r\ncde\r\n0\r\nX: y\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, content_length=None, **fields):
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http\r\nContent-Length: {content_length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(record_id, total_length=len(HTTP)):
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(HTTP[:20], Type="response", Record_ID=record_id, Segment_Number=1),
        record(HTTP[20:58], **continuation_fields, Segment_Number=2),
        record(
            HTTP[58:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total_length,
        ),
    ]


@pytest.mark.parametrize("segment_bytes", [23, 2**20])
def test_round_trip_with_edge_case_pages(spark, tmp_path, at_scale, segment_bytes):
    nested_warc = "WARC/1.1\r\n" + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 25
    html_by_id = {
        1: None,
        2: "",
        3: nested_warc,
        4: "é😀\0" * 9,
        5: "same",
        6: "same",
        7: make_text(0, 9000),
        None: "same",
    }
    rows = [
        (page_id, None if page_id == 2 else f"http://é.test/\r\n{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [rows[3], rows[5]]
    write_warc(
        with_conflicting_columns(pages(spark, rows), "page", "original"),
        f"{tmp_path}/out",
        segment_bytes=segment_bytes,
    )
    actual = resolve_revisits(read_warc(spark, f"{tmp_path}/out"), "payload").collect()
    revisits = {2: 1, 6: 5, None: 5}
    assert Counter(
        (row.page_id, row.payload, row.refers_to, row.record_type, row.problem)
        for row in actual
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            revisits.get(page_id),
            "revisit" if page_id in revisits else "response",
            None,
        )
        for page_id, _, html in rows
    )


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [(page_id, "http://a.test/", "tiny") for page_id in range(3)]
    write_warc(pages(spark, rows).coalesce(1), f"{tmp_path}/out", min_revisit_bytes=5)
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: response"]
    ] * 3


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    valid, gap, unterminated, conflicting = (
        segments(record_id) for record_id in ("sound", "gap", "open", "clash")
    )
    plain_records = [
        valid[2],
        gap[0],
        record(HTTP, 900, Record_ID="overlong"),
        *unterminated[:2],
        *segments("total", 7),
        valid[1],
    ]
    gzip_records = [record(HTTP, 9, Record_ID="short"), gap[2], valid[0], valid[1]]
    gzip_records += [*conflicting, conflicting[1].replace(b"note", b"nota")]
    gzip_records += [
        record(HTTP[:-12], Record_ID="cut"),
        record(HTTP, Record_ID="other", Payload_Digest="sha1:" + "A" * 32),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*gzip_records, segments("headless")[2]]))
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    assert Counter(
        (row.record_id, row.problem or row.payload) for row in rows
    ) == Counter(
        {
            "sound": b"\xff\x00abcde",
            "gap": "missing_segment",
            "open": "missing_segment",
            None: "missing_segment",
            "total": "bad_total_length",
            "clash": "conflicting_segments",
            "overlong": "bad_length",
            "short": "bad_length",
            "cut": "bad_framing",
            "other": "bad_digest",
        }.items()
    )


def test_orphaned_revisit_reports_missing_response(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        record(b"", Type="revisit", Record_ID="late", Refers_To="lost")
    )
    resolved = resolve_revisits(read_warc(spark, str(tmp_path)), "payload").first()
    assert (resolved.problem, resolved.payload) == ("missing_response", None)


@pytest.mark.parametrize(
    "body", [b"3\r\nabcd\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\n", b"-1\r\n", b""]
)
def test_malformed_chunked_encoding_returns_no_payload(body):
    assert (
        warc_format.extract_http_payload(
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
        )
        is None
    )
    assert warc_format.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_empty_input(spark, tmp_path):
    write_warc(pages(spark, []), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").collect() == []


def test_sample_data(spark, medium_dir):
    source_pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    payloads = {page.page_id: page.html.encode() for page in source_pages}
    min_page_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    rows = queries.archived_pages(spark, medium_dir).collect()
    assert sorted(
        (row.page_id, row.payload_bytes, row.payload_digest, row.refers_to)
        for row in rows
    ) == [
        (
            page_id,
            len(payload),
            digest(payload),
            None if min_page_ids[payload] == page_id else min_page_ids[payload],
        )
        for page_id, payload in sorted(payloads.items())
    ]
