"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

# Separates consecutive records. It can also occur inside a block, which the parser detects using Content-Length.
RECORD_DELIMITER = b"\nWARC/1."

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so that a retried task writes the same ID."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(key_parts))}>"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body without chunk sizes, extensions or trailers, or None if the framing is invalid."""
    if not (header_end_match := _HTTP_HEADER_END_PATTERN.search(message)):
        return None
    offset, chunks = header_end_match.end(), []
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, offset):
        return message[offset:]
    while size_match := _CHUNK_SIZE_PATTERN.match(message, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if not message.startswith(b"\r\n", chunk_end):
            break
        chunks.append(message[size_match.end() : chunk_end])
        offset = chunk_end + 2
    return None


def serialize_segmented_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting blocks over ``segment_bytes`` into continuation records. Omit null fields."""
    if len(block) <= segment_bytes:
        yield _serialize_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _serialize_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def parse_records(
    fragments: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields (keyed by lowercase name) and block from a file split on ``RECORD_DELIMITER``.

    If Content-Length is missing or incorrect, the block is None and parsing resumes at the next delimiter.
    """
    pushback_buffer = deque()

    def read_fragment() -> bytes | None:
        return pushback_buffer.popleft() if pushback_buffer else next(fragments, None)

    while (fragment := read_fragment()) is not None:
        header = (fragment + b"\n").partition(_BLANK_LINE)[0]
        fields = _fields(header)
        content_length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", content_length):
            yield fields, None
            continue
        block_start = len(header) + len(_BLANK_LINE)
        block_end = block_start + int(content_length)
        parts = [fragment]
        bytes_read = len(fragment)
        while bytes_read < block_end and (next_fragment := read_fragment()) is not None:
            parts.append(next_fragment)
            bytes_read += len(RECORD_DELIMITER) + len(next_fragment)
        record = RECORD_DELIMITER.join(parts)
        if record.startswith(b"\r\n\r", block_end) and not record[block_end:].strip(
            b"\r\n"
        ):
            yield fields, record[block_start:block_end]
        else:
            pushback_buffer.extendleft(reversed(parts[1:]))
            yield fields, None


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    split_lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in split_lines}
