"""Read and write WARC (Web ARChive) files.

I/O goes through Spark's built-in text source and sink, so archives are streamed, can live on any storage
Spark supports, and are committed like any other output. Each record is a separate gzip member.
"""

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import warc_format
from careledger.llm.columns import text_or_empty
from careledger.operators.joins import lookup_join
from careledger.runtime.folders import Folder
from careledger.runtime.scratch import materialize, create_scratch_folder

SEGMENT_BYTES = 2**20
CHUNK_BYTES = 4096

_BATCH_BYTES = 8 * 2**20
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

_RECORD_SCHEMA = "file string, fields map<string, string>, problem string, payload_digest string, content binary"
_RECORD_ARROW_TYPE = pa.struct(
    {
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
        "payload_digest": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    records_per_file: int = 100_000,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as one record to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls last, ties broken by URL) becomes
    the response record and the rest become revisit records. Rows that match on all three columns produce
    duplicate records. Responses larger than ``segment_bytes`` are segmented. A missing URL defaults to
    ``about:blank``, other columns are ignored, and empty input produces archives with no records.
    """
    if segment_bytes < 1:
        raise ValueError(f"A segment takes at least one byte, not {segment_bytes}")
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for row in _rows(batches)
            for record in _serialize_page(*row, warc_date, segment_bytes)
        )
        return _to_arrow_batches(
            ((_encode_for_text_sink(record),) for record in records),
            pa.struct({"line": pa.binary()}),
        )

    page_struct = F.struct(F.isnull("page_id").alias("is_unnamed"), "page_id", "url")
    payloads_df = pages_df.select(
        page_struct.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    hashed_df = payloads_df.withColumn("key", F.unhex(F.sha2("payload", 256)))
    hash_groups = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "key"
    )
    originals_df = hash_groups.agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    ).filter("pages > 1")
    with create_scratch_folder(pages_df.sparkSession, "warc") as scratch:
        joined_df = lookup_join(
            hashed_df,
            materialize(originals_df, "originals", scratch),
            ["key"],
            spread_by=["page"],
        )
        lines_df = joined_df.select("page", "original", "payload").mapInArrow(
            encode_pages, "line binary"
        )
        writer = lines_df.select(F.col("line").cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(path, compression="none", lineSep="\0")
    output_folder = Folder(pages_df.sparkSession, path)
    for file_name in output_folder.names("part-*.txt"):
        output_folder.publish(file_name, f"{file_name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at ``path``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``payload``,
    ``payload_digest``, ``problem``, ``file`` and ``fields`` (all header fields). Segments are reassembled by origin
    ID, across files and in any order; only segments are shuffled. The payload of an HTTP message is its body with
    chunk framing removed. Revisit records have no payload until ``resolve_revisits`` is applied. Duplicate
    records are preserved.

    Corrupt records also have a null payload, with ``problem`` set to ``bad_length``, ``missing_segment``,
    ``conflicting_segments``, ``bad_total_length``, ``bad_framing`` or ``bad_digest``. Spark splits uncompressed
    files, so a record containing a nested archive that crosses a split boundary is also reported as ``bad_length``.
    """

    def parse_unsegmented(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_arrow_batches(
            map(_decode_record, _iter_stored_records(batches, segments=False)),
            _RECORD_ARROW_TYPE,
        )

    def parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_arrow_batches(
            _iter_stored_records(batches, segments=True), _RECORD_ARROW_TYPE
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_arrow_batches(
            map(_decode_record, _rows(batches)), _RECORD_ARROW_TYPE
        )

    text_df = spark.read.text(
        path,
        lineSep=warc_format.RECORD_DELIMITER.decode(),
        pathGlobFilter="*.{warc,warc.gz}",
    )
    fragments_df = text_df.select("_metadata.file_path", F.col("value").cast("binary"))
    reassembled_df = _reassemble_segments(
        fragments_df.mapInArrow(parse_segments, _RECORD_SCHEMA)
    ).mapInArrow(decode, _RECORD_SCHEMA)
    return (
        fragments_df.mapInArrow(parse_unsegmented, _RECORD_SCHEMA)
        .union(reassembled_df)
        .select(
            _get_warc_field("record-id").alias("record_id"),
            _get_warc_field("type").alias("record_type"),
            _get_warc_field("page-id").try_cast("long").alias("page_id"),
            _get_warc_field("target-uri").alias("url"),
            _get_warc_field("refers-to").alias("refers_to_record"),
            F.col("content").alias("payload"),
            "payload_digest",
            "problem",
            "file",
            "fields",
        )
    )


def resolve_revisits(records_df: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join revisits to their responses, copying ``inherited_cols`` (e.g. the payload) and the page ID as ``refers_to``.

    If the response is missing or corrupt, these columns are null and ``problem`` is ``missing_response``. The
    input is scanned several times, so pass a materialized table with only the required columns.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    valid_df = records_df.filter(~is_revisit & F.isnull("problem")).dropDuplicates(
        ["record_id"]
    )
    response_struct = F.struct("page_id", *inherited_cols).alias("refers_to")
    originals_df = valid_df.select(
        F.col("record_id").alias("refers_to_record"), response_struct
    )
    revisits_df = records_df.filter(is_revisit).drop("refers_to")
    original = F.col("refers_to")
    resolved_df = lookup_join(
        revisits_df, originals_df, ["refers_to_record"], spread_by=["record_id"]
    ).withColumns(
        {
            **{name: original[name] for name in inherited_cols},
            "problem": F.coalesce(
                "problem", F.when(original.isNull(), "missing_response")
            ),
            "refers_to": original.page_id,
        }
    )
    return (
        records_df.filter(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved_df)
    )


def _get_warc_field(name: str) -> Column:
    return F.col("fields")[f"warc-{name}"]


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segment blocks. Each group is one logical record, even if segments are duplicated."""
    segment_number = _get_warc_field("segment-number").try_cast("long")
    declared_total = _get_warc_field("segment-total-length").try_cast("long")
    segment_struct = F.struct(
        segment_number.alias("number"), declared_total.alias("total"), "content"
    )
    grouped_df = segments.groupBy(
        F.coalesce(_get_warc_field("segment-origin-id"), _get_warc_field("record-id"))
    ).agg(
        F.min_by(F.struct("file", "fields"), segment_number).alias("first"),
        F.max("problem").alias("problem"),
        F.sort_array(F.collect_set(segment_struct)).alias("segments"),
        F.greatest(F.count_if(segment_number == 1), F.lit(1))
        .cast("int")
        .alias("copies"),
    )
    numbers = F.col("segments").number
    total_length = F.element_at("segments", -1).total
    error_code = (
        F.when(
            F.size(F.array_distinct(numbers)) < F.size(numbers), "conflicting_segments"
        )
        .when(
            (numbers != F.sequence(F.lit(1), F.size(numbers).cast("long")))
            | total_length.isNull(),
            "missing_segment",
        )
        .when(F.length("block") != total_length, "bad_total_length")
    )
    # Joining as strings takes a single pass and preserves the bytes, even if they are not valid UTF-8.
    blocks = F.col("segments").content.cast("array<string>")
    reassembled_df = grouped_df.withColumn(
        "block", F.array_join(blocks, "").cast("binary")
    )
    return reassembled_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(
        "first.*",
        F.coalesce("problem", error_code).alias("problem"),
        F.lit(None).cast("string").alias("digest"),
        "block",
    )


def _serialize_page(
    page: dict,
    original: dict | None,
    payload: bytes,
    warc_date: str,
    segment_bytes: int,
) -> Iterator[bytes]:
    digest = warc_format.payload_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(
            page["page_id"], page["url"], digest, warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original in (None, page):
        response = _HTTP_HEADER + warc_format.encode_chunked(payload, CHUNK_BYTES)
        return warc_format.serialize_segmented_records(fields, response, segment_bytes)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": warc_format.record_id(
            original["page_id"], original["url"], digest, warc_date
        ),
    }
    return warc_format.serialize_segmented_records(
        fields, _HTTP_HEADER, len(_HTTP_HEADER)
    )


def _encode_for_text_sink(record: bytes) -> bytes:
    """Compress a record as a gzip member and drop the trailing NUL, which the text sink restores as the line separator.

    A member ends with the most significant byte of the record length. If that is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _iter_stored_records(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[tuple]:
    for file_path, file_rows in groupby(_rows(batches), itemgetter(0)):
        for fields, block in warc_format.parse_records(map(itemgetter(1), file_rows)):
            if ("warc-segment-number" in fields) == segments:
                yield file_path, fields, (
                    "bad_length" if block is None else None
                ), None, block


def _decode_record(record: tuple) -> tuple:
    file_path, raw_fields, error_code, _, block = record
    fields = dict(raw_fields or ())
    if error_code or fields.get("warc-type") == "revisit":
        return file_path, fields, error_code, None, None
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = warc_format.extract_http_payload(block) if is_http else block
    if payload is None:
        return file_path, fields, "bad_framing", None, None
    digest = warc_format.payload_digest(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if (
        algorithm.lower() == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest.upper() != digest
    ):
        return file_path, fields, "bad_digest", None, None
    return file_path, fields, None, digest, payload


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_arrow_batches(
    rows: Iterable[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into size-bounded Arrow batches, estimating each row's size from the bytes in its last field."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 1000
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
