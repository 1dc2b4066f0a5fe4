"""Web archives (WARC 1.1): a sink that deduplicates large payloads, and a source that reassembles segments."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nearsky.llm.kernels import records, text
from nearsky.operators.joins import broadcast_if_small, join_lookup
from nearsky.sources import files

REVISIT_BYTES = 1000
SEGMENT_BYTES = 8192
CHUNK_BYTES = 4096
FILE_BYTES = 128 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The profile URI that the WARC standard defines for revisits of an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_CAPTURE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "segments": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_CAPTURE_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)


def _rows(batches: Iterable[pa.RecordBatch], payload_col: str) -> Iterator[dict]:
    for batch in batches:
        for chunk in text.slices_by_size(text.byte_lengths(batch[payload_col])):
            yield from batch[chunk].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + len(row.get(payload_col) or b"")
        if buffer_bytes >= text.SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so retries produce the same id and a revisit can reference its response."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _page_records(page: dict, captured_at: str, segment_bytes: int) -> Iterator[bytes]:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    record_id = _record_id(page["page_id"], page["url_hash"], digest)
    common_headers = {
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
    }
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        original_id = _record_id(
            page["original_page_id"], page["original_url_hash"], digest
        )
        yield records.format_record(
            {
                **headers,
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original_id,
            },
            _HTTP_HEAD,
        )
        return
    block = _HTTP_HEAD + records.encode_chunked(page["payload"], CHUNK_BYTES)
    headers["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    yield records.format_record(headers, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield records.format_record(headers, block[start : start + segment_bytes])


def _mark_duplicate_payloads(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Flag pages whose payload is stored by another page. Only digests are shuffled to find the original."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("binary"),
        xxhash64("url").alias("url_hash"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    capture_key = struct(
        col("page_id").alias("original_page_id"),
        col("url_hash").alias("original_url_hash"),
    )
    pages_by_digest = hashed_pages.where(
        octet_length("payload") >= revisit_bytes
    ).groupBy("content")
    originals = pages_by_digest.agg(
        F.max(capture_key).alias("last"), count("*").alias("copies")
    ).where(col("copies") > 1)
    joined = join_lookup(
        hashed_pages,
        broadcast_if_small(originals.select("content", "last.*")),
        ["content"],
        "left",
    )
    is_not_original = capture_key != struct("original_page_id", "original_url_hash")
    return joined.withColumn(
        "is_revisit", col("original_url_hash").isNotNull() & is_not_original
    ).drop("content")


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    captured_at: str = UNKNOWN_DATE,
) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if that is null. A null URL is written as ``about:blank``,
    and characters not allowed in a URI are percent-encoded. Duplicate rows produce duplicate
    records. Other columns are ignored.

    Args:
        pages: The pages to archive.
        path: Output directory, on any file system that Spark can write to. Must not already exist.
        revisit_bytes: Minimum payload size to deduplicate. The copy with the largest id is stored; the rest become revisits.
        segment_bytes: Size above which a block is split into continuation records. At most 8 MiB.
        captured_at: The ``WARC-Date`` of all records.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("segment_bytes must be between 1 and 8 MiB")

    # Spark has no binary sink, but its text sink writes bytes unchanged and commits them safely. A gzip member
    # under 16 MiB ends in a zero byte, so strip that byte and let the sink write it as the line separator.
    def encode_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members_by_page = (
            _page_records(page, captured_at, segment_bytes)
            for page in _rows(batches, "payload")
        )
        rows = (
            {"member": member[:-1]}
            for page_members in members_by_page
            for member in page_members
        )
        return _to_record_batches(rows, pa.schema({"member": pa.binary()}), "member")

    members = _mark_duplicate_payloads(pages, revisit_bytes).mapInArrow(
        encode_gzip_members, "member binary"
    )
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", FILE_BYTES // segment_bytes
    )
    writer.text(path, compression="none", lineSep="\0")
    files.change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each record with its raw block as the payload, plus one error row per truncated or malformed archive."""
    for archive in _rows(batches, "content"):
        try:
            for headers, block in records.parse_records(archive["content"]):
                record_id, segment_number = headers.get("warc-record-id"), headers.get(
                    "warc-segment-number"
                )
                yield {
                    "record_id": record_id,
                    "record_type": headers.get("warc-type"),
                    "page_id": records.parse_int64(headers.get("warc-page-id")),
                    "url": headers.get("warc-target-uri"),
                    "refers_to_record": headers.get("warc-refers-to"),
                    "segments": 1,
                    "payload": block,
                    "origin": headers.get(
                        "warc-segment-origin-id", record_id if segment_number else None
                    ),
                    "number": records.parse_int64(segment_number),
                    "total_length": records.parse_int64(
                        headers.get("warc-segment-total-length")
                    ),
                }
        except records.FramingError as error:
            yield {
                "origin": None,
                "record_type": None,
                "payload": None,
                "problem": f"{archive['path']}: {error}",
            }


def _decode_record(record: dict) -> dict:
    """Return the record with its raw block replaced by the decoded payload."""
    if record["record_type"] == "revisit":
        return record | {"payload": None}
    if record["record_type"] != "response" or not record["payload"].startswith(
        b"HTTP/"
    ):
        return record
    try:
        return record | {"payload": records.extract_http_payload(record["payload"])}
    except records.FramingError as error:
        return record | {"payload": None, "problem": str(error)}


def _reassemble_segments(origin_id: str, segments: Iterable[dict]) -> list[dict]:
    """Reassemble a record from one origin's segments, sorted by number. Duplicates of the first segment duplicate the record."""
    parts, num_copies, error = [], 0, None
    for segment in segments:
        num_copies += segment["number"] == 1
        if not parts or parts[-1]["number"] != segment["number"]:
            parts.append(segment)
        elif parts[-1]["payload"] != segment["payload"]:
            error = "segments with the same number differ"
    block = b"".join(part["payload"] for part in parts)
    if [part["number"] for part in parts] != list(range(1, len(parts) + 1)) or parts[
        -1
    ]["total_length"] is None:
        error = "a segment is missing"
    elif parts[-1]["total_length"] != len(block):
        error = "the segments do not add up to the total length"
    record = parts[0] | {
        "record_id": origin_id,
        "segments": len(parts),
        "payload": block,
    }
    return [
        (
            record | {"payload": None, "problem": error}
            if error
            else _decode_record(record)
        )
    ] * max(num_copies, 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per logical record.

    Segments may be spread across files in any order. Only segments are shuffled: they are grouped by origin,
    sorted by number and validated against the total length. A task holds one file, which must be
    under 2 GB, and one record in memory at a time.

    Returns:
        ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``segments``, ``payload``
        and ``problem``. The payload is the de-chunked body for an HTTP response, null for a revisit,
        and the whole block otherwise. Corrupt data never fails the read: an unrecoverable record has a
        ``problem`` and a null payload, and a truncated or malformed archive adds an error row with its path.
    """

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _decode_record(row)
                for row in _parse_archives(batches)
                if not row["origin"]
            ),
            _CAPTURE_SCHEMA,
            "payload",
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (row for row in _parse_archives(batches) if row["origin"]),
            _SEGMENT_SCHEMA,
            "payload",
        )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches, "payload"), itemgetter("origin"))
        return _to_record_batches(
            (
                row
                for origin_id, group in groups
                for row in _reassemble_segments(origin_id, group)
            ),
            _CAPTURE_SCHEMA,
            "payload",
        )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.load(path).select("path", "content")
    segments = archives.mapInArrow(
        read_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    ).repartition("origin")
    reassembled = segments.sortWithinPartitions("origin", "number").mapInArrow(
        reassemble, from_arrow_schema(_CAPTURE_SCHEMA)
    )
    return archives.mapInArrow(
        read_unsegmented, from_arrow_schema(_CAPTURE_SCHEMA)
    ).unionByName(reassembled)


def resolve_revisits(
    captures: DataFrame, borrow: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``borrow`` columns from the response it references, and add that page id as ``refers_to``.

    A revisit with no matching response has nulls in these columns. ``captures`` is scanned more than once,
    so materialize it first, ideally after reducing the payload to only what is needed.
    """
    borrow = list(borrow)
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = captures.where(col("record_type") == "response").dropna(
        subset="record_id"
    )
    response_lookup = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *borrow,
    )
    revisits = captures.where(is_revisit).drop("refers_to", *borrow)
    resolved = join_lookup(
        revisits,
        response_lookup.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return (
        captures.where(~is_revisit)
        .withColumn("refers_to", lit(None).cast("bigint"))
        .unionByName(resolved)
    )
