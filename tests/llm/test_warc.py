"""Tests for WARC archives: round trips, segment reassembly across files and corrupt input."""

from __future__ import annotations

import gzip

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearsky.llm import warc
from nearsky.llm.kernels import records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, with_conflicting_columns
from tests.support import make_dataframe, values

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"4;note=1\r\nWiki\r\nA\r\npedia\r\n in\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_segment_record(origin_id, segment_number, block, total_length=None):
    """Build a WARC segment record manually so the reader is also tested independently of the writer."""
    continuation_fields = (
        f"continuation\r\nWARC-Record-ID: <x>\r\nwarc-segment-origin-id: {origin_id}"
    )
    header = f"WARC/1.0\r\nWARC-Type: {continuation_fields if segment_number > 1 else 'response'}\r\nWARC-Segment-Number: {segment_number}\r\n"
    header += f"WARC-Record-ID: {origin_id}\r\n" * (
        segment_number == 1
    ) + f"WARC-Segment-Total-Length: {total_length}\r\n" * bool(total_length)
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_and_large_duplicates_become_revisits_of_last_copy(
    spark, tmp_path
):
    framing_text = "0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        framing_text,
        make_random_text(1, 50_000),
        *["é" * 500] * 3,
        *["y" * 999] * 2,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id} é\r\nx", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [rows[8], (None, None, "é" * 500)]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "page_id bigint, url string, html string", rows),
        "payload",
        "content",
    )
    warc.write_archives(pages_df, f"{tmp_path}/crawl", segment_bytes=700)

    captures = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/crawl")
    ).collect()
    revisits = dict.fromkeys([9, 10, None], ("revisit", 11))
    expected = [
        (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
        for page_id, _, html in rows
    ]
    actual = [
        (row.page_id, row.payload, row.record_type, row.refers_to) for row in captures
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(row.segments for row in captures) > 400
    assert {"about:blank", "http://example.com/3%20%C3%A9%0D%0Ax"} < {
        row.url for row in captures
    }
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("crawl/*.warc.gz")
    )
    assert archive_bytes.startswith(b"WARC/1.1\r\n")
    assert archive_bytes.count(b"WARC-Type: revisit") == 3


def test_reassembles_segments_across_files_and_reports_each_corruption_type(
    spark, tmp_path
):
    # The corrupt records are synthetic.
    a = CHUNKED_RESPONSE[:20]
    b = CHUNKED_RESPONSE[20:55]
    c = CHUNKED_RESPONSE[55:]
    total_length = len(CHUNKED_RESPONSE)
    first = [
        make_segment_record("<sound>", 3, c, total_length),
        make_segment_record("<sound>", 2, b),
        make_segment_record("<gap>", 3, c, total_length),
    ]
    first += [
        make_segment_record("<short>", 2, b, total_length),
        make_segment_record("<clash>", 2, b + c, total_length),
        make_segment_record("<chunks>", 2, b, 55),
    ]
    second = [
        make_segment_record(f"<{name}>", 1, a)
        for name in ("sound", "gap", "short", "endless", "clash", "chunks")
    ]
    second += [
        make_segment_record("<sound>", 2, b),
        make_segment_record("<clash>", 2, c + b, total_length),
        make_segment_record("<cut>", 1, a)[:-10],
    ]
    (tmp_path / "first.warc.gz").write_bytes(gzip.compress(b"".join(first)))
    (tmp_path / "second.warc").write_bytes(b"".join(second))
    assert values(
        warc.read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        (None, None, f"file:{tmp_path}/second.warc: a record is cut off"),
        ("<chunks>", None, "a chunk does not have its stated size"),
        ("<clash>", None, "segments with the same number differ"),
        ("<endless>", None, "a segment is missing"),
        ("<gap>", None, "a segment is missing"),
        ("<short>", None, "the segments do not add up to the total length"),
        ("<sound>", b"Wikipedia\r\n in", None),
    ]


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        records.extract_http_payload(
            HTTP_HEADERS + records.encode_chunked(payload, chunk_size)
        )
        == payload
    )


def test_non_chunked_body_is_returned_unchanged():
    assert (
        records.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n5\r\nplain")
        == b"5\r\nplain"
    )


@pytest.mark.parametrize(
    "content",
    [
        b"junk",
        b"WARC/1.1\r\nA: b",
        b"WARC/1.1\r\n\r\n",
        gzip.compress(CHUNKED_RESPONSE)[:-12],
    ],
)
def test_malformed_archive_raises_framing_error(content):
    with pytest.raises(records.FramingError):
        list(records.parse_records(content))
