"""Tests for WARC round trips and handcrafted archives. The corrupt records are synthetic."""

import base64
import gzip
import hashlib

import pytest

from funnelworks.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from funnelworks.llm.warc_format import FormatError, extract_http_payload
from tests.llm.samples import (
    PAGE_SCHEMA,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal, collect_by_key

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nhello\r\nB\r\n\r\n0\r\n world\r\n0\r\nTrailer: 1\r\n\r\n"
)
DECODED_BODY = b"hello\r\n0\r\n world"


def make_warc_record(block: bytes, *headers: str) -> bytes:
    header_text = "\r\n".join(["WARC/1.0", *headers, f"content-length: {len(block)}"])
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(
    record_id: str,
    total_length: int = len(CHUNKED_RESPONSE),
    message: bytes = CHUNKED_RESPONSE,
) -> list[bytes]:
    response_headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type:\r\n application/http",
    )
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {record_id}",
    )
    final_headers = (
        "WARC-Segment-Number: 3",
        f"WARC-Segment-Total-Length: {total_length}",
    )
    return [
        make_warc_record(message[:20], *response_headers, "WARC-Segment-Number: 1"),
        make_warc_record(
            message[20:50], *continuation_headers, "WARC-Segment-Number: 2"
        ),
        make_warc_record(message[50:], *continuation_headers, *final_headers),
    ]


def read_pages(spark, archive_dir):
    return resolve_revisits(
        read_warc(spark, str(archive_dir)).where("record_type <> 'warcinfo'")
    )


def test_pages_round_trip_with_duplicates_as_revisits_of_last_copy(session, tmp_path):
    embedded_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 9
    rows = [
        (page_id, f"http://a.example/{page_id}", embedded_warc, 39)
        for page_id in range(39)
    ] + [
        (39, "http://a.example/é x\r\nPage-ID: 7", embedded_warc, None),
        (None, "", embedded_warc, 39),
        (50, None, None, 51),
        (51, " ", "", None),
        (-(2**63), "http://b.example", generate_text(1, 4000), None),
        *[(60, "http://c.example", generate_text(2), None)] * 2,
    ]
    archive_dir = tmp_path / "web archive"
    layout = ArchiveLayout(segment_bytes=150, chunk_bytes=7, file_bytes=9000)
    num_files = write_warc(
        with_conflicting_columns(make_df(session, PAGE_SCHEMA, rows)),
        str(archive_dir),
        layout,
    )

    expected = []
    for page_id, url, html, refers_to in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (page_id, url, payload, len(payload), digest, record_type, refers_to, None)
        )
    columns = (
        "page_id url payload payload_bytes payload_digest record_type refers_to problem"
    )
    assert_rows_equal(
        read_pages(session, archive_dir).select(*columns.split()), expected
    )
    contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert (
        len(contents) == num_files
        and sum(b"continuation" in content for content in contents) > 3
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_warc(pages_df, str(tmp_path), ArchiveLayout(min_revisit_bytes=3))
    actual = collect_by_key(read_pages(spark, tmp_path), "page_id", "refers_to")
    assert actual == {1: None, 2: None, 3: 4, 4: None}
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path)) == 0
    assert read_pages(spark, tmp_path).collect() == []


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid_segments = segments("whole")
    conflicting_segments = segments("twice", message=CHUNKED_RESPONSE.upper())
    records_a = [
        valid_segments[2],
        valid_segments[1],
        *segments("gap")[::2],
        *segments("open")[:2],
    ]
    records_a += segments("tail")[1:]
    records_b = [
        valid_segments[1],
        valid_segments[0],
        *segments("long", 999),
        *segments("twice"),
        conflicting_segments[1],
    ]
    records_b += [
        make_warc_record(
            b"x", "WARC-Record-ID: digest", f"WARC-Payload-Digest: sha1:{'A' * 32}"
        ),
        make_warc_record(
            CHUNKED_RESPONSE[:60],
            "WARC-Record-ID: framing",
            "Content-Type: application/http",
        ),
        make_warc_record(
            b"", "WARC-Record-ID: orphan", "WARC-Type: revisit", "WARC-Refers-To: lost"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records_a) + make_warc_record(b"0123456789")[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    (tmp_path / "_draft-of-a-lost-task.warc").write_bytes(make_warc_record(b"x"))

    actual_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    problems = {
        **dict.fromkeys(["gap", "open", "tail"], "missing segments"),
        "twice": "conflicting segments",
        "long": "wrong total length",
        "digest": "wrong payload digest",
        "framing": "broken chunked framing",
        "orphan": "missing response",
        None: "damaged file: record cut short",
    }
    expected = [
        ("whole", DECODED_BODY, None),
        *((record_id, None, problem) for record_id, problem in problems.items()),
    ]
    assert_rows_equal(actual_df.select("record_id", "payload", "problem"), expected)


def test_extracts_chunked_and_plain_http_payloads():
    assert extract_http_payload(CHUNKED_RESPONSE) == DECODED_BODY
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n5\r\nplain") == b"5\r\nplain"
    for malformed in (
        b"no head",
        CHUNKED_HEADERS,
        CHUNKED_HEADERS + b"3\r\nabcd\r\n0\r\n\r\n",
        CHUNKED_HEADERS + b"-1\r\n",
    ):
        with pytest.raises(FormatError):
            extract_http_payload(malformed)
