import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from buycast.llm.warc_format import FramingError, extract_http_payload
from buycast.llm.warc_reader import read_warc, resolve_revisits
from buycast.llm.warc_writer import WarcLayout, write_warc
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"

# Synthetic pages, including a body that mimics WARC framing and a URL that attempts header injection.
PAGES = [
    (7, "http://a.example/7", "<p>copy</p>"),
    (3, "http://a.example/3", "<p>copy</p>"),
    (9, None, "<p>copy</p>"),
    (10, "http://a.example/null", None),
    (11, "http://a.example/empty", ""),
    (12, "http://a.example/é \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"),
    (13, "http://a.example/long", "é東😀 " + generate_text(random.Random(6), 9000)),
    (14, "http://a.example/twice", "東" * 400),
    (14, "http://a.example/twice", "東" * 400),
    (None, "http://a.example/no-id", "<p>no id</p>"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def write_archives(spark, folder: Path, *contents: bytes):
    paths = [folder / f"{index}.warc" for index in range(len(contents))]
    for path, content in zip(paths, contents, strict=True):
        path.write_bytes(content)
    return create_small_dataframe(
        spark, [(path.as_uri(),) for path in paths], "path string"
    )


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def response(record_id: str, block: bytes, *fields: str) -> bytes:
    type_fields = ("WARC-Type: response", "Content-Type: application/http")
    return record(block, *type_fields, f"WARC-Record-ID: {record_id}", *fields)


def continuation(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    segment_fields = (
        f"WARC-Segment-Origin-ID: {origin_id}",
        f"WARC-Segment-Number: {segment_number}",
    )
    length_fields = (
        [f"WARC-Segment-Total-Length: {total_length}"] if total_length else []
    )
    return record(block, "WARC-Type: continuation", *segment_fields, *length_fields)


@pytest.mark.parametrize(
    ("layout", "revisits"),
    [
        (WarcLayout(), {7: 3, 9: 3, 11: 10}),
        (
            WarcLayout(7, segment_bytes=500, file_bytes=9000, min_revisit_bytes=1),
            {7: 3, 9: 3},
        ),
    ],
)
def test_pages_round_trip_through_warc(spark, tmp_path, layout, revisits):
    files_df = write_warc(pages(spark, PAGES), str(tmp_path), layout)
    actual_df = resolve_revisits(read_warc(files_df))

    expected = []
    for page_id, _, html in PAGES[:-1]:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = (
            ("revisit", None) if page_id in revisits else ("response", payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *type_and_payload,
                revisits.get(page_id),
                None,
            )
        )
    columns = (
        "page_id payload_bytes payload_digest record_type payload refers_to problem"
    )
    assert collect_sorted(actual_df, *columns.split()) == sort_rows(expected)
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert b"WARC-Type: continuation\r\n" in warc_bytes


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupted.
    message = (
        CHUNKED_HEAD + b"5;x=y\r\nhello\r\nA\r\n, world!!!\r\n0\r\nTrailer: 1\r\n\r\n"
    )
    seg1 = message[:55]
    seg2 = message[55:66]
    seg3 = message[66:]
    size = len(message)
    seg1_field = "WARC-Segment-Number: 1"
    files_df = write_archives(
        spark,
        tmp_path,
        continuation("good", 3, seg3, size),
        continuation("gap", 3, seg3, size) + response("gap", seg1, seg1_field),
        gzip.compress(
            continuation("good", 2, seg2) * 2 + response("good", seg1, seg1_field)
        ),
        response("short", seg1, seg1_field)
        + continuation("short", 2, seg2 + seg3, size + 1),
        response("open", seg1, seg1_field) + continuation("orphan", 2, seg2, size),
        response("cut", seg1)
        + response("forged", message, f"WARC-Payload-Digest: sha1:{'A' * 32}"),
        record(b"", "WARC-Type: warcinfo")
        + response("whole", message)
        + response("x", seg1)[:-20],
        b"",
    )
    assert collect_sorted(
        read_warc(files_df), "record_id", "payload", "problem"
    ) == sort_rows(
        [
            ("good", b"hello, world!!!", None),
            ("whole", b"hello, world!!!", None),
            ("gap", None, "segment missing"),
            ("open", None, "segment missing"),
            ("orphan", None, "segment missing"),
            ("short", None, "wrong total length"),
            ("cut", None, "broken chunk framing"),
            ("forged", None, "wrong payload digest"),
            (None, None, "archive breaks off: record cut short"),
        ]
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhi\r\n0\r\n\r\n", b"-1\r\n\r\n", b"2\r\nhi\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FramingError):
        extract_http_payload(CHUNKED_HEAD + body)


def test_empty_input_produces_no_records(spark, tmp_path):
    files_df = write_warc(pages(spark, []), str(tmp_path))
    assert resolve_revisits(read_warc(files_df, with_payloads=False)).collect() == []
