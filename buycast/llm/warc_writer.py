"""Write web pages to WARC archives, storing duplicates as revisits and segmenting large pages."""

import base64
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, unhex

from buycast.llm import shard_files
from buycast.llm.tasks import Columns, map_partitions, slice_batches
from buycast.llm.warc_format import chunked, serialize_record
from buycast.operators.skew import lookup_join

UNKNOWN_URL = "about:blank"

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


@dataclass(frozen=True)
class WarcLayout:
    """Size thresholds for WARC output, in bytes.

    Attributes:
        chunk_bytes: HTTP chunk size.
        segment_bytes: Maximum record block size. Longer messages use continuation records.
        file_bytes: Compressed size at which the writer rolls over to a new file, even between
            segments of the same page.
        min_revisit_bytes: Minimum payload size for storing duplicates as revisit records.
    """

    chunk_bytes: int = 4 * 1024
    segment_bytes: int = 16 * 1024
    file_bytes: int = 1024**3
    min_revisit_bytes: int = 0


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the file manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads are
    deduplicated: the lowest ``page_id`` is stored as a response and the rest as revisits that
    reference it. Records include a ``Page-ID`` header.

    Missing URLs are written as ``UNKNOWN_URL``, and characters not allowed in headers are
    percent-encoded. Rows with a null ID are dropped, duplicate rows produce duplicate records,
    and extra columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    hashed_pages = (
        pages.filter("page_id IS NOT NULL")
        .selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "binary(coalesce(string(html), '')) AS payload",
        )
        .withColumn("sha1", unhex(F.sha1("payload")))
    )
    write_partition = partial(
        _write_archives,
        folder=shard_files.prepare_output_folder(spark, folder),
        layout=layout,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    originals = (
        hashed_pages.filter(length("payload") >= layout.min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .filter("last_id > original.page_id")
        .drop("last_id")
    )
    with_originals = lookup_join(hashed_pages, originals, ["sha1"], spread_by="page_id")
    shard_files.commit_shards(
        map_partitions(with_originals, write_partition, "name string, n_records long"),
        folder,
    )
    return shard_files.read_manifest(spark, folder)


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, layout: WarcLayout, date: str
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    records = chain.from_iterable(
        _serialize_page_records(page, layout, date) for page in pages
    )
    for first_record in records:
        name = shard_files.new_shard_name(".warc.gz")
        n_records = 0
        with shard_files.create(f"{folder}/{name}") as sink:
            for record in chain([first_record], records):
                sink.write(record)
                n_records += 1
                if sink.tell() >= layout.file_bytes:
                    break
        yield [name], [n_records]


def _serialize_page_records(
    page: dict, layout: WarcLayout, date: str
) -> Iterator[bytes]:
    sha1, original = page["sha1"], page["original"]
    record_id = _make_record_id(page["page_id"], sha1)
    capture_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **capture_headers,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original and original["page_id"] != page["page_id"]:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original["page_id"], sha1),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield serialize_record(headers | revisit_headers, _HTTP_RESPONSE_HEADER)
        return

    message = _HTTP_RESPONSE_HEADER + chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(message), layout.segment_bytes)
    first, *rest = (message[start : start + layout.segment_bytes] for start in offsets)
    yield serialize_record(
        headers | {"WARC-Segment-Number": 1} if rest else headers, first
    )
    for segment_number, block in enumerate(rest, start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(page["page_id"], sha1, segment_number),
            **capture_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
        }
        if segment_number == len(offsets):
            continuation_headers["WARC-Segment-Total-Length"] = len(message)
        yield serialize_record(continuation_headers, block)


def _make_record_id(page_id: int, sha1: bytes, segment: int = 1) -> str:
    """Build a deterministic ID so a revisit can reference a response written by another task."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1.hex()}/{segment}').urn}>"
    )


def _encode_target_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=string.punctuation)
