"""Read WARC archives, including records segmented across multiple files."""

import gzip
import io
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from buycast.functions.columns import to_aliased_columns
from buycast.llm import shard_files
from buycast.llm.frames import checkpoint_and_free_shuffles
from buycast.llm.tasks import (
    SLICE_BYTES,
    Columns,
    rows_to_columns,
    map_partitions,
    map_slices,
)
from buycast.llm.warc_format import (
    FramingError,
    base32_sha1,
    extract_http_payload,
    parse_int64,
    read_records,
)
from buycast.operators.skew import lookup_join

GZIP_MAGIC = b"\x1f\x8b"
ROW_BYTES = 512


class _WarcRow(NamedTuple):
    """A decoded record, or a single record segment with its raw block in ``payload``."""

    path: str
    record_id: str | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    refers_to_record: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    problem: str | None = None
    is_http: bool = False
    segment: int | None = None
    total_length: int | None = None


_ROW_SCHEMA = (
    "path string, record_id string, record_type string, page_id long, url string, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary, "
    "problem string, is_http boolean, segment long, total_length long"
)

_SEGMENT_ERROR_SQL = """CASE
    WHEN segments.segment != sequence(1L, size(segments))
        OR element_at(segments, -1).total_length IS NULL THEN 'segment missing'
    WHEN element_at(segments, -1).total_length != length THEN 'wrong total length'
END"""


def read_warc(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the gzipped or plain archives at the ``path`` URIs.

    Each file is streamed by one task, which also decodes its unsegmented records. Only segments
    are shuffled: they are grouped by origin record ID, sorted by segment number and validated
    against the total length before decoding, because an HTTP chunk may span two segments.

    Returns ``path``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``,
    ``payload_digest`` (base32 SHA-1), ``payload_bytes``, ``payload`` and ``problem``. Revisits have
    no payload; see ``resolve_revisits``. Corrupt input does not fail the job: a record that fails
    decoding or digest verification has a ``problem`` and no payload, and a truncated or corrupt
    file yields one such row for its unreadable remainder. Duplicate records are preserved.
    """
    scan = partial(_scan_archives, with_payloads=with_payloads)
    scanned = map_partitions(
        shard_files.repartition_by_file(files.select("path")), scan, _ROW_SCHEMA
    )
    # Checkpoint only narrow rows. With payloads, rereading the files is cheaper than a checkpoint.
    if not with_payloads:
        scanned = checkpoint_and_free_shuffles(scanned)
    reassembled = map_slices(
        _reassemble_segments(scanned.filter("segment IS NOT NULL")),
        partial(_decode_slice, with_payloads=with_payloads),
        _ROW_SCHEMA,
        sized_by="payload",
    )
    records = scanned.filter("segment IS NULL").union(reassembled)
    return records.drop("is_http", "segment", "total_length")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes`` and ``refers_to`` (page ID) from its response.

    Both remain null if the referenced response is not in ``records``. Scans the input three times.
    """
    referenced_ids = (
        records.filter("record_type = 'revisit'").select("refers_to_record").distinct()
    )
    responses = (
        records.filter("record_type = 'response'")
        .selectExpr("record_id AS refers_to_record", "page_id", "payload_bytes")
        .groupBy("refers_to_record")
        .agg(
            *to_aliased_columns(
                refers_to="min(page_id)", referred_bytes="max(payload_bytes)"
            )
        )
        .join(referenced_ids, "refers_to_record", "left_semi")
    )
    resolved = lookup_join(
        records, responses, ["refers_to_record"], spread_by="record_id"
    )
    resolved = resolved.withColumn(
        "payload_bytes", coalesce("payload_bytes", "referred_bytes")
    )
    return resolved.select(*records.columns, "refers_to")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segment blocks in order, keeping the first segment's metadata."""
    fields = ", ".join(name for name in _WarcRow._fields if name != "segment")
    deduplicated = segments.groupBy("record_id", "segment").agg(
        *to_aliased_columns(one=f"min(struct(segment, {fields}))", copies="count(*)")
    )
    records = deduplicated.groupBy("record_id").agg(
        *to_aliased_columns(
            segments="sort_array(collect_list(one))",
            length="sum(length(one.payload))",
            copies="min_by(copies, segment)",
        )
    )
    record_exprs = {name: f"segments[0].{name}" for name in _WarcRow._fields} | {
        "payload": "binary(concat_ws('', cast(segments.payload AS array<string>)))",
        "problem": _SEGMENT_ERROR_SQL,
    }
    with_duplicates = records.withColumn("copy", expr("explode(sequence(1L, copies))"))
    return with_duplicates.select(*to_aliased_columns(**record_exprs))


def _scan_archives(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[Columns]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        rows, buffered_bytes = [], 0
        for row in _read_file_rows(path):
            rows.append(_decode_row(row, with_payloads) if row.segment is None else row)
            buffered_bytes += ROW_BYTES + len(rows[-1].payload or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield rows_to_columns(rows)
                rows, buffered_bytes = [], 0
        yield rows_to_columns(rows)


def _read_file_rows(path: str) -> Iterator[_WarcRow]:
    with shard_files.open_file(path) as source:
        try:
            for headers, block in read_records(_open_decompressed(source)):
                if headers.get("warc-type") in ("response", "revisit", "continuation"):
                    yield _parse_record(path, headers, block)
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield _WarcRow(path, problem=f"archive breaks off: {error}")


def _open_decompressed(source: pa.NativeFile) -> BinaryIO:
    stream = io.BufferedReader(source, 1 << 20)
    if stream.peek().startswith(GZIP_MAGIC):
        return io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 16)
    return stream


def _parse_record(path: str, headers: dict[str, str], block: bytes) -> _WarcRow:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    is_base32_sha1 = algorithm.lower() == "sha1" and len(digest) == 32
    return _WarcRow(
        path,
        record_id=headers.get("warc-segment-origin-id")
        or headers.get("warc-record-id"),
        record_type=headers["warc-type"],
        page_id=parse_int64(headers.get("page-id")),
        url=headers.get("warc-target-uri"),
        refers_to_record=headers.get("warc-refers-to"),
        payload_digest=digest.upper() if is_base32_sha1 else None,
        payload=block,
        is_http=headers.get("content-type", "").startswith("application/http"),
        segment=parse_int64(headers.get("warc-segment-number")),
        total_length=parse_int64(headers.get("warc-segment-total-length")),
    )


def _decode_slice(rows: pa.RecordBatch, with_payloads: bool) -> Columns:
    return rows_to_columns(
        _decode_row(_WarcRow(**row), with_payloads) for row in rows.to_pylist()
    )


def _decode_row(row: _WarcRow, with_payloads: bool) -> _WarcRow:
    if row.problem or row.record_type != "response":
        return row._replace(payload=None)
    try:
        payload = extract_http_payload(row.payload) if row.is_http else row.payload
    except FramingError as error:
        return row._replace(payload=None, problem=str(error))
    digest = base32_sha1(payload)
    if row.payload_digest not in (None, digest):
        return row._replace(payload=None, problem="wrong payload digest")
    output_payload = payload if with_payloads else None
    return row._replace(
        payload=output_payload, payload_bytes=len(payload), payload_digest=digest
    )
