"""Link each passage that duplicates earlier text to a few earlier passages containing that text.

Every sliding window of every document is hashed. For each hash, windows from the first document are
kept as *entries* (hash, document, passage), and each later window becomes a *link* from its passage
to the first document's. Each task deduplicates locally, then partitions the remaining entries by
hash prefix into buckets, where they are deduplicated again. With this map-side combine, even a
window shared by a third of all documents is emitted only once per task.

Entries are shuffled as compressed blocks rather than rows, at about nine bytes per entry. To keep
blocks large regardless of the bucket count, each shuffle splits a bucket into at most
``2 ** fan_out_bits`` buckets, and shuffles repeat until the buckets are small enough.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from buycast.llm.frames import TEXT_KEY
from buycast.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
    to_utf8_bytes,
)
from buycast.llm.words import Words, hash_ngrams

WINDOWS_PER_PASSAGE = 64
BUCKET_BYTES = 4 * 1024 * 1024
FAN_OUT_BITS = 13

_BLOCK_SCHEMA = "bucket int, part long, entries binary, links binary"
_LINK_SCHEMA = "doc_id long, passage long, source_id long, source_passage long"
_ENTRY_FIELDS, _LINK_FIELDS = 3, 4


def find_passage_links(
    texts: DataFrame,
    window_words: int,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Return distinct (``doc_id``, ``passage``, ``source_id``, ``source_passage``) links.

    Passage ``n`` of a document starts at window ``n * WINDOWS_PER_PASSAGE``. If a window's hash
    also occurs in a document with a smaller id, its passage is linked to one such occurrence.
    Each final bucket holds the windows for about ``bucket_bytes`` of text.
    """
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    final_bits = math.ceil(math.log2(max(text_bytes / bucket_bytes, 4 * n_partitions)))
    n_shuffles = math.ceil(final_bits / fan_out_bits)
    first_stage_bits, *later_stage_bits = (
        final_bits * stage // n_shuffles for stage in range(1, n_shuffles + 1)
    )

    # Sort so that a retried task produces identical blocks.
    sorted_texts = texts.sortWithinPartitions(*TEXT_KEY).select("doc_id", "text")
    hash_and_bucket = partial(
        _bucket_window_hashes,
        window=window_words,
        bits=first_stage_bits,
        final_bits=final_bits,
    )
    blocks = map_partitions(sorted_texts, hash_and_bucket, _BLOCK_SCHEMA)
    for bits in later_stage_bits:
        split_bucket = partial(_split_bucket, bits=bits, final_bits=final_bits)
        blocks = map_groups(blocks, ["bucket", "part"], split_bucket, _BLOCK_SCHEMA)
    # Assign buckets round-robin; hash partitioning so few large buckets would cause skew.
    blocks = blocks.repartitionById(min(1 << final_bits, 8 * n_partitions), "bucket")
    return map_groups(
        blocks, ["bucket"], _extract_bucket_links, _LINK_SCHEMA
    ).distinct()


def _bucket_window_hashes(
    batches: Iterator[pa.RecordBatch], window: int, bits: int, final_bits: int
) -> Iterator[Columns]:
    for rows in slice_batches(batches, "text"):
        words = Words(to_utf8_bytes(rows["text"]))
        doc_lengths = np.diff(words.bounds)
        hashes = hash_ngrams(words.hashes(), window)
        positions = np.arange(len(words)) - np.repeat(words.bounds[:-1], doc_lengths)
        valid_starts = np.flatnonzero(
            positions + window <= np.repeat(doc_lengths, doc_lengths)
        )
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), doc_lengths)
        entries = np.stack(
            [
                hashes[valid_starts],
                doc_ids[valid_starts],
                positions[valid_starts] // WINDOWS_PER_PASSAGE,
            ]
        )
        yield _partition_into_buckets(*_link_duplicates(entries), bits, final_bits)


def _split_bucket(blocks: pa.Table, bits: int, final_bits: int) -> Columns:
    return _partition_into_buckets(*_merge_blocks(blocks), bits, final_bits)


def _extract_bucket_links(blocks: pa.Table) -> Columns:
    return list(_merge_blocks(blocks)[1])


def _merge_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    entries, links = _link_duplicates(
        _decompress_fields(blocks["entries"], _ENTRY_FIELDS)
    )
    return entries, _deduplicate_links(
        np.hstack([links, _decompress_fields(blocks["links"], _LINK_FIELDS)])
    )


def _link_duplicates(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted entries from each hash's first document and sorted links from later ones."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    same_hash = entries[0, 1:] == entries[0, :-1]
    duplicate_indices = np.flatnonzero(
        np.append(same_hash, False) | np.append(False, same_hash)
    )
    duplicates = entries[:, duplicate_indices]
    entries[:, duplicate_indices] = duplicates = duplicates[
        :, np.lexsort(duplicates[::-1])
    ]
    first_occurrences = duplicates[:, np.searchsorted(duplicates[0], duplicates[0])]
    is_later_doc = duplicates[1] > first_occurrences[1]
    links = np.vstack(
        [duplicates[1:, is_later_doc], first_occurrences[1:, is_later_doc]]
    )
    return np.delete(
        entries, duplicate_indices[is_later_doc], axis=1
    ), _deduplicate_links(links)


def _deduplicate_links(links: np.ndarray) -> np.ndarray:
    links = links[:, np.lexsort(links[::-1])]
    duplicate_indices = np.flatnonzero((links[:, 1:] == links[:, :-1]).all(axis=0))
    return np.delete(links, duplicate_indices, axis=1)


def _partition_into_buckets(
    entries: np.ndarray, links: np.ndarray, bits: int, final_bits: int
) -> Columns:
    """Partition sorted entries into one row per bucket, distributing links evenly across the rows.

    A bucket that needs further splitting is salted into as many parts as it has final buckets.
    """
    if not entries.size:
        return []
    buckets, starts = np.unique(entries[0] >> (64 - bits), return_index=True)
    compressor = zstandard.ZstdCompressor(level=1)
    entry_blocks = [
        _compress_fields(block, compressor)
        for block in np.split(entries, starts[1:], axis=1)
    ]
    link_blocks = [
        _compress_fields(block, compressor)
        for block in np.array_split(links, len(buckets), axis=1)
    ]
    parts = [
        xxh3_64_intdigest(block) % (1 << (final_bits - bits)) for block in entry_blocks
    ]
    return buckets, parts, entry_blocks, link_blocks


def _compress_fields(fields: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress fields as byte planes; grouping bytes by significance improves compression."""
    if not fields.size:
        return b""
    planes = np.ascontiguousarray(fields).view(np.uint8).reshape(len(fields), -1, 8)
    return compressor.compress(np.ascontiguousarray(planes.transpose(0, 2, 1)))


def _decompress_fields(blocks: pa.ChunkedArray, n_fields: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(block), np.uint8).reshape(n_fields, 8, -1)
        for block in blocks.to_pylist()
        if block
    ]
    if not planes:
        return np.empty((n_fields, 0), np.int64)
    values = np.ascontiguousarray(np.concatenate(planes, axis=2).transpose(0, 2, 1))
    return values.view(np.int64).reshape(n_fields, -1)
