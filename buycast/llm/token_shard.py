"""Token shard file format: blocks of fixed-width bit-packed ids, with an index for random access.

All numbers are little-endian. A file contains, in order:

- blocks of ``block_ids`` ids (the last may have fewer) at ``bits`` bits each, LSB first;
- the byte offset of each block, followed by the end offset of the last, as int64;
- the document ids in ascending order, as int64;
- the token offset of each document, followed by the total token count, as int64;
- a footer: ``bits``, ``block_ids``, the block count and document count as int64, and ``MAGIC``.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"TOKPACK1"
TOKENS_PER_BLOCK = 4096

# 64 ids of any width fill a whole number of 64-bit words.
_LANES = 64
_FOOTER = struct.Struct("<4q8s")


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids at ``bits`` bits each, zero-padded to a multiple of 64 ids."""
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of ``pack``, including its zero padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    lanes = np.empty((_LANES, words.shape[1]), "<u4")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


class ShardWriter:
    """Streams documents to a shard file, buffering only the index and one partial block."""

    def __init__(self, sink: pa.NativeFile, bits: int) -> None:
        self._sink, self._bits = sink, bits
        self._waiting = np.empty(0, np.uint32)
        self._doc_ids = [np.empty(0, np.int64)]
        self._bounds = [np.zeros(1, np.int64)]
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and each document's end offset."""
        self._doc_ids.append(doc_ids.copy())
        self._bounds.append(end_offsets + self.n_tokens)
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        n_to_flush = len(token_ids) - len(token_ids) % TOKENS_PER_BLOCK
        self._sink.write(pack(token_ids[:n_to_flush], self._bits))
        self._waiting = token_ids[n_to_flush:]

    def finish(self) -> None:
        self._sink.write(pack(self._waiting, self._bits))
        data_end = self._sink.tell()
        offsets = np.append(
            np.arange(0, data_end, TOKENS_PER_BLOCK * self._bits // 8), data_end
        )
        index = np.concatenate([offsets, *self._doc_ids, *self._bounds]).astype("<i8")
        self._sink.write(index.tobytes())
        self._sink.write(
            _FOOTER.pack(
                self._bits, TOKENS_PER_BLOCK, len(offsets) - 1, self.n_docs, MAGIC
            )
        )


class ShardReader:
    """Random-access shard reader. Each read fetches and unpacks only the blocks it needs.

    Attributes:
        bits: Bit width of a token id.
        doc_ids: Document ids in ascending order.
        bounds: Token offsets. Document ``n`` spans ``bounds[n]`` to ``bounds[n + 1]`` (exclusive).
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        index_end = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, index_end) if index_end > 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete file of token ids")
        self.bits, self._block_ids, n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            source.read_at(index_bytes, index_end - index_bytes), "<i8"
        )
        self._offsets, doc_entries = np.split(index, [n_blocks + 1])
        self.doc_ids, self.bounds = np.split(doc_entries, [n_docs])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets [start, stop) as unsigned 32-bit integers."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, offset_in_block = divmod(start, self._block_ids)
        byte_start = self._offsets[first_block]
        byte_end = self._offsets[-(-stop // self._block_ids)]
        token_ids = unpack(
            self._source.read_at(byte_end - byte_start, byte_start), self.bits
        )
        return token_ids[offset_in_block : offset_in_block + stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Read a document's token ids, using the first occurrence if ``doc_id`` is duplicated."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.bounds[position], self.bounds[position + 1])

    def runs(
        self, batch_tokens: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document ids, bounds, token ids) in batches of about ``batch_tokens`` tokens."""
        start = 0
        while start < len(self.doc_ids):
            stop = np.searchsorted(self.bounds[:-1], self.bounds[start] + batch_tokens)
            bounds = self.bounds[start : stop + 1]
            yield self.doc_ids[start:stop], bounds, self.ids(bounds[0], bounds[-1])
            start = stop
