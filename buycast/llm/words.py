"""Case folding in SQL, and the words of many texts at once, with their hashes, in numpy."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, octet_length, translate, when
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# The shifts and multipliers of the SplitMix64 finaliser.
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. For pure ASCII the much quicker ``lower`` does that."""
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class Words:
    """The runs of bytes between ASCII white space in some texts, numbered through all of them.

    Attributes:
        bounds: Text ``n`` holds the words from ``bounds[n]`` up to ``bounds[n + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        # The blanks at the end let eight bytes be read from any place in a word.
        self._content = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self._content, np.uint8)
        blank = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        self._edges = np.flatnonzero(np.diff(blank, prepend=True))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._edges, text_starts, side="right") // 2

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Each text's part of an array with one value per word, as views."""
        return np.split(values, self.bounds[1:])[:-1]

    def hashes(self) -> np.ndarray:
        """One signed 64-bit hash per word. Only words of over 16 bytes are hashed one by one."""
        starts = self._edges[::2]
        stops = self._edges[1::2]
        lengths = stops - starts
        hashes = _mix64(
            self._eight_bytes(starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        longer = np.flatnonzero(lengths > 8)
        rest = self._eight_bytes(starts[longer] + 8, lengths[longer] - 8)
        hashes[longer] = _mix64(hashes[longer] + rest)
        longest = longer[lengths[longer] > 16]
        ranges = zip(starts[longest].tolist(), stops[longest].tolist(), strict=True)
        digests = (
            xxh3_64_intdigest(self._content[start:stop]) for start, stop in ranges
        )
        hashes[longest] = np.fromiter(digests, np.uint64)
        return hashes.view(np.int64)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """For each text, the words that ``keep`` marks, joined by single spaces."""
        offsets = np.append(self._edges, len(self._content))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._content)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        kept = np.flatnonzero(keep)
        texts = pa.LargeListArray.from_arrays(
            np.searchsorted(kept, self.bounds), words_and_gaps.take(2 * kept)
        )
        return pc.binary_join(texts, pa.scalar(" ", pa.large_string()))

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The first eight bytes at each start as a number, without those beyond the length."""
        at_each_byte = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=1
        )
        return at_each_byte[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """One signed hash for each run of ``length`` consecutive word hashes."""
    count = max(len(words) - length + 1, 0)
    grams = np.zeros(count, np.uint64)
    for offset in range(length):
        grams += words[offset : offset + count].view(np.uint64)
        grams *= GOLDEN_RATIO_64
    return (grams ^ (grams >> 32)).view(np.int64)


def _mix64(numbers: np.ndarray) -> np.ndarray:
    for shift, multiplier in _SPLITMIX64_STEPS:
        numbers ^= numbers >> shift
        numbers *= multiplier
    return numbers
