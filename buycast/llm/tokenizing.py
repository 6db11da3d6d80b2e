"""Text encoding with ``tokenizers``, using a cache to avoid re-tokenizing frequent words."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Caching encoder whose output is identical to tokenizing whole texts without special tokens.

    A byte-level tokenizer never merges a visible character with the whitespace after it, so texts
    are split at those boundaries and only uncached words are tokenized. The cache holds token ids
    for the ``remembered_words`` most frequent words. Other tokenizers bypass the cache and encode
    whole texts.
    """

    def __init__(
        self, definition: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._token_bytes = _token_bytes(json.loads(definition), self.largest_id)
        self._capacity = remembered_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        texts = _sanitize_utf8(texts.cast(pa.large_binary()))
        if self._token_bytes is None:
            token_ids = self._tokenize(texts)
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:]
        content, bounds = _content(texts)
        is_split_point = _find_safe_split_points(content)
        is_split_point[bounds] = True
        word_offsets = np.flatnonzero(is_split_point)
        token_ids = self._look_up(_split_at_offsets(content, word_offsets))
        pa.default_memory_pool().release_unused()
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, bounds[1:])],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        token_ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(dict_encoded.dictionary[n_cached:])]
        )
        word_indices = dict_encoded.indices[n_cached:]

        counts = np.bincount(word_indices.to_numpy(), minlength=len(token_ids))
        counts[:n_cached] += self._uses
        most_frequent = np.sort(np.argsort(-counts, kind="stable")[: self._capacity])
        self._words, self._ids = dict_encoded.dictionary.take(
            most_frequent
        ), token_ids.take(most_frequent)
        self._uses = counts[most_frequent]
        return token_ids.take(word_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize words in concatenated chunks, then recover word boundaries from token lengths."""
        content, bounds = _content(words)
        is_chunk_boundary = ~_find_safe_split_points(content)[bounds]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        token_ids = self._tokenize(
            _split_at_offsets(content, bounds[is_chunk_boundary])
        ).values
        token_ends = np.cumsum(self._token_bytes[token_ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, bounds, "right"), token_ids
        )

    def _tokenize(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode_batch_fast
        strings = (text.as_py().decode() for text in texts)
        return pa.array(
            (encode([s], add_special_tokens=False)[0].ids for s in strings),
            _TOKEN_IDS_TYPE,
        )


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    # Each task is allocated one core, so the tokenizer must not start a thread per machine core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _token_bytes(definition: dict, max_token_id: int) -> np.ndarray | None:
    """Return each token's byte length, or None if texts cannot safely be encoded word by word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    ):
        return None
    lengths = np.zeros(max_token_id + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    for token in added_tokens:
        lengths[token["id"]] = len(token["content"].encode())
    return lengths


def _sanitize_utf8(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Replace invalid UTF-8 sequences with the Unicode replacement character."""
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], texts.type
        )
    return texts


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or newline definitely follows a visible character.

    The mask includes an entry for the end offset.
    """
    whitespace_offsets = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    prev1, prev2, prev3 = (
        content.take(whitespace_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_safe = np.zeros(len(content) + 1, bool)
    is_safe[whitespace_offsets[follows_visible]] = True
    return is_safe


def _content(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _split_at_offsets(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
