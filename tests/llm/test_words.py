from itertools import compress, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from buycast.llm.words import Words

texts = st.lists(
    st.text("ab\x00é \t\n\x0b\x0c\r\x1c\xa0", max_size=60).map(str.encode), max_size=5
)


@settings(deadline=None, database=None, max_examples=300)
@given(texts, st.randoms(use_true_random=False))
def test_words_match_bytes_split(texts, rng):
    words = Words(texts)
    split_texts = [text.split() for text in texts]
    mask = np.array([rng.random() < 0.7 for _ in range(len(words))], bool)

    assert np.diff(words.bounds).tolist() == list(map(len, split_texts))
    filtered = map(compress, split_texts, words.by_text(mask))
    assert words.joined(mask).to_pylist() == [
        b" ".join(text_words).decode() for text_words in filtered
    ]
    expected_hashes = [
        Words([word]).hashes()[0] for text_words in split_texts for word in text_words
    ]
    assert words.hashes().tolist() == expected_hashes


def test_words_differing_by_one_byte_or_length_have_distinct_hashes():
    variants = {
        (padding * prefix_len + byte + padding * suffix_len)
        for padding, byte in product([b"\x00", b"a", b"\xff"], repeat=2)
        for prefix_len, suffix_len in product(range(20), repeat=2)
    }
    assert len(set(Words(list(variants)).hashes())) == len(variants)
