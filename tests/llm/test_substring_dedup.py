import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buycast.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from buycast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted,
    normalize_docs,
)

sequences = st.lists(st.integers(1, 3), max_size=12)


def reference_substring_dedup(docs, min_words):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0d]+", text))
        for doc_id, text in sorted(docs)
    ]
    first_doc_by_ngram = {}
    for doc_id, words in tokenized_docs:
        duplicate_positions = set()
        for i in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + min_words]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(range(i, i + min_words))
        retained_words = (
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        yield doc_id, len(words), len(duplicate_positions), " ".join(retained_words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), sequences), min_size=1),
    sequences,
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(sources, words, doc_id):
    automaton = SuffixAutomaton.build(
        np.array([source_id for source_id, _ in sources]),
        [np.array(p, np.int64) for _, p in sources],
    )
    earlier_passages = [
        b"",
        *(bytes(passage) for source_id, passage in sources if source_id < doc_id),
    ]
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(bytes(words[end - n : end]) in p for p in earlier_passages)
        )
        for end in range(1, len(words) + 1)
    ]
    actual = automaton.matching_statistics(
        np.array([doc_id]), np.array([words], np.int64)
    )
    assert actual.tolist() == [expected]


@pytest.mark.parametrize(
    ("min_words", "sharding"),
    [
        (13, ShardingConfig()),
        (
            13,
            ShardingConfig(
                shard_passages=8,
                broadcast_passages=20,
                bucket_bytes=2000,
                fan_out_bits=3,
            ),
        ),
        (4, ShardingConfig(shard_passages=4, broadcast_passages=0)),
    ],
)
def test_substring_dedup_matches_brute_force_ngram_search(spark, min_words, sharding):
    rng = random.Random(4)
    shared = generate_text(rng, 60)
    long_text = generate_text(rng, 12_000)
    texts = [long_text, long_text[20_000:], "loop " * 300, "loop " * 13, "loop " * 12]
    texts += [
        f"{generate_text(rng, rng.randrange(90))} {shared}\n{generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [generate_text(rng, 150, vocabulary=2) for _ in range(15)]
    for text in texts[5:20]:
        texts.append(
            " ".join("edit" if rng.random() < 0.06 else word for word in text.split())
        )
    docs = list(zip(rng.sample(range(500), len(texts)), texts, strict=True))
    docs += [
        *EDGE_CASE_DOCS,
        *docs[5:9],
        (9009, f"{shared} and more"),
        (700, f"{generate_text(rng, 20)} " * 3),
    ]

    result_df = remove_repeated_spans(documents(spark, docs), min_words, sharding)
    expected = reference_substring_dedup(normalize_docs(docs), min_words)
    assert collect_sorted(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(expected)


def test_spans_are_maximal_and_matched_against_original_text(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, "a b c d e"), (3, "x a b c d y c d e")]
    )
    assert collect_sorted(
        remove_repeated_spans(docs_df, min_words=3), "doc_id", "spans", "text"
    ) == [
        (1, [], "a b c"),
        (2, [(0, 3)], "d e"),
        (3, [(1, 5), (6, 9)], "x y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
