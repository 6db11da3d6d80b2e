import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buycast.llm.alignment import align
from buycast.llm.decontamination import (
    drop_contaminated_docs,
    find_contamination,
    build_contamination_report,
)
from buycast.operators import skew
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
    normalize_docs,
)

sequences = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[i] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def reference_contamination(docs, items):
    """Find contamination by aligning every document with every benchmark item."""
    matches = []
    for doc_id, text in docs:
        for item_id, item in items:
            raw_score = reference_alignment_score(item.split(), text.split())
            if raw_score >= min(len(item.split()), 26):
                matches.append((doc_id, item_id, raw_score / 2 / len(item.split())))
    return sort_rows(matches)


def edited(rng, text, edit_rate):
    """Simulate a paraphrase by substituting, deleting or inserting words at about ``edit_rate``."""
    edits = ("changed", "", "{} added")
    words = (
        rng.choice(edits).format(w) if rng.random() < edit_rate else w
        for w in text.split()
    )
    return " ".join(words)


@settings(deadline=None, database=None, max_examples=300)
@given(sequences, sequences)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(8)
    items = [
        (n, f"which of these is {generate_text(rng, rng.randrange(12, 45))}")
        for n in range(12)
    ]
    docs = [
        (n, f"{generate_text(rng, 30)} which of these is {generate_text(rng, 30)}")
        for n in range(20)
    ]
    docs += [(n, f"{generate_text(rng, 20)} {items[0][1]}") for n in range(20, 50)]
    for n in range(50, 90):
        paraphrase = edited(
            rng, rng.choice(items)[1], rng.choice([0.05, 0.15, 0.3, 0.9])
        )
        docs.append(
            (
                n,
                f"{generate_text(rng, rng.randrange(150))} {paraphrase} {generate_text(rng, rng.randrange(20))}",
            )
        )

    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            raw_score = reference_alignment_score(item.split(), text.split())
            if raw_score >= min(len(item.split()), 26):
                expected.append((doc_id, item_id, raw_score / 2 / len(item.split())))

    result_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert sum(score < 0.9 for _, _, score in expected) > 10
    assert collect_sorted(result_df, "doc_id", "item_id", "score") == sort_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_shared_passage_matches_every_item_containing_it(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(10)
    passage = generate_text(rng, 59)
    questions = [generate_text(rng, 8) for _ in range(20)]
    items = [(n, f"{passage} {question}") for n, question in enumerate(questions)]
    copies = [
        passage,
        edited(rng, passage, 0.2),
        " ".join(passage.split()[30:45]),
        items[3][1],
    ]
    docs = [
        (n, f"{generate_text(rng, 40)} {text}")
        for n, text in enumerate([*copies, *questions])
    ]

    expected = reference_contamination(docs, items)
    result_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert len(expected) == len(copies) * len(items)
    assert collect_sorted(result_df, "doc_id", "item_id", "score") == expected


def test_detects_frequent_word_overlap_regardless_of_benchmark_size(spark):
    rng = random.Random(11)
    frequent = generate_text(rng, 20).split()
    mid_frequency = generate_text(rng, 24).split()
    rare = generate_text(rng, 10).split()
    item = (0, " ".join([*frequent, *mid_frequency, *rare]))
    ngrams = [" ".join(frequent[i : i + 13]) for i in range(8)]
    paraphrase = " ".join(
        "changed" if i % 5 == 4 else word for i, word in enumerate(mid_frequency)
    )
    clean_texts = [
        " ".join(reversed([*frequent * 3, *mid_frequency, *rare])),
        generate_text(rng, 100),
    ]
    docs = list(enumerate([*ngrams, paraphrase, *clean_texts]))

    expected = reference_contamination(docs, [item])
    assert len(expected) == len(ngrams) + 1
    for extra_items in ([], [(n, generate_text(rng, 50)) for n in range(1, 500)]):
        result_df = find_contamination(
            documents(spark, docs), benchmark(spark, [item, *extra_items])
        )
        assert collect_sorted(result_df, "doc_id", "item_id", "score") == expected


def test_detects_contamination_regardless_of_case_punctuation_and_length(spark):
    rng = random.Random(9)
    item = "Where is the café of the first town, and who's there?"
    items = [
        (5, item),
        (4, item.upper()),
        (6, None),
        (None, item),
        (7, "a repeated row"),
        (8, ""),
    ]
    variant = "WHERE IS THE CAFÉ — of the ﬁrst\ntown and who’s there"
    contaminated_docs = [
        (1, f"{generate_text(rng, 50_000)} {variant} {generate_text(rng, 5)}"),
        (2, item),
        (2, item),
    ]
    docs_df = documents(spark, [*EDGE_CASE_DOCS, *contaminated_docs])

    clean_ids = [
        doc_id
        for doc_id, text in normalize_docs(EDGE_CASE_DOCS)
        if text != "a repeated row"
    ]
    expected = [(doc_id, False, 0, None, None, None, None) for doc_id in clean_ids]
    expected += [(9008, True, 1, 7, 1.0, 0, 3)] * 2
    expected += [
        (1, True, 1, 4, 1.0, 50_000, 50_012),
        *[(2, True, 1, 4, 1.0, 0, 12)] * 2,
    ]
    assert collect_sorted(
        build_contamination_report(docs_df, benchmark(spark, items))
    ) == sort_rows(expected)

    clean_df = drop_contaminated_docs(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in clean_ids
    )


def test_short_items_match_verbatim_when_rare_or_entire_document(spark):
    items = list(
        enumerate(["Who painted the blue heron?", "quartz zebra", "of it", "It", "?!"])
    )
    texts = [
        "who painted the blue heron",
        f"{generate_text(random.Random(12), 5000)} Quartz, zebra! Who painted the blue heron? Quartz zebra",
        "Of it.",
        "it",
        "who painted the grey heron",
        "of it " * 50,
        "ends with quartz",
        "zebra comes first",
    ]
    docs_df = documents(
        spark, list(enumerate(texts)), partitions=1
    ).sortWithinPartitions("doc_id")
    result_df = find_contamination(docs_df, benchmark(spark, items))
    assert collect_sorted(result_df, "doc_id", "item_id", "score", "start", "stop") == [
        (0, 0, 1.0, 0, 5),
        (1, 0, 1.0, 5002, 5007),
        (1, 1, 1.0, 5000, 5002),
        (2, 2, 1.0, 0, 2),
        (3, 3, 1.0, 0, 1),
    ]


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_corpus_or_benchmark_reports_no_contamination(spark, n_docs, n_items):
    row = (1, "one two three four five six seven")
    report_df = build_contamination_report(
        documents(spark, [row] * n_docs), benchmark(spark, [row] * n_items)
    )
    assert collect_sorted(report_df, "contaminated") == [(False,)] * n_docs
