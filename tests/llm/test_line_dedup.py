import random
import re
from collections import defaultdict

import pytest

from buycast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    collect_sorted,
    normalize_docs,
)


def reference_line_dedup(docs, min_documents, min_length, keep_first):
    def normalize_line(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    occurrences_by_key = defaultdict(set)
    for doc_id, text in docs:
        for line_number, line in enumerate(text.split("\n")):
            occurrences_by_key[normalize_line(line)].add((doc_id, line_number))
    first_occurrence_by_frequent_key = {
        key: min(occurrences)
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= min_length
        and len({doc_id for doc_id, _ in occurrences}) >= min_documents
    }
    for doc_id, text in docs:
        lines = text.split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if normalize_line(line) not in first_occurrence_by_frequent_key
            or (
                keep_first
                and first_occurrence_by_frequent_key[normalize_line(line)]
                == (doc_id, line_number)
            )
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "min_length", "keep_first", "hot_lines"),
    [(10, 1, False, 2000), (10, 1, False, 12), (2, 2, True, 12), (2, 0, True, 2000)],
)
def test_line_dedup_matches_reference_implementation(
    spark, many_partitions, min_documents, min_length, keep_first, hot_lines
):
    rng = random.Random(3)
    lines = [
        "Menu",
        " menu\r",
        "\x0bMENU\t",
        " menu",
        "É",
        "é",
        "",
        "  ",
        "Café X",
        "café x",
    ]
    lines += [f"line {n}" for n in range(45)]
    docs = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(1, 20)))) for n in range(60)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        *docs[:3],
        (100, "only here\n" * 30),
        (101, "x\nMenu\n" * 20_000),
    ]

    docs_df = documents(spark, docs)
    bitmaps_df = build_keep_bitmaps(
        docs_df, min_documents, min_length, keep_first, hot_lines
    )
    expected = reference_line_dedup(
        normalize_docs(docs), min_documents, min_length, keep_first
    )
    assert collect_sorted(apply_bitmaps(docs_df, bitmaps_df)) == sort_rows(expected)


def test_bitmap_run_length_encodes_retained_lines(spark):
    docs_df = documents(spark, [(1, "x\na\nb\nx\nx\nc"), (2, "x"), (3, None)])
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2)
    assert collect_sorted(
        bitmaps_df, "doc_id", "n_lines", "n_dropped", "keep_runs"
    ) == [
        (1, 6, 3, [(1, 2), (5, 1)]),
        (2, 1, 1, []),
        (3, 1, 0, [(0, 1)]),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).collect() == []
