import random
import re

import pytest

from buycast.llm.license_scan import scan_licenses
from buycast.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    generate_text,
    normalize_docs,
)


def tokenize(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )


def collect_spans_by_document(spark, texts):
    rows = scan_licenses(documents(spark, enumerate(texts))).sort("doc_id").collect()
    return [
        [(s.label, s.start, s.stop, round(s.score, 2)) for s in row.spans]
        for row in rows
    ]


def test_finds_base_phrases_at_exact_word_offsets(spark):
    rng = random.Random(10)
    fragments = [
        "under",
        "The",
        "MIT",
        "license",
        "apache",
        "version",
        "2",
        "cc",
        "BY",
        "nc",
        "É",
    ]
    fragments += [
        "Under the MIT license",
        "Apache-License, Version 2.0",
        "CC_BY-NC",
        "cc by",
    ]
    separators = [" ", " ", " ", "\n", "--", " ", ""]
    docs = [
        (
            n,
            "".join(
                rng.choice(fragments) + rng.choice(separators)
                for _ in range(rng.randrange(30))
            ),
        )
        for n in range(150)
    ]
    docs += [*EDGE_CASE_DOCS, *docs[:5]]
    docs += [(200, "cc by nc " * 3000), (201, generate_text(rng, 50_000) + " cc by nc")]

    expected = []
    phrases = [(phrase.label, tokenize(phrase.text)) for phrase in BASE_PHRASES]
    for doc_id, text in normalize_docs(docs):
        words = tokenize(text)
        matches = [
            (offset, label)
            for offset in range(len(words))
            for label, phrase in phrases
            if words[offset : offset + len(phrase)] == phrase
        ]
        expected.append((doc_id, len(words), matches))

    actual = [
        (
            row.doc_id,
            row.n_words,
            [(span.start, span.label) for span in row.spans if span.base],
        )
        for row in scan_licenses(documents(spark, docs)).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_merges_nearby_diagonals_of_edited_notice_into_one_span(spark):
    bsd = next(notice.text for notice in NOTICES if notice.label == "bsd")
    # Insert words so that no single alignment diagonal covers even half of the notice.
    edited = bsd.replace("binary forms", "binary (compiled) forms")
    edited = edited.replace("are permitted", "are hereby fully permitted")
    split_notice = bsd.replace("modification,", "modification " + "far " * 30)

    assert collect_spans_by_document(
        spark, [f"Intro. {bsd}. {bsd}", edited, split_notice, bsd[:60]]
    ) == [
        [("bsd", 1, 22, 1.0), ("bsd", 22, 43, 1.0)],
        [("bsd", 0, 24, 1.0)],
        [],
        [],
    ]


def test_each_notice_matches_only_its_own_label(spark):
    spans_by_doc = collect_spans_by_document(
        spark, [notice.text.upper() for notice in NOTICES]
    )
    assert [{span[0] for span in spans} for spans in spans_by_doc] == [
        {n.label} for n in NOTICES
    ]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])
