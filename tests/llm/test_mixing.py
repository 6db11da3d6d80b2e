import random
from collections import Counter
from dataclasses import replace

import pytest

from buycast.llm.mixing import Mixture, mix_documents, plan_mix, sample_documents
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "doc_id long, lang string, source string, n_tokens long"
DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

HIERARCHICAL_MIXTURE = Mixture(
    domains={"blog": "web", "news": "web", "novel": "books"},
    domain_weights={"web": 3, "books": 1, "other": 0},
    lang_weights={"en": 2, "de": 1},
)
AVAILABLE_TOKENS = [
    ("en", "blog", 50),
    ("en", "news", 500),
    ("de", "news", 400),
    ("en", "novel", 900),
]


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        pytest.param(120, [30, 30, 30, 30], id="by weight"),
        pytest.param(
            400, [50, 150, 100, 100], id="a source is helped by its sibling alone"
        ),
        pytest.param(
            1200, [50, 500, 350, 300], id="a language is helped within its domain"
        ),
        pytest.param(
            1600, [50, 500, 400, 650], id="only then does another domain help"
        ),
        pytest.param(9000, [50, 500, 400, 900], id="the whole corpus falls short"),
    ],
)
def test_reallocates_token_shortfall_to_siblings_before_ancestors(
    spark, tokens, budgets
):
    rows = [
        (n, *leaf) for n, leaf in enumerate([*AVAILABLE_TOKENS, ("en", "spam", 700)])
    ]
    plan_df = plan_mix(
        create_small_dataframe(spark, rows, COUNTS_SCHEMA),
        replace(HIERARCHICAL_MIXTURE, tokens=tokens),
    )
    budget_by_leaf = {tuple(row.path[1:]): row.budget for row in plan_df.collect()}
    assert [budget_by_leaf[row[1:3]] for row in rows] == [*budgets, 0]


def test_samples_full_epochs_then_shortest_prefix_that_meets_leaf_budget(
    spark, many_partitions
):
    rng = random.Random(7)
    sources = ["blog"] * 8 + ["news", "novel"]
    rows = [
        (n, ["en", "de"][n % 2], rng.choice(sources), rng.randrange(50))
        for n in range(900)
    ]
    counts_df = create_small_dataframe(spark, rows, COUNTS_SCHEMA).repartition(5)
    mixture = replace(HIERARCHICAL_MIXTURE, max_epochs=2.5, seed=11)
    plan_df = plan_mix(counts_df, mixture)
    leaves = plan_df.collect()

    expected = []
    for leaf in leaves:
        leaf_docs_df = counts_df.filter(
            f"lang = '{leaf.path[1]}' AND source = '{leaf.path[2]}'"
        )
        cumulative_tokens = leaf.epochs * leaf.tokens
        hashed_df = leaf_docs_df.selectExpr(
            "*", f"xxhash64(11, {leaf.epochs}L, doc_id) AS draw"
        )
        for row in hashed_df.sort("draw").collect():
            n_copies = leaf.epochs + (cumulative_tokens < leaf.budget)
            expected += [(row.doc_id, epoch) for epoch in range(n_copies)]
            cumulative_tokens += row.n_tokens

    assert sum(leaf.budget for leaf in leaves) == sum(row[3] for row in rows)
    assert {leaf.epochs for leaf in leaves} == {0, 2}
    sampled_df = sample_documents(counts_df, plan_df, mixture)
    assert collect_sorted(sampled_df, "row.doc_id", "epoch") == sort_rows(expected)


def test_mixing_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(doc_id, text, None, None) for doc_id, text in EDGE_CASE_DOCS]
    rows += [(1, "word " * 100_000, "en", None), (2, None, "no words", "at all")]
    docs_df = with_conflicting_columns(create_small_dataframe(spark, rows, DOCS_SCHEMA))

    mixed_df = mix_documents(docs_df, Mixture(tokens=10**12, max_epochs=2))

    assert mixed_df.columns == docs_df.columns
    valid_row_counts = Counter(row for row in rows[:-1] if row[0] is not None)
    assert (
        Counter(collect_sorted(mixed_df, "doc_id", "text", "lang", "source"))
        == valid_row_counts + valid_row_counts
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_documents(
            create_small_dataframe(spark, [], DOCS_SCHEMA), HIERARCHICAL_MIXTURE
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture(lang_weights={"en": -1})
