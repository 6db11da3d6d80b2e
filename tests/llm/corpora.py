"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buycast.operators.frames import create_small_dataframe

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "salt",
    "score",
    "count",
    "words",
    "path",
    "epoch",
    "key",
    "n_tokens",
    "fingerprint",
    "component_id",
    "lang_pred",
    "odd.name",
)

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "\n\n"),
    (9005, "One"),
    (9006, "two WORDS"),
    (
        9007,
        "ÉTÉ İstanbul ΣΟΦΟΣ Straße 東京 \U0001f600 no break line nul\x00byte\x1cend",
    ),
    (9008, "a repeated row"),
    (9008, "a repeated row"),
    (9009, "one id with this text"),
    (9009, "and with quite another"),
    (None, "a row without an id"),
    (-(2**62), "the smallest id"),
    (2**62, "the largest id"),
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    df = create_small_dataframe(spark, docs, "doc_id long, text string")
    return with_conflicting_columns(df).repartition(partitions)


def normalize_docs(docs: Iterable[Doc]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in docs if doc_id is not None]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
