"""Detect license text in documents by diagonal voting, in plain Spark SQL.

Each word trigram is joined by hash to its occurrences in the templates. Each hit votes for a
diagonal: the word position at which the template would start. An exact match puts all its votes on
one diagonal, while insertions or deletions shift the later votes to a neighbouring one. Nearby
diagonals are merged into a span, which is verified against the template's actual words.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from buycast.functions.columns import with_optimizer_barrier, to_aliased_columns
from buycast.llm.frames import TEXT_KEY, checkpoint_and_free_shuffles, select_texts
from buycast.llm.license_templates import TEMPLATES, LicenseTemplate
from buycast.llm.words import ascii_lower
from buycast.operators.frames import create_small_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_WORDS = 3
MAX_DRIFT = 4
MAX_TEMPLATE_BYTES = 4 * 1024 * 1024

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find the license matches in each document, in a single pass without shuffling the text.

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. Returns
    ``doc_id``, ``n_words`` and ``spans``, sorted by position. Each span has its word range
    [``start``, ``stop``), its template's ``label`` and ``base``, and a ``score``, the fraction of
    the template's words that matched. Overlapping matches are all reported.

    Every row with an id gets a result, including duplicates. A null or empty text has no words and
    no spans, and other columns are ignored. The templates are broadcast; ``ValueError`` is raised
    if they exceed ``MAX_TEMPLATE_BYTES`` in total or if any has fewer than ``NGRAM_WORDS`` words.
    """
    template_table = _build_template_table(docs, templates)
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0).alias(
        "words"
    )
    text_ngrams = _explode_ngrams(
        select_texts(docs).select(with_optimizer_barrier(*TEXT_KEY, words)), *TEXT_KEY
    )
    template_ngrams = (
        _explode_ngrams(template_table, "template", "drift")
        .filter("NOT array_contains(gram, '')")
        .selectExpr("hash", "template", "drift", "place AS offset")
    )
    hits = checkpoint_and_free_shuffles(
        text_ngrams.join(broadcast(template_ngrams), "hash", "left")
        .filter("template IS NOT NULL OR is_end")
        .drop("hash")
    )
    doc_lengths = hits.filter("is_end").selectExpr(
        *TEXT_KEY, "bigint(place) AS n_words"
    )
    spans = _verify_candidates(
        _merge_diagonals(hits.filter("NOT is_end")), template_table
    )
    spans = spans.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return doc_lengths.join(spans.hint("merge"), TEXT_KEY, "left").selectExpr(
        "doc_id", "n_words", "coalesce(spans, array()) AS spans"
    )


def _build_template_table(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates hold more than {MAX_TEMPLATE_BYTES} bytes")
    rows = []
    for template_id, (label, text, min_score, base) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.translate(_ASCII_LOWER))
        if len(words) < NGRAM_WORDS:
            raise ValueError(
                f"the template {text!r} has fewer than {NGRAM_WORDS} words"
            )
        rows.append(
            (
                template_id,
                label,
                words,
                min_score,
                base,
                MAX_DRIFT if min_score < 1 else 0,
            )
        )
    return create_small_dataframe(
        docs.sparkSession,
        rows,
        "template int, label string, words array<string>, "
        "min_score double, base boolean, drift int",
    )


def _explode_ngrams(texts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``words`` into one ``gram`` per position (``place``), padded with empty strings.

    An extra sentinel row, flagged ``is_end``, has the word count as its position.
    """
    shifted_words = (
        f"slice(words, {offset + 1}, size(words)) || array_repeat('', least({offset}, size(words)) + 1)"
        for offset in range(NGRAM_WORDS)
    )
    fields = ", ".join(f"run.`{offset}`" for offset in range(NGRAM_WORDS))
    ngrams = texts.selectExpr(
        *passthrough_columns,
        f"posexplode(arrays_zip({', '.join(shifted_words)})) AS (place, run)",
    )
    return ngrams.select(
        *passthrough_columns,
        "place",
        *to_aliased_columns(
            hash=f"xxhash64({fields})", gram=f"array({fields})", is_end="run.`0` = ''"
        ),
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge the ``votes`` of consecutive diagonals at most their template's ``drift`` apart."""
    diagonal_window = (
        f"OVER (PARTITION BY {', '.join(TEXT_KEY)}, template ORDER BY diagonal)"
    )
    return (
        hits.withColumn("diagonal", expr("place - offset"))
        .groupBy(*TEXT_KEY, "template", "drift", "diagonal")
        .agg(collect_set(struct("place", "offset", "gram")).alias("votes"))
        .withColumn(
            "apart", expr(f"diagonal - lag(diagonal) {diagonal_window} > drift")
        )
        .withColumn("chain", expr(f"count_if(apart) {diagonal_window}"))
        .groupBy(*TEXT_KEY, "template", "chain")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _verify_candidates(candidates: DataFrame, template_table: DataFrame) -> DataFrame:
    """Verify votes against the template's words and keep spans with ``min_score`` coverage."""
    verified_votes = (
        f"filter(votes, v -> v.gram = slice(words, v.offset + 1, {NGRAM_WORDS}))"
    )
    covered_offsets = f"flatten(transform(votes, v -> sequence(v.offset, v.offset + {NGRAM_WORDS - 1})))"
    span_bounds = to_aliased_columns(
        start="bigint(array_min(votes.place))",
        stop=f"bigint(array_max(votes.place) + {NGRAM_WORDS})",
    )
    return (
        candidates.join(broadcast(template_table), "template")
        .withColumn("votes", expr(verified_votes))
        .withColumn(
            "score", expr(f"size(array_distinct({covered_offsets})) / size(words)")
        )
        .filter("score >= min_score")
        .select(*TEXT_KEY, struct(*span_bounds, "label", "base", "score").alias("span"))
    )
