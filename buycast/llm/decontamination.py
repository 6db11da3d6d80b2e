"""Detect benchmark contamination in training documents, including edited or reworded items.

Rare word n-grams from the items serve as seeds. Each passage containing a seed is joined to its
item, and a Smith-Waterman alignment around the seed verifies the match. Word comparison ignores
case, punctuation and Unicode presentation forms.

An n-gram is rare if the corpus word frequencies make it unlikely to occur by chance. Its observed
count is not used, because an item that leaked into many documents would then have no rare n-grams.
Rarity also ignores how many items share the n-gram, as questions about one reading passage do.

Items too short for fuzzy matching are matched exactly, as a single n-gram.
"""

import string
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    greatest,
    inline,
    lit,
    product,
    row_number,
    when,
    xxhash64,
)

from buycast.functions.columns import to_aliased_columns
from buycast.llm.alignment import MATCH, align
from buycast.llm.frames import (
    TEXT_KEY,
    checkpoint_and_free_shuffles,
    select_texts,
    pack_row_struct,
)
from buycast.llm.hash_filter import broadcast_bloom_filter
from buycast.llm.tasks import Columns, rows_to_columns, map_slices, to_utf8_bytes
from buycast.llm.words import Words, hash_ngrams
from buycast.operators.skew import lookup_join

WORD_BYTES = 8

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_NON_ASCII_SEPARATORS = regex.compile(r"[^\x00-\x7f\w]+")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching benchmark items and selecting seed n-grams.

    Attributes:
        min_score: Minimum alignment score, as a fraction of an exact match's score. A value of
            0.5 allows a third of the words to be replaced, or half of them to be truncated.
        long_run: An alignment that scores at least as high as this many verbatim words is also a
            match. The rarest n-gram of each such run is a seed, so no verbatim run is missed.
        min_item_words: Minimum item length for fuzzy matching. A shorter item must match exactly:
            anywhere in a text if the item is rare, and otherwise only as the whole text.
        max_chance: Maximum probability that a rare n-gram starts at a given corpus position by
            chance. An item's seeds do not depend on the rest of the benchmark.
        min_seeds: Number of an item's rarest n-grams used as seeds regardless of ``max_chance``.
    """

    min_score: float = 0.5
    long_run: int = 13
    min_item_words: int = 6
    seed_words: int = 3
    max_chance: float = 1e-6
    min_seeds: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per text and matching item of ``benchmark`` (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, ``score`` (1 for an exact match) and the
    matched word range [``start``, ``stop``). Items with identical words are reported under their
    smallest id, and items without an id or text are ignored. The benchmark may be of any size: only
    its Bloom filters are always broadcast, and only the passages around their hits are shuffled.
    """
    texts = select_texts(docs)
    items = _prepare_benchmark_items(benchmark, rules)
    word_frequencies = _compute_word_frequencies(texts, items)
    matches = _find_aligned_matches(
        texts, items.filter("NOT is_short"), word_frequencies, rules
    )
    if not (short_items := items.filter("is_short")).isEmpty():
        matches = matches.unionByName(
            _find_exact_matches(texts, short_items, word_frequencies, rules)
        )
    return (
        matches.groupBy(*TEXT_KEY, "item_id")
        .agg(expr("max_by(struct(score, start, stop), (score, -start, stop)) AS best"))
        .select(*TEXT_KEY, "item_id", "best.*")
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row with an id.

    Ties are broken by the smallest ``item_id``. Null and empty texts are clean, as are all texts if
    the benchmark is empty. Duplicate rows each get a result, and other columns are ignored.
    """
    best_match = "max_by(struct(item_id, score, start, stop), (score, -item_id))"
    matches = find_contamination(docs, benchmark, rules).groupBy(*TEXT_KEY)
    matches = matches.agg(*to_aliased_columns(n_items="count(*)", best=best_match))
    return lookup_join(
        select_texts(docs).select(*TEXT_KEY), matches, TEXT_KEY, None
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return all columns of the rows with an id that ``build_contamination_report`` marks clean."""
    contaminated_keys = (
        find_contamination(docs, benchmark, rules).select(*TEXT_KEY).distinct()
    )
    packed_docs = select_texts(docs, pack_row_struct()).drop("text")
    return lookup_join(
        packed_docs, contaminated_keys, TEXT_KEY, None, "left_anti"
    ).select("row.*")


def _extract_normalized_words(rows: pa.RecordBatch) -> Words:
    return Words([_normalize_text(text) for text in to_utf8_bytes(rows["text"])])


def _normalize_text(text: bytes) -> bytes:
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_SEPARATORS.sub(" ", casefolded).encode()
    return text.translate(_ASCII_NORMALIZATION_TABLE)


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Deduplicate items by word sequence, each with an ``item`` key, ``item_id`` and n-grams."""
    texts = select_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
    hashed_items = map_slices(
        texts,
        partial(_hash_items, rules=rules),
        "item_id long, words array<long>, grams array<long>, is_short boolean",
    )
    return checkpoint_and_free_shuffles(
        hashed_items.filter("size(words) > 0")
        .groupBy("words", "grams", "is_short")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )


def _hash_items(rows: pa.RecordBatch, rules: ContaminationRules) -> Columns:
    words = _extract_normalized_words(rows)
    items = words.by_text(words.hashes())
    is_short = [
        len(item) < max(rules.min_item_words, rules.seed_words) for item in items
    ]
    ngrams = [
        hash_ngrams(item, len(item) if short else rules.seed_words)
        for item, short in zip(items, is_short, strict=True)
    ]
    return rows["doc_id"], items, ngrams, is_short


def _compute_word_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the relative frequency (``share``) of each item ``word`` found in the texts."""
    vocabulary_filter = broadcast_bloom_filter(
        items.selectExpr("explode(words) AS word").distinct(), "word"
    )
    partial_counts = map_slices(
        texts, partial(_count_words, wanted=vocabulary_filter), "word long, n long"
    )
    counts = checkpoint_and_free_shuffles(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    total_words = counts.selectExpr("sum(n)").first()[0]
    return counts.selectExpr("word", f"n / {total_words or 1} AS share")


def _find_aligned_matches(
    texts: DataFrame,
    items: DataFrame,
    word_frequencies: DataFrame,
    rules: ContaminationRules,
) -> DataFrame:
    """Align items to the passages around their seeds and keep those that meet a match threshold."""
    max_item_words = items.selectExpr("max(size(words))").first()[0]
    seeds = _select_seed_ngrams(items, word_frequencies, rules)
    extract_passages = partial(
        _extract_seed_passages,
        seeds=broadcast_bloom_filter(seeds, "gram"),
        seed_words=rules.seed_words,
        reach=2 * (max_item_words or 0),
    )
    passages = checkpoint_and_free_shuffles(
        map_slices(
            texts,
            extract_passages,
            "doc_id long, text_hash long, offset long, passage binary, "
            "hits array<struct<place: long, gram: long>>",
        )
    )
    alignments = map_slices(
        _candidates(passages, seeds, items.select("item", "item_id", "words")),
        _align_slice,
        "doc_id long, text_hash long, item_id long, "
        "points long, score double, start long, stop long",
        sized_by="passage",
    )
    is_match = f"score >= {rules.min_score} OR points >= {MATCH * rules.long_run}"
    return alignments.filter(is_match).drop("points")


def _find_exact_matches(
    texts: DataFrame,
    items: DataFrame,
    word_frequencies: DataFrame,
    rules: ContaminationRules,
) -> DataFrame:
    """Find exact matches of short items that are either rare or span the whole text."""
    words = items.selectExpr("item_id", "grams[0] AS gram", "explode(words) AS word")
    probability = product(coalesce("share", lit(0.0)))
    phrases = checkpoint_and_free_shuffles(
        lookup_join(words, word_frequencies, ["word"], spread_by="gram")
        .groupBy("gram", "item_id")
        .agg((probability <= rules.max_chance).alias("is_rare"))
    )
    find_candidates = partial(
        _find_candidate_ngrams,
        rare=broadcast_bloom_filter(phrases.filter("is_rare"), "gram"),
        lengths=items.selectExpr("collect_set(size(words))").first()[0],
    )
    candidates = map_slices(
        texts,
        find_candidates,
        "doc_id long, text_hash long, gram long, start long, stop long, n_words long",
    )
    return (
        lookup_join(
            checkpoint_and_free_shuffles(candidates),
            phrases,
            ["gram"],
            spread_by="doc_id",
            how="inner",
        )
        .filter("is_rare OR stop - start = n_words")
        .selectExpr(*TEXT_KEY, "item_id", "1D AS score", "start", "stop")
    )


def _find_candidate_ngrams(
    rows: pa.RecordBatch, rare: Broadcast, lengths: list[int]
) -> Columns:
    """Find n-grams of the given lengths that pass the ``rare`` filter or span a whole text."""
    words = _extract_normalized_words(rows)
    hashes = words.hashes()
    bounds = words.bounds
    doc_lengths = np.diff(words.bounds)
    candidates = []
    for length in lengths:
        ngrams = hash_ngrams(hashes, length)
        hits = np.union1d(
            np.flatnonzero(rare.value.may_hold(ngrams)),
            bounds[:-1][doc_lengths == length],
        )
        doc_indices = np.searchsorted(bounds, hits, side="right") - 1
        starts = hits - bounds[doc_indices]
        spans = np.stack(
            [
                doc_indices,
                ngrams[hits],
                starts,
                starts + length,
                doc_lengths[doc_indices],
            ]
        )
        candidates.append(spans[:, starts + length <= doc_lengths[doc_indices]])
    doc_indices, *columns = np.concatenate(candidates, axis=1)
    return *(rows[name].take(doc_indices) for name in TEXT_KEY), *columns


def _select_seed_ngrams(
    items: DataFrame, word_frequencies: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per seed occurrence: its ``gram``, ``item`` and position (``item_place``)."""
    words = items.selectExpr(
        "item", "posexplode(arrays_zip(words, grams)) AS (item_place, at)"
    ).selectExpr("item", "item_place", "at.words AS word", "at.grams AS gram")
    ngram_window = f"""OVER (PARTITION BY item ORDER BY item_place
        ROWS BETWEEN CURRENT ROW AND {rules.seed_words - 1} FOLLOWING)"""
    candidates = (
        lookup_join(words, word_frequencies, ["word"], spread_by="item")
        .withColumn("chance", expr(f"exp(sum(ln(share)) {ngram_window})"))
        .withColumn("n_present", expr(f"count(share) {ngram_window}"))
        .filter(f"n_present = {rules.seed_words}")
        .select("item", "item_place", "gram", "chance")
    )
    rarity_window = Window.partitionBy("item").orderBy("chance", "item_place")
    position_window = Window.partitionBy("item").orderBy("item_place")
    ngrams_per_run = max(rules.long_run - rules.seed_words + 1, 1)
    run_window = position_window.rangeBetween(0, ngrams_per_run - 1)
    trailing_window = position_window.rangeBetween(1 - ngrams_per_run, 0)
    run_minimum = when(
        count("*").over(run_window) == ngrams_per_run, F.min("chance").over(run_window)
    )
    threshold = greatest(
        F.max("least_in_run").over(trailing_window), lit(rules.max_chance)
    )
    return checkpoint_and_free_shuffles(
        candidates.withColumn("rarity", row_number().over(rarity_window))
        .withColumn("least_in_run", run_minimum)
        .withColumn("chance_limit", threshold)
        .filter(f"chance <= chance_limit OR rarity <= {rules.min_seeds}")
        .select("gram", "item", "item_place")
    )


def _count_words(rows: pa.RecordBatch, wanted: Broadcast) -> Columns:
    """Count each word that passes the ``wanted`` filter, and total the rest under a null key."""
    words = _extract_normalized_words(rows).hashes()
    unique_words, counts = np.unique(
        words[wanted.value.may_hold(words)], return_counts=True
    )
    return [*unique_words.tolist(), None], np.append(counts, len(words) - counts.sum())


def _extract_seed_passages(
    rows: pa.RecordBatch, seeds: Broadcast, seed_words: int, reach: int
) -> Columns:
    """Extract the passages within ``reach`` words of a seed filter hit, with the hit positions."""
    words = _extract_normalized_words(rows)
    hashes, bounds = words.hashes(), words.bounds
    documents = words.by_text(hashes)
    ngrams = hash_ngrams(hashes, seed_words)
    hits = np.flatnonzero(seeds.value.may_hold(ngrams))
    doc_indices = np.searchsorted(bounds, hits, side="right") - 1
    exceeds_max_gap = np.diff(hits, prepend=0) > 2 * reach
    group_starts = np.flatnonzero(
        (np.diff(doc_indices, prepend=-1) > 0) | exceeds_max_gap
    )

    passages = []
    for doc_index, hit_group in zip(
        doc_indices[group_starts].tolist(),
        np.split(hits, group_starts)[1:],
        strict=True,
    ):
        positions = hit_group - bounds[doc_index]
        offset = max(positions[0] - reach, 0)
        passage = documents[doc_index][offset : positions[-1] + reach]
        passage_hits = list(
            zip((positions - offset).tolist(), ngrams[hit_group].tolist(), strict=True)
        )
        key = (rows[name][doc_index].as_py() for name in TEXT_KEY)
        passages.append((*key, offset, passage.tobytes(), passage_hits))
    return rows_to_columns(passages)


def _candidates(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Pair each item with the passage segments located by its seeds, padded to allow for edits."""
    passage_key = [*TEXT_KEY, "offset"]
    hits = passages.select(*passage_key, inline("hits"))
    # The join fans out each hit to one row per item that contains its n-gram.
    seed_matches = (
        lookup_join(hits, seeds, ["gram"], spread_by="doc_id", how="inner")
        .groupBy(*passage_key, "item")
        .agg(expr("collect_set(place - item_place) AS diagonals"))
    )
    with_items = lookup_join(
        checkpoint_and_free_shuffles(seed_matches), items, ["item"], "doc_id", "inner"
    )
    # Bucket the diagonals into bands of half the item length, and align once per band.
    band_width = "(size(words) div 2 + 1)"
    band_starts = (
        f"array_distinct(transform(diagonals, d -> d - pmod(d, {band_width})))"
    )
    return (
        with_items.join(
            passages.select(*passage_key, "passage").distinct().hint("merge"),
            passage_key,
        )
        .selectExpr(
            *passage_key,
            "item_id",
            "words",
            f"""inline(transform({band_starts}, d -> named_struct(
                'skipped', greatest(d - {band_width}, 0),
                'passage', substring(
                    passage, {WORD_BYTES} * greatest(d - {band_width}, 0) + 1, {WORD_BYTES} * 5 * {band_width})
            )))""",
        )
        .selectExpr(
            *TEXT_KEY, "item_id", "words", "offset + skipped AS offset", "passage"
        )
    )


def _align_slice(rows: pa.RecordBatch) -> Columns:
    results = []
    offsets = rows["offset"].to_pylist()
    passages = rows["passage"].to_pylist()
    for item, offset, passage in zip(rows["words"], offsets, passages, strict=True):
        raw_score, start, stop = align(
            item.values.to_numpy(), np.frombuffer(passage, np.int64)
        )
        results.append(
            (raw_score, raw_score / (MATCH * len(item)), offset + start, offset + stop)
        )
    return rows["doc_id"], rows["text_hash"], rows["item_id"], *rows_to_columns(results)
