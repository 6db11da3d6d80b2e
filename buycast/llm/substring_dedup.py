"""Substring deduplication: remove word spans seen in an earlier document, using suffix automata.

The reference text is split into shards, a suffix automaton is built for each shard, and documents
are streamed through the automata to compute matching statistics. The corpus is matched against
itself, so checking every document against every shard would be quadratic. Instead,
``shared_passages`` generates candidate pairs of query and source passages. Only those sources are
indexed, and each query is matched only against the shards that contain its sources.

Automata for hot (most frequently referenced) sources are broadcast, so their queries are matched
map-side. The number of hot sources is capped to bound the broadcast size. All other shards are
co-located with their queries by a shuffle and matched in the same way.
"""

import math
import pickle
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    collect_set,
    desc,
    struct,
)

from buycast.llm.frames import TEXT_KEY, checkpoint_and_free_shuffles, select_texts
from buycast.llm.shared_passages import (
    BUCKET_BYTES,
    FAN_OUT_BITS,
    WINDOWS_PER_PASSAGE,
    find_passage_links,
)
from buycast.llm.suffix_automaton import BLANK, SuffixAutomaton
from buycast.llm.tasks import (
    Columns,
    rows_to_columns,
    map_groups,
    map_slices,
    to_utf8_bytes,
)
from buycast.llm.words import Words
from buycast.operators.skew import lookup_join

# Number of consecutive source passages sharded together, so a long duplicate touches few shards.
NEIGHBOURS = 32

_SOURCE_KEY = ["source_id", "source_passage"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, stop long"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These affect performance only, never results.

    Attributes:
        shard_passages: Target number of source passages per shard. Each adds about 4 KB to the
            automaton. A source with more queries than this is replicated across several shards.
        broadcast_passages: Maximum number of source passages whose automata are broadcast.
        bucket_bytes, fan_out_bits: See ``shared_passages``.
    """

    shard_passages: int = 1024
    broadcast_passages: int = 8192
    bucket_bytes: int = BUCKET_BYTES
    fan_out_bits: int = FAN_OUT_BITS


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace, without normalization, and compared by 64-bit hash. Spans
    are matched against the original input, so the first document keeps its copy, and repeats within
    one document are preserved. Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` as word ranges [start, stop), and the remaining words joined by single spaces as
    ``text``.

    Every row with a non-null id produces a result, and null text is treated as empty. Rows with the
    same id are not deduplicated against each other. Other columns are ignored.
    """
    texts = select_texts(docs)
    matches = _find_duplicate_spans(texts, min_words, sharding).groupBy(*TEXT_KEY)
    matches = checkpoint_and_free_shuffles(
        matches.agg(collect_set(array("start", "stop")).alias("matches"))
    )
    return map_slices(
        texts.join(matches.hint("merge"), TEXT_KEY, "left"),
        _remove_matched_words,
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, stop: long>>, text string",
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return possibly overlapping word ranges that together cover all the text to remove."""
    links = find_passage_links(
        texts, min_words, sharding.bucket_bytes, sharding.fan_out_bits
    )
    assignments = _assign_passages_to_shards(
        checkpoint_and_free_shuffles(links), sharding
    )
    passages = checkpoint_and_free_shuffles(
        map_slices(
            texts.join(assignments.hint("merge"), "doc_id"),
            partial(_extract_passages, min_words=min_words),
            "shard long, is_source boolean, doc_id long, text_hash long, start long, words binary",
        )
    )
    hot_passages = passages.filter("shard < 0")
    cold_passages = passages.filter("shard >= 0")
    sources = hot_passages.filter("is_source")
    automata_df = map_groups(
        sources, ["shard"], _build_serialized_automaton, "shard long, automaton binary"
    )
    automata = texts.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(automaton) for shard, automaton in automata_df.collect()}
    )
    match_broadcast = partial(
        _match_broadcast_shards, automata=automata, min_words=min_words
    )
    return map_slices(
        hot_passages.filter("NOT is_source"),
        match_broadcast,
        _SPAN_SCHEMA,
        sized_by="words",
    ).union(
        map_groups(
            cold_passages,
            ["shard"],
            partial(_match_shard, min_words=min_words),
            _SPAN_SCHEMA,
        )
    )


def _assign_passages_to_shards(links: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Assign each document's passages to shards as sources or queries. Broadcast shard ids are negative."""
    shard_size = sharding.shard_passages
    source_counts = checkpoint_and_free_shuffles(links.groupBy(*_SOURCE_KEY).count())
    n_sources = source_counts.count()
    n_hot = min(n_sources, sharding.broadcast_passages)
    n_broadcast, n_shuffled = (
        math.ceil(n / shard_size) or 1 for n in (n_hot, n_sources - n_hot)
    )

    hot_sources = source_counts.orderBy(desc("count"), *_SOURCE_KEY).limit(n_hot)
    replicas = source_counts.filter(f"count > {shard_size}").selectExpr(
        *_SOURCE_KEY, f"ceil(count / {shard_size}) AS copies"
    )
    hash_expr = f"""xxhash64(
        source_id, source_passage div {NEIGHBOURS},
        if(popular, 0, pmod(xxhash64(doc_id, passage), coalesce(copies, 1))))"""
    shard_expr = f"if(popular, -1 - pmod({hash_expr}, {n_broadcast}), pmod({hash_expr}, {n_shuffled}))"
    return (
        lookup_join(links, replicas, _SOURCE_KEY, spread_by="doc_id")
        .join(
            broadcast(hot_sources.selectExpr(*_SOURCE_KEY, "true AS popular")),
            _SOURCE_KEY,
            "left",
        )
        .selectExpr(
            f"{shard_expr} AS shard",
            "stack(2, doc_id, passage, false, source_id, source_passage, true) "
            "AS (doc_id, passage, is_source)",
        )
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list(struct("passage", "shard", "is_source")).alias("wanted"))
    )


def _extract_passages(rows: pa.RecordBatch, min_words: int) -> Columns:
    passages = []
    keys = zip(rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist(), strict=True)
    words = Words(to_utf8_bytes(rows["text"]))
    hashes_by_text = words.by_text(words.hashes())
    for key, hashes, assignments in zip(
        keys, hashes_by_text, rows["wanted"].to_pylist(), strict=True
    ):
        for assignment in assignments:
            start = assignment["passage"] * WINDOWS_PER_PASSAGE
            passage = hashes[start : start + WINDOWS_PER_PASSAGE + min_words - 1]
            passages.append(
                (
                    assignment["shard"],
                    assignment["is_source"],
                    *key,
                    start,
                    passage.tobytes(),
                )
            )
    return rows_to_columns(passages)


def _words(passages: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.int64) for words in passages["words"].to_pylist()]


def _build_automaton(sources: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.build(sources["doc_id"].to_numpy(), _words(sources))


def _build_serialized_automaton(sources: pa.Table) -> Columns:
    return [sources["shard"][0].as_py()], [pickle.dumps(_build_automaton(sources))]


def _match_broadcast_shards(
    queries: pa.RecordBatch, automata: Broadcast, min_words: int
) -> Columns:
    shards = queries["shard"]
    spans = [
        _find_maximal_spans(
            automata.value[shard], queries.filter(pc.equal(shards, shard)), min_words
        )
        for shard in shards.unique().to_pylist()
    ]
    return list(np.hstack(spans))


def _match_shard(passages: pa.Table, min_words: int) -> Columns:
    is_source = passages["is_source"]
    sources = passages.filter(is_source)
    queries = passages.filter(pc.invert(is_source))
    return list(_find_maximal_spans(_build_automaton(sources), queries, min_words))


def _find_maximal_spans(
    automaton: SuffixAutomaton, queries: pa.Table | pa.RecordBatch, min_words: int
) -> np.ndarray:
    """Return matches of at least ``min_words`` words that cannot be extended to the right."""
    doc_ids, hashes, starts = (
        queries[name].to_numpy() for name in (*TEXT_KEY, "start")
    )
    words = np.full((len(queries), WINDOWS_PER_PASSAGE + min_words), BLANK, np.int64)
    for row, passage in zip(words, _words(queries), strict=True):
        row[: len(passage)] = passage
    lengths = automaton.matching_statistics(doc_ids, words)
    current_lengths = lengths[:, :-1]
    next_lengths = lengths[:, 1:]
    rows, ends = np.nonzero(
        (current_lengths >= min_words) & (next_lengths <= current_lengths)
    )
    stops = starts[rows] + ends + 1
    return np.stack(
        [doc_ids[rows], hashes[rows], stops - current_lengths[rows, ends], stops]
    )


def _remove_matched_words(rows: pa.RecordBatch) -> Columns:
    words = Words(to_utf8_bytes(rows["text"]))
    keep = np.ones(len(words), bool)
    spans = list(map(_mask_matches, words.by_text(keep), rows["matches"].to_pylist()))
    n_removed = [sum(stop - start for start, stop in doc_spans) for doc_spans in spans]
    return rows["doc_id"], np.diff(words.bounds), n_removed, spans, words.joined(keep)


def _mask_matches(
    keep: np.ndarray, matches: list[list[int]] | None
) -> list[tuple[int, int]]:
    """Set matched ranges to False in the ``keep`` mask, in place, and return the merged spans."""
    if not matches:
        return []
    for start, stop in matches:
        keep[start:stop] = False
    boundaries = np.flatnonzero(np.diff(keep, prepend=True, append=True)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
