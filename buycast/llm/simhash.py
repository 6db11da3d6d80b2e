"""SimHash near-duplicate detection using a grid join on segment bit counts.

Each fingerprint is split into segments whose bit counts form the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

The boundaries between adjacent counts on each axis are assigned round-robin to bands. A path of
length ``d`` crosses boundaries in at most ``d`` bands. With one grid for each way of masking out
``d`` bands, any two points within distance ``d`` therefore share a cell in at least one grid.

Coordinates are unary-encoded, one bit per boundary. A cell is then a point with a bitmask applied,
and the Manhattan distance between two points is the bit count of their XOR.
"""

import math
from collections.abc import Iterable
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, to_json, xxhash64
from xxhash import xxh64_intdigest

from buycast.functions.columns import array_sql, to_aliased_columns
from buycast.llm.components import connected_components
from buycast.llm.frames import (
    TEXT_KEY,
    checkpoint_and_free_shuffles,
    select_texts,
    pack_row_struct,
)
from buycast.llm.tasks import Columns, map_slices, to_utf8_bytes
from buycast.operators.skew import lookup_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
SEGMENT_BITS = 2
MAX_DISTANCE = 4
MAX_COLOURS = 8
CELL_CAPACITY = 64
SHINGLE_BATCH_SIZE = 1 << 16

# Two random fingerprints map to the same point with probability 2 ** -POINT_ENTROPY.
POINT_ENTROPY = (FINGERPRINT_BITS // SEGMENT_BITS) * math.log2(
    4**SEGMENT_BITS / math.comb(2 * SEGMENT_BITS, SEGMENT_BITS)
)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` (the cluster's smallest
    id) for every row with a non-null id, including duplicate rows. Null, empty and blank texts have
    fingerprint zero and so form one cluster. Fingerprints are deduplicated before any join.
    """
    fingerprints = checkpoint_and_free_shuffles(
        compute_fingerprints(docs, shingle_words)
    )
    id_bounds = to_aliased_columns(first_id="min(doc_id)", last_id="max(doc_id)")
    distinct_fingerprints = checkpoint_and_free_shuffles(
        fingerprints.groupBy("fingerprint").agg(*id_bounds)
    )
    labels = connected_components(
        find_fingerprint_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    clustered_fingerprints = checkpoint_and_free_shuffles(
        distinct_fingerprints.join(
            labels.toDF("fingerprint", "label").hint("merge"), "fingerprint", "left"
        )
        .filter("label IS NOT NULL OR first_id < last_id")
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    component_ids = clustered_fingerprints.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = lookup_join(
        clustered_fingerprints, component_ids, ["label"], spread_by="fingerprint"
    )
    return lookup_join(
        fingerprints,
        clusters.select("fingerprint", "component_id"),
        ["fingerprint"],
        spread_by="doc_id",
    ).select(
        *TEXT_KEY,
        "fingerprint",
        *to_aliased_columns(component_id="coalesce(component_id, doc_id)"),
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-id document in each ``cluster_by_simhash`` cluster, with all its columns.

    Rows with the same id and text are deduplicated, using a hash of the other columns to break ties.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.filter("doc_id = component_id").select(*TEXT_KEY).distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*TEXT_KEY).orderBy("tie"))
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    rows = (
        select_texts(docs, pack_row_struct()).withColumn("tie", tiebreaker).drop("text")
    )
    deduplicated = rows.withColumn("repeat_no", row_number).filter("repeat_no = 1")
    return deduplicated.join(
        canonical_keys.hint("merge"), TEXT_KEY, "left_semi"
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each text's SimHash fingerprint as a signed long.

    The fingerprint is the bitwise majority of the XXH64 hashes of the text's word shingles, with
    ties resolved to 0. ASCII letters are lowercased and duplicate shingles all count. A text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    fingerprint_slice = partial(_fingerprint_slice, shingle_words=shingle_words)
    return map_slices(
        select_texts(docs),
        fingerprint_slice,
        "doc_id long, text_hash long, fingerprint long",
    )


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return edges (a, b) connecting all distinct fingerprints at most ``max_distance`` bits apart.

    Pairwise comparison is limited to cells with at most ``cell_capacity`` points. Points in
    oversized cells, which occur in large near-duplicate clusters, are connected exactly and in
    linear time by ``_find_edges_via_midpoints``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = _build_grid_masks(distinct_fingerprints.count(), max_distance)
    grid_points = (
        checkpoint_and_free_shuffles(
            distinct_fingerprints.selectExpr(
                "fingerprint", f"{_grid_point_sql('fingerprint')} AS point"
            )
        )
        .selectExpr("*", f"posexplode({_long_array_literal(masks)}) AS (grid, mask)")
        .selectExpr("fingerprint", "point", "grid", "point & mask AS cell")
    )
    cell_key = ["grid", "cell"]
    oversized_cells = checkpoint_and_free_shuffles(
        grid_points.groupBy(*cell_key).count().filter(col("count") > cell_capacity)
    )
    if oversized_cells.isEmpty():
        return _find_edges_within_cells(grid_points, masks, max_distance)
    regular_cell_points, oversized_cell_points = (
        lookup_join(
            grid_points, oversized_cells.select(*cell_key), cell_key, "fingerprint", how
        )
        for how in ("left_anti", "left_semi")
    )
    oversized_cell_fingerprints = checkpoint_and_free_shuffles(
        oversized_cell_points.select("fingerprint").distinct()
    )
    return _find_edges_within_cells(regular_cell_points, masks, max_distance).union(
        _find_edges_via_midpoints(oversized_cell_fingerprints, max_distance)
    )


def _fingerprint_slice(rows: pa.RecordBatch, shingle_words: int) -> Columns:
    fingerprints = [
        _compute_simhash(text, shingle_words) for text in to_utf8_bytes(rows["text"])
    ]
    return rows["doc_id"], rows["text_hash"], fingerprints


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _grid_point_sql(fingerprint_col: str) -> str:
    """Build SQL that replaces each fingerprint segment with its unary-encoded bit count."""
    segment_mask = (1 << SEGMENT_BITS) - 1
    bit_counts = {
        offset: f"bit_count(shiftright({fingerprint_col}, {offset}) & {segment_mask})"
        for offset in range(0, FINGERPRINT_BITS, SEGMENT_BITS)
    }
    return " | ".join(
        f"shiftleft(shiftleft(1L, {count_sql}) - 1, {offset})"
        for offset, count_sql in bit_counts.items()
    )


def _build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Build one bitmask of cell boundaries per grid. More bands give more grids with smaller cells.

    Uses the fewest bands for which unrelated points rarely collide, up to ``MAX_COLOURS``. The
    band count affects only performance.
    """
    n_bands = max_distance + 1
    while (
        n_bands < MAX_COLOURS
        and 2 ** (POINT_ENTROPY * (1 - max_distance / n_bands)) < n_points
    ):
        n_bands += 1
    return [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit % n_bands not in excluded_bands
        )
        for excluded_bands in combinations(range(n_bands), max_distance)
    ]


def _find_edges_within_cells(
    grid_points: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Self-join each cell to find fingerprint pairs at most ``max_distance`` bits apart.

    Each pair is emitted only for the first grid in which it shares a cell.
    """
    shared_cell_cases = (
        f"WHEN (l.point ^ r.point) & {_long_literal(mask)} = 0 THEN {grid}"
        for grid, mask in enumerate(masks)
    )
    join_condition = expr(f"""
        l.grid = r.grid AND l.cell = r.cell AND l.fingerprint < r.fingerprint
        AND bit_count(l.point ^ r.point) <= {max_distance}
        AND bit_count(l.fingerprint ^ r.fingerprint) <= {max_distance}
        AND l.grid = CASE {" ".join(shared_cell_cases)} END
    """)
    pairs = grid_points.alias("l").join(
        grid_points.alias("r").hint("merge"), join_condition
    )
    return pairs.selectExpr("l.fingerprint AS a", "r.fingerprint AS b")


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints by joining on the bit patterns halfway between them.

    All fingerprints within half of ``max_distance`` of a midpoint are within ``max_distance`` of
    each other, so linking each to the smallest gives the same components as linking all pairs.
    """

    def enumerate_midpoints(radius: int) -> DataFrame:
        flip_masks = (
            sum(1 << bit for bit in bits)
            for n_flips in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n_flips)
        )
        exploded = fingerprints.selectExpr(
            "fingerprint", f"explode({_long_array_literal(flip_masks)}) AS flip"
        )
        return exploded.selectExpr("fingerprint", "fingerprint ^ flip AS midpoint")

    representatives = (
        enumerate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("a"))
    )
    neighbors = enumerate_midpoints(max_distance - max_distance // 2).withColumnRenamed(
        "fingerprint", "b"
    )
    return (
        neighbors.join(representatives.hint("merge"), "midpoint")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def _long_literal(bits: int) -> str:
    return f"{bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)}L"


def _long_array_literal(bit_patterns: Iterable[int]) -> str:
    return array_sql(map(_long_literal, bit_patterns))
