"""Find near-duplicate vectors with E8 lattice LSH, verified by exact cosine similarity.

Candidate pairs are never materialized as rows. The vectors in a cell are compared as matrices, in
tiles of bounded size, and each tile emits only per-vector link counts and a spanning forest. A pair
that shares several cells is counted in the cell with the smallest id. Exact duplicates are merged
before hashing, and large groups of near duplicates are handled by ``vector_crowds``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, monotonically_increasing_id

from buycast.functions.columns import to_aliased_columns
from buycast.llm.components import connected_components, find_component_roots
from buycast.llm.e8_lattice import TABLE_SHIFT, LatticeHash
from buycast.llm.frames import checkpoint_and_free_shuffles
from buycast.llm.tasks import Columns, map_groups, map_partitions
from buycast.llm.vector_crowds import (
    find_dense_cores,
    merge_overlapping_cells,
    to_unit_vectors,
)
from buycast.operators.skew import lookup_join

VECTORS_PER_TILE = 512
HASH_BATCH_SIZE = 256

_VALID_EMBEDDING_PREDICATE = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))
"""


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    hashing: LatticeHash = LatticeHash(),
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Cluster vectors by linking same-``label`` pairs with cosine similarity >= ``min_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``, and returns for every row with an id:
    ``n_links`` (the number of other vectors linked directly), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own). Similarity is computed in
    double precision. A pair below the threshold is never linked; ``hashing`` controls the false
    negative rate.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has no
    label. Vectors of different dimensions are never linked. Duplicate rows count as one vector and
    each get a result; different vectors with the same id are evaluated separately. Other columns
    are ignored.
    """
    digest = "array(xxhash64(label, embedding), xxhash64(1, label, embedding))"
    keyed_vectors = vectors.filter("vec_id IS NOT NULL").select(
        "embedding",
        "label",
        *to_aliased_columns(
            vec_id="bigint(vec_id)",
            key=f"if({_VALID_EMBEDDING_PREDICATE}, {digest}, NULL)",
        ),
    )
    members = checkpoint_and_free_shuffles(keyed_vectors.select("vec_id", "key"))
    points = _deduplicate_vectors(keyed_vectors, members)
    hash_partition = partial(_hash_vectors, hashing=hashing, min_cosine=min_cosine)
    cells = checkpoint_and_free_shuffles(
        map_partitions(
            points.select("node", "scope", "embedding"),
            hash_partition,
            "node long, cells array<long>",
        )
    )
    edges = checkpoint_and_free_shuffles(
        _find_similarity_edges(points, cells, min_cosine, hashing.tables, tile_vectors)
    )
    return lookup_join(
        members, _summarize_components(points, edges), ["key"], "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _deduplicate_vectors(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per distinct label and vector, with a ``node`` id and a ``copies`` count."""
    duplicate_counts = (
        members.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            *to_aliased_columns(first_id="min(vec_id)", copies="count(DISTINCT vec_id)")
        )
    )
    scoped_vectors = rows.selectExpr(
        "key", "xxhash64(label, size(embedding)) AS scope", "embedding"
    )
    points = scoped_vectors.dropDuplicates(["key"]).join(
        duplicate_counts.hint("merge"), "key"
    )
    # Checkpoint so that the generated ids are stable before anything references them.
    return checkpoint_and_free_shuffles(
        points.withColumn("node", monotonically_increasing_id())
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash, min_cosine: float
) -> Iterator[Columns]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_batch), HASH_BATCH_SIZE):
                rows = same_dim_batch.slice(start, HASH_BATCH_SIZE)
                cells = hashing.cells(
                    to_unit_vectors(rows), rows["scope"].to_numpy(), min_cosine
                )
                yield rows["node"], list(cells.reshape(len(rows), -1))


def _find_similarity_edges(
    points: DataFrame,
    cells: DataFrame,
    min_cosine: float,
    tables: int,
    tile_vectors: int,
) -> DataFrame:
    """Return ``node``-``root`` edges spanning each component, with partial ``n_links`` counts."""

    def compare_members(members: DataFrame) -> DataFrame:
        return map_groups(
            _tiles(members, points, cells, tile_vectors),
            ["cell", "scope", "low", "high"],
            partial(_compare_tile, tables=tables, min_cosine=min_cosine),
            "node long, n_links long, root long",
        )

    assignments = cells.selectExpr("node", "explode(cells) AS cell")
    candidate_cells = _find_candidate_cells(assignments)
    members = lookup_join(assignments, candidate_cells, ["cell"], "node", "inner")
    if candidate_cells.filter(f"size > {tile_vectors}").isEmpty():
        return compare_members(
            members.selectExpr("*", "false AS in_core", "0 AS core_size")
        )

    members = merge_overlapping_cells(
        checkpoint_and_free_shuffles(members), tile_vectors
    )
    cores = find_dense_cores(members, points, min_cosine, tile_vectors)
    flagged_members = (
        lookup_join(members, cores.groupBy("cell").count(), ["cell"], spread_by="node")
        .join(cores.hint("merge"), ["node", "cell"], "left")
        .selectExpr(
            "*", "root IS NOT NULL AS in_core", "coalesce(count, 0) AS core_size"
        )
    )
    return compare_members(flagged_members).union(cores.drop("cell"))


def _find_candidate_cells(assignments: DataFrame) -> DataFrame:
    """Return the cells that contain multiple vectors, with their ``size`` and ``first`` node.

    Similar vectors share most of their cells. Among cells with identical members, only the smallest
    id can count a pair, so the others are dropped before the embeddings are joined in.
    """
    return checkpoint_and_free_shuffles(
        assignments.groupBy("cell")
        .agg(
            *to_aliased_columns(
                size="count(*)", first="min(node)", members="bit_xor(xxhash64(node))"
            )
        )
        .filter("size > 1")
        .groupBy("size", "first", "members")
        .agg(F.min("cell").alias("cell"))
        .drop("members")
    )


def _tiles(
    members: DataFrame, points: DataFrame, cells: DataFrame, tile_vectors: int
) -> DataFrame:
    """Split each cell's vectors into blocks and replicate each block to its tiles (block pairs).

    Dense core blocks are numbered last and are never paired with each other.
    """
    n_non_core_blocks, n_core_blocks = (
        f"ceil(({n}) / {tile_vectors})" for n in ("size - core_size", "core_size")
    )
    block = f"if(in_core, {n_non_core_blocks} + pmod(xxhash64(node), {n_core_blocks}), pmod(xxhash64(node), {n_non_core_blocks}))"
    n_paired_blocks = (
        f"if(in_core, {n_non_core_blocks}, {n_non_core_blocks} + {n_core_blocks})"
    )
    block_assignments = members.groupBy("node").agg(
        *to_aliased_columns(
            wanted=f"collect_list(struct(cell, {block} AS block, {n_paired_blocks} AS partners))",
            crowd="if(min(cell) < 0, min(cell), node)",
        )
    )
    return (
        block_assignments.join(cells.hint("merge"), "node")
        .join(points.hint("merge"), "node")
        .selectExpr(
            "node", "scope", "copies", "embedding", "cells", "crowd", "inline(wanted)"
        )
        .filter("partners > 0")
        .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partners", "partner")
    )


def _compare_tile(tile: pa.Table, tables: int, min_cosine: float) -> Columns:
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, blocks, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    unit_vectors = to_unit_vectors(tile)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if cell >= 0:
        group_ids = tile["crowd"].to_numpy()
        is_similar &= group_ids[left, None] != group_ids[right]
    left_matches, right_matches = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    src = left[left_matches]
    dst = right[right_matches]

    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), tables, -1)
    for table in range((cell >> TABLE_SHIFT) + 1):
        src_cells = cells[src, table, :, None]
        dst_cells = cells[dst, table, None, :]
        is_new_pair = ~((src_cells == dst_cells) & (src_cells < cell)).any(axis=(1, 2))
        src, dst = src[is_new_pair], dst[is_new_pair]

    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[find_component_roots(src, dst, len(tile))]
    has_links = n_links > 0
    return nodes[has_links], n_links[has_links].astype(np.int64), roots[has_links]


def _summarize_components(points: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` by ``key`` for points with a link or a duplicate."""
    link_counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        found.selectExpr("node AS a", "root AS b").distinct()
    )
    linked_points = checkpoint_and_free_shuffles(
        points.join(link_counts.join(components, "node"), "node", "left")
        .selectExpr(
            "key",
            "first_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS root",
        )
        .filter("n_links > 0")
    )
    component_ids = linked_points.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_points, component_ids, ["root"], "key").select(
        "key", "n_links", "component_id"
    )
