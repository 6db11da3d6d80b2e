"""Skew handling for lattice cells that exceed one tile, as caused by large near-duplicate groups.

Such a group fills dozens of cells with almost the same vectors. Those cells are replaced by their
union, a *merged cell* with a negative id. The vectors within half the threshold angle of its
centroid form its *core*. By the triangle inequality, all core vectors link to each other, so their
links are counted in linear time. Only non-core vectors are compared against the whole merged cell.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from buycast.functions.columns import to_aliased_columns
from buycast.llm.components import connected_components
from buycast.llm.frames import checkpoint_and_free_shuffles
from buycast.llm.tasks import Columns, map_groups
from buycast.operators.skew import lookup_join

# Excludes from a core any pair that would exceed the threshold only through rounding error.
ROUNDING_MARGIN = 1e-9

_CELL_GROUP_KEY = ["cell", "scope"]


def to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return ``embedding`` as a float64 matrix of L2-normalized rows. Vector dimensions must match."""
    matrix = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Avoid overflow or underflow when squaring.
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def merge_overlapping_cells(members: DataFrame, tile_vectors: int) -> DataFrame:
    """Merge overlapping large cells, unless that would increase the number of candidate pairs.

    ``members`` has one row per ``node`` and ``cell``, with the cell's ``size`` and ``first`` node.
    Returns ``node``, ``cell`` and ``size``.
    """
    large_cells = members.filter(f"size > {tile_vectors}")
    components = connected_components(
        large_cells.selectExpr("node AS a", "first AS b").distinct()
    )
    with_components = checkpoint_and_free_shuffles(large_cells.join(components, "node"))
    mergeable = (
        with_components.groupBy("component_id")
        .agg(
            *to_aliased_columns(
                crowd_size="count(DISTINCT node)", pairs_apart="sum(double(size))"
            )
        )
        .filter("pow(crowd_size, 2) <= pairs_apart")
    )
    merged = lookup_join(
        with_components, mergeable, ["component_id"], spread_by="node"
    ).selectExpr(
        "node",
        "if(crowd_size IS NULL, cell, -1 - component_id) AS cell",
        "coalesce(crowd_size, size) AS size",
    )
    small_cells = members.filter(f"size <= {tile_vectors}").select(merged.columns)
    return checkpoint_and_free_shuffles(merged.distinct().union(small_cells))


def find_dense_cores(
    members: DataFrame, points: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Return each core ``node`` with its ``cell``, ``n_links`` within the core, and the core's ``root``.

    The centroid is the mean direction of one block of the merged cell. The choice of centroid
    affects performance only.
    """
    block_expr = f"pmod(xxhash64(node), ceil(size / {tile_vectors})) AS block"
    merged_members = checkpoint_and_free_shuffles(
        members.filter("cell < 0")
        .join(points.hint("merge"), "node")
        .selectExpr(*_CELL_GROUP_KEY, block_expr, "node", "copies", "embedding")
    )
    centroids = map_groups(
        merged_members.filter("block = 0"),
        _CELL_GROUP_KEY,
        _compute_centroid,
        "cell long, scope long, centre array<double>",
    )
    cores = checkpoint_and_free_shuffles(
        map_groups(
            lookup_join(merged_members, centroids, _CELL_GROUP_KEY, "node", "inner"),
            [*_CELL_GROUP_KEY, "block"],
            partial(
                _select_near_centroid,
                min_cosine=math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN,
            ),
            "cell long, scope long, node long, copies long",
        )
    )
    totals = cores.groupBy(*_CELL_GROUP_KEY).agg(
        *to_aliased_columns(root="min(node)", in_all="sum(copies)")
    )
    return lookup_join(cores, totals, _CELL_GROUP_KEY, spread_by="node").selectExpr(
        "cell", "node", "in_all - copies AS n_links", "root"
    )


def _compute_centroid(block: pa.Table) -> Columns:
    return *([block[name][0].as_py()] for name in _CELL_GROUP_KEY), [
        to_unit_vectors(block).mean(axis=0)
    ]


def _select_near_centroid(block: pa.Table, min_cosine: float) -> Columns:
    centroid = block["centre"][0].values.to_numpy()
    is_near = to_unit_vectors(block) @ centroid > min_cosine * np.linalg.norm(centroid)
    return [
        block[name].to_numpy()[is_near] for name in (*_CELL_GROUP_KEY, "node", "copies")
    ]
