"""Connected components of an edge list, computed by iterative randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from buycast.llm.frames import checkpoint_and_free_shuffles
from buycast.llm.tasks import Columns, map_partitions
from buycast.operators.skew import lookup_join

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in edges (a, b) with ``component_id``, its smallest reachable node.

    Each iteration draws a new random ordering and assigns every node to the first member of its
    neighbourhood. Each resulting cluster is contracted to one node with its smallest member's id.
    This removes a constant fraction of the nodes regardless of topology, so chains need a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). High-degree nodes are pre-aggregated before each shuffle and salted in each
    join. Once at most ``max_edges_per_task`` edges remain, a single task processes them.
    Self-loops are ignored.
    """
    edges_df = checkpoint_and_free_shuffles(edges_df.select("a", "b").filter("a != b"))
    cluster_mappings: list[DataFrame] = []
    while edges_df.count() > max_edges_per_task:
        cluster_mappings.append(
            checkpoint_and_free_shuffles(
                _assign_clusters(edges_df, seed=len(cluster_mappings))
            )
        )
        edges_df = _contract_edges(edges_df, cluster_mappings[-1])

    labels_df = map_partitions(
        edges_df.coalesce(1),
        _label_remaining_components,
        "node long, component_id long",
    )
    for clusters_df in reversed(cluster_mappings):
        cluster_labels_df = labels_df.withColumnRenamed("node", "cluster")
        labels_df = lookup_join(
            clusters_df, cluster_labels_df, ["cluster"], spread_by="node"
        ).select("node", coalesce("component_id", "cluster").alias("component_id"))
    return labels_df


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via edges (a, b) from each node 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
    return parent


def _assign_clusters(edges_df: DataFrame, seed: int) -> DataFrame:
    neighbours_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    sort_key_template = (
        "named_struct('order', xxhash64({seed}, {node}), 'centre', {node})"
    )
    node_key, neighbour_key = (
        sort_key_template.format(seed=seed, node=column) for column in ("node", "other")
    )
    centres_df = checkpoint_and_free_shuffles(
        neighbours_df.groupBy("node").agg(
            expr(f"min(least({node_key}, {neighbour_key})).centre AS centre")
        )
    )
    cluster_ids_df = centres_df.groupBy("centre").agg(F.min("node").alias("cluster"))
    return lookup_join(centres_df, cluster_ids_df, ["centre"], spread_by="node").select(
        "node", "cluster"
    )


def _contract_edges(edges_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    cluster_lookup_df = clusters_df.withColumnRenamed("node", "a")
    reversed_df = lookup_join(edges_df, cluster_lookup_df, ["a"], "b").selectExpr(
        "b AS a", "cluster AS b"
    )
    contracted_df = lookup_join(
        checkpoint_and_free_shuffles(reversed_df), cluster_lookup_df, ["a"], "b"
    ).filter("cluster != b")
    return checkpoint_and_free_shuffles(
        contracted_df.selectExpr(
            "least(cluster, b) AS a", "greatest(cluster, b) AS b"
        ).distinct()
    )


def _label_remaining_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield nodes, nodes[
            find_component_roots(*node_indices.reshape(2, -1), len(nodes))
        ]
