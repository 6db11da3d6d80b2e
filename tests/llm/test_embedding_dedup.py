import math

import numpy as np
import pytest

from buycast.llm import embedding_dedup
from buycast.llm.e8_lattice import (
    E8_ROOT_VECTORS,
    LatticeHash,
    find_nearest_lattice_point,
)
from buycast.llm.embedding_dedup import cluster_embeddings
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    find_connected_components,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)


def make_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    return with_conflicting_columns(df).repartition(3)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    decoded = find_nearest_lattice_point(points)

    assert len(E8_ROOT_VECTORS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all()
    assert ((decoded % 1 == 0).all(axis=1) | (decoded % 1 == 0.5).all(axis=1)).all()
    min_neighbour_distances = np.linalg.norm(
        (points - decoded)[:, None] - E8_ROOT_VECTORS, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - decoded, axis=1) <= min_neighbour_distances).all()


@pytest.mark.parametrize("dimensions", [16, 64, 768])
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(dimensions):
    rng = np.random.default_rng(1)
    anchors, unrelated = l2_normalize(rng.normal(size=(2, 1000, dimensions)))
    orthogonal = l2_normalize(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    similar = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal

    def compute_collision_rate(a, b):
        cells_a, cells_b = (
            LatticeHash().cells(x, np.zeros(1000, np.int64), 0.98) for x in (a, b)
        )
        return (
            (cells_a[..., :, None] == cells_b[..., None, :]).any(axis=(1, 2, 3)).mean()
        )

    assert compute_collision_rate(anchors, similar) >= 0.999
    assert compute_collision_rate(anchors, unrelated) <= 0.005


@pytest.mark.parametrize(
    ("tile_vectors", "noises"),
    [(512, [0.024]), (16, [0.024]), (8, [0.002, 0.015, 0.03])],
)
def test_degrees_and_clusters_match_all_pairs_comparison(spark, tile_vectors, noises):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(40, 32)))
    centre_indices = np.concatenate([np.zeros(70, int), rng.integers(40, size=130)])
    embeddings = centres[centre_indices] + rng.normal(size=(200, 32)) * rng.choice(
        noises, (200, 1)
    )
    embeddings *= rng.uniform(1, 9, (200, 1))
    embeddings = np.vstack([embeddings, embeddings[:20], embeddings[:5]]).astype(
        np.float32
    )
    labels = (rng.random(len(embeddings)) < 0.2).astype(int)
    ids = rng.permutation(len(embeddings)).tolist()

    unit_vectors = l2_normalize(embeddings.astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    degrees = zip(ids, adjacency.sum(axis=1).tolist(), strict=True)
    expected = [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in degrees
    ]

    vectors_df = make_vectors_df(
        spark, zip(ids, embeddings.tolist(), labels.tolist(), strict=True)
    )
    assert collect_sorted(
        cluster_embeddings(vectors_df, tile_vectors=tile_vectors)
    ) == sort_rows(expected)


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        hot_cell_row_counts.append(tiles_df.filter("cell < 0").count())
        return tiles_df

    original_tiles = embedding_dedup._tiles
    hot_cell_row_counts = []
    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    rng = np.random.default_rng(3)
    embeddings = l2_normalize(rng.normal(size=16)) + rng.normal(
        scale=0.002, size=(3000, 16)
    )

    result_df = cluster_embeddings(
        make_vectors_df(spark, ((n, v, 1) for n, v in enumerate(embeddings.tolist())))
    )

    assert collect_sorted(result_df) == sort_rows(
        (n, 2999, 0, n == 0) for n in range(3000)
    )
    assert hot_cell_row_counts == [0]


def test_invalid_or_incomparable_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [
        (2 * n + copy, vector, 1)
        for n, vector in enumerate(invalid_vectors)
        for copy in (0, 1)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        *[(30, [1.0, 2.0], 1)] * 2,
        (31, [1e-30, 2e-30], 1),
        (32, [1e30, 2e30], 1),
    ]

    result_df = cluster_embeddings(
        make_vectors_df(spark, [*singletons, *duplicates, (None, [1.0, 2.0], 1)])
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    expected += [(vec_id, 2, 30, vec_id == 30) for vec_id, _, _ in duplicates]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_vectors_df(spark, [])).collect() == []
