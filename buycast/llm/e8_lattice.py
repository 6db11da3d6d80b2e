"""Locality-sensitive hashing of unit vectors with the E8 lattice.

E8 consists of the 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are much closer to spherical than cubes, so at the same volume
they separate fewer close pairs (Jégou et al., "Query-adaptive locality sensitive hashing", 2008).
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from buycast.llm.words import GOLDEN_RATIO_64

# The 240 offsets from a lattice point to its nearest neighbours.
E8_ROOT_VECTORS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

TABLE_SHIFT = 56
MAX_TABLES = 128


def find_nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis (Conway and Sloane, 1982)."""
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    integer_sq_dist, half_integer_sq_dist = (
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer_points, half_integer_points)
    )
    return np.where(
        integer_sq_dist <= half_integer_sq_dist, integer_points, half_integer_points
    )


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    max_error_mask = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + max_error_mask * parity * np.where(error >= 0, 1, -1)


@dataclass(frozen=True)
class LatticeHash:
    """A family of multi-probe LSH tables whose cells are tuples of E8 points.

    With the defaults, a pair at the threshold collides in one table with probability about 0.6, and
    is missed by all tables about once in 100,000 times. Closer pairs are missed even less often.

    Attributes:
        tables: Number of independent random projections.
        lattices: Groups of eight projected coordinates per table. More give fewer false positives.
        probes: Neighbouring cells that a vector is assigned to in each table besides its own.
        spread: Distance along a projected axis between a pair at the threshold, in lattice units.
    """

    tables: int = 12
    lattices: int = 4
    probes: int = 3
    spread: float = 0.09
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.tables <= MAX_TABLES:
            raise ValueError(f"tables must be from 1 to {MAX_TABLES}")

    def cells(
        self, unit_vectors: np.ndarray, scopes: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return cell ids of shape (vectors, tables, 1 + probes), increasing with the table index.

        Vectors with different ``scopes`` get unrelated ids.
        """
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.lattices, 8)
        scale = self.spread / math.sqrt(max(2 - 2 * min_cosine, 1e-9))
        projection = scale * rng.standard_normal(
            (unit_vectors.shape[1], math.prod(shape))
        )
        points = (unit_vectors @ projection).reshape(-1, *shape) + rng.uniform(
            0, 2, shape
        )
        lattice_points = find_nearest_lattice_point(points)

        # Codes are linear in the coordinates, so a neighbour's is the base code plus a root's code.
        weights = rng.integers(1 << 63, size=shape)
        base_codes = ((2 * lattice_points).astype(np.int64) * weights).sum(
            axis=(2, 3)
        ) + scopes[:, None]
        root_codes = (weights @ (2 * E8_ROOT_VECTORS).astype(np.int64).T).reshape(
            1, self.tables, -1
        )
        probe_costs = (
            (lattice_points - points).reshape(-1, 8) @ E8_ROOT_VECTORS.T
        ).reshape(len(unit_vectors), self.tables, -1)
        probe_indices = np.argpartition(probe_costs, self.probes, axis=2)[
            :, :, : self.probes
        ]
        offsets = np.pad(
            np.take_along_axis(root_codes, probe_indices, axis=2),
            [(0, 0), (0, 0), (1, 0)],
        )

        codes = (base_codes[:, :, None] + offsets).view(
            np.uint64
        ) * GOLDEN_RATIO_64 >> (64 - TABLE_SHIFT)
        return codes.view(np.int64) | (np.arange(self.tables) << TABLE_SHIFT)[:, None]
