"""Locality-sensitive hashing (LSH) onto the E8 lattice, the best known quantiser in eight dimensions.

Decoding is from Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

import math
from itertools import product

import numpy as np

from wattledger.llm.arrays import hash_pairs

# The 240 offsets from a lattice point to its nearest neighbours.
NEIGHBOUR_STEPS = np.array(
    [step for step in product((-1, 0, 1), repeat=8) if sum(map(abs, step)) == 2]
    + [step for step in product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)
# Projections are scaled so that a pair at the threshold has this RMS difference per coordinate, in lattice units.
SPREAD = 0.16
_TRIALS = 4096
_VECTORS_PER_CHUNK = 64


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis.

    E8 consists of the integer points with an even sum, plus the same points shifted by 0.5 in every coordinate.
    """
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(is_integer_closer[..., None], integer, half_integer)


def cell_keys(points: np.ndarray, probes: int) -> np.ndarray:
    """Hash each row of 8-dimensional blocks to its primary cell key, followed by the keys of the nearest other cells.

    A cell is one lattice point per block. A neighbouring cell differs from it by one step in one block.
    """
    rows = np.arange(len(points))
    primary = nearest_points(points)
    probe_scores = ((points - primary).reshape(-1, 8) @ NEIGHBOUR_STEPS.T).reshape(
        len(points), -1
    )
    cells = np.repeat(primary[:, None], 1 + probes, axis=1)
    for probe in range(1, 1 + probes):
        best = probe_scores.argmax(axis=1)
        probe_scores[rows, best] = -np.inf
        block, step = np.divmod(best, len(NEIGHBOUR_STEPS))
        cells[rows, probe, block] += NEIGHBOUR_STEPS[step]
    coordinates = (
        (2 * cells)
        .astype(np.int64)
        .view(np.uint64)
        .reshape(len(points), 1 + probes, -1)
    )
    return coordinates @ hash_pairs(np.arange(1, coordinates.shape[-1] + 1), 0)


class LatticeHash:
    """Multi-probe LSH using an independent random projection and shift per table, sized for ``count`` unit vectors.

    Two vectors collide in a table if the primary cell of one is among the probes of the other. The number of blocks
    grows with ``count`` to keep collisions between unrelated vectors rare. The number of tables is chosen so that a
    pair at ``min_cosine`` collides with probability ``recall``. This probability depends only on the pair's distance,
    since a Gaussian projection of any difference vector is Gaussian.
    """

    def __init__(
        self,
        width: int,
        count: int,
        min_cosine: float,
        recall: float,
        probes: int = 2,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        scale = SPREAD / math.sqrt(max(2 - 2 * min_cosine, 1e-9))
        false_positive_rate = _estimate_collision_probability(
            rng, scale * math.sqrt(2), blocks=1, probes=0
        )
        self.blocks = max(
            1, math.ceil(math.log(10 * max(count, 1)) / -math.log(false_positive_rate))
        )
        self.tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(
                -_estimate_collision_probability(rng, SPREAD, self.blocks, probes)
            )
        )
        self.probes = probes
        self._projection = rng.normal(0, scale, (width, self.tables * self.blocks * 8))
        self._shift = rng.uniform(0, 2, self._projection.shape[1])

    def keys(self, unit_vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return hash keys indexed by vector, table and probe.

        The first probe is the vector's primary cell. Vectors in different groups never collide.
        """
        chunks = np.array_split(
            unit_vectors, len(unit_vectors) // _VECTORS_PER_CHUNK + 1
        )
        projected = (
            (chunk @ self._projection + self._shift).reshape(-1, self.blocks, 8)
            for chunk in chunks
        )
        keys = np.concatenate([cell_keys(chunk, self.probes) for chunk in projected])
        keys = keys.reshape(len(unit_vectors), self.tables, -1)
        return hash_pairs(
            keys, hash_pairs(groups[:, None, None], np.arange(self.tables)[:, None])
        ).view(np.int64)


def _estimate_collision_probability(
    rng: np.random.Generator, stddev: float, blocks: int, probes: int
) -> float:
    points = rng.uniform(0, 2, (_TRIALS, blocks, 8))
    collisions = (
        cell_keys(points, probes)
        == cell_keys(points + rng.normal(0, stddev, points.shape), 0)
    ).sum()
    return max(collisions, 1) / _TRIALS


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1)[..., None]
    return rounded + np.copysign(
        is_max_error * (rounded.sum(axis=-1, keepdims=True) % 2), error
    )
