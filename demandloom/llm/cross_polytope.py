"""Multiprobe cross-polytope LSH for cosine similarity (Andoni et al., 2015).

Each hash rotates a vector and returns the nearest signed axis. The rotation is approximated by
three rounds of random sign flips and a fast Hadamard transform. A table's bucket key concatenates
several such hashes. Besides its primary bucket, a vector probes the buckets next most likely to
contain a near neighbour.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_ROUNDS = 3
# Below this width, Hadamard rounds produce too few distinct rotations and there are too few axes.
_MIN_WIDTH = 32
_VALUES_PER_STEP = 2**16
_TRIAL_PAIRS = 4_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to columns whose length is a power of two."""
    for _ in range(len(columns).bit_length() - 1):
        even, odd = columns[0::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns


def padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index with `tables` tables, each using `hashes` hashes and `probes` probes."""

    tables: int
    hashes: int
    probes: int = 4
    seed: int = 42

    @classmethod
    def tuned(
        cls, n_vectors: int, dimensions: int, min_cosine: float, recall: float
    ) -> "CrossPolytopeIndex":
        """Build an index with several buckets per vector that achieves `recall` at `min_cosine`.

        The per-table collision probability is estimated from random pairs at exactly `min_cosine`.
        Recall is higher for more similar pairs.
        """
        width = padded_width(dimensions)
        trial_index = cls(1, math.ceil(math.log(16 * max(n_vectors, 1), 2 * width)))
        left, orthogonal = np.random.default_rng(trial_index.seed).normal(
            size=(2, _TRIAL_PAIRS, width)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * np.vecdot(left, orthogonal)[:, None]
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        collided, _ = find_probe_collisions(
            trial_index.buckets(left)[:, 0], trial_index.buckets(right)[:, 0]
        )
        collision_rate = (collided.sum() + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            trial_index,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_rate)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs of shape (vectors, tables, probes), with the primary bucket first."""
        width = padded_width(vectors.shape[1])
        signs_shape = (_ROTATION_ROUNDS, width, self.hashes, 1)
        chunk_size = max(1, _VALUES_PER_STEP // (width * self.hashes))
        bucket_ids = np.empty((len(vectors), self.tables, self.probes), np.int64)
        for table in range(self.tables):
            signs = np.random.default_rng([self.seed, table]).choice(
                np.float32([-1, 1]), signs_shape
            )
            for start in range(0, len(vectors), chunk_size):
                chunk = vectors[start : start + chunk_size]
                rotated = np.zeros((width, 1, len(chunk)), np.float32)
                rotated[: chunk.shape[1], 0] = chunk.T
                for sign_flips in signs:
                    rotated = hadamard_transform(rotated * sign_flips)
                codes = self._probes(np.ascontiguousarray(rotated.T))
                bucket_ids[start : start + chunk_size, table] = (
                    codes * self.tables + table
                )
        return bucket_ids

    def _probes(self, rotated: np.ndarray) -> np.ndarray:
        """Return the lowest-cost combined hash codes.

        An axis's cost is the squared gap between its magnitude and the largest magnitude.
        """
        n_vectors, _, width = rotated.shape
        axes = np.argsort(-np.abs(rotated))[..., : self.probes]
        values = np.take_along_axis(rotated, axes, axis=2)
        vertices = 2 * axes + (values < 0)
        axis_costs = (np.abs(values[..., :1]) - np.abs(values)) ** 2
        codes = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1))
        for vertex, axis_cost in zip(
            vertices.swapaxes(0, 1), axis_costs.swapaxes(0, 1)
        ):
            codes = (2 * width * codes[:, :, None] + vertex[:, None]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + axis_cost[:, None]).reshape(n_vectors, -1)
            top_k = np.argsort(costs, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, top_k, 1)
            costs = np.take_along_axis(costs, top_k, 1)
        return codes


def find_probe_collisions(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a collision mask and the lowest colliding bucket ID for vector pairs in one table.

    A pair collides if either vector probes the other's primary bucket.
    """
    collides_in_left = (right == left[:, :1]).any(axis=1)
    collides_in_right = (left == right[:, :1]).any(axis=1)
    use_left = collides_in_left & (~collides_in_right | (left[:, 0] < right[:, 0]))
    return collides_in_left | collides_in_right, np.where(
        use_left, left[:, 0], right[:, 0]
    )
