"""16-byte sign random projection (SimHash) sketches for cheaply pruning dissimilar vector pairs.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a given
bit with probability angle / pi (Charikar, 2002), so their Hamming distance is binomial.
"""

import math
from itertools import accumulate

import numpy as np

SKETCH_BITS = 128

_SEED = 7


def sign_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return the sketch of each row, with its bits packed into signed 64-bit integers."""
    hyperplanes = np.random.default_rng(_SEED).normal(
        size=(vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of Hamming distances between the sketches in `left` and `right`."""
    column_pairs = zip(left.view(np.uint64).T, right.view(np.uint64).T)
    return sum(
        np.bitwise_count(left_bits[:, None] ^ right_bits)
        for left_bits, right_bits in column_pairs
    )


def max_hamming_distance(min_cosine: float, miss_rate: float) -> int:
    """Return the smallest distance exceeded by at most `miss_rate` of the pairs at `min_cosine`."""
    flip_prob = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS + 1)
    ]
    return SKETCH_BITS - sum(
        tail_prob <= miss_rate for tail_prob in accumulate(reversed(pmf))
    )
