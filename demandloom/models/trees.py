"""Evaluating a tree ensemble on one batch of rows, inside a task.

A batch is a matrix with one row per feature: NaN for a null, and for a categorical feature the
value's place in the model's vocabulary, or -1 if no split names it.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
from numpy.polynomial.legendre import leggauss

# Up to this many features on a path, contributions are tabulated for every way a row can meet it.
_MAX_TABULATED_FEATURES = 8
_SHORT_PATH_QUADRATURE = leggauss(_MAX_TABULATED_FEATURES // 2)

# This many decisions and a row number fit one 64-bit key.
_DECISIONS_PER_KEY = 32


@dataclass(eq=False)
class Leaf:
    value: float
    cover: int


@dataclass(eq=False)
class Split:
    """A test of a `threshold`, or of `left_categories`: a flag per place, the last for place -1."""

    feature: int
    threshold: float
    left_categories: np.ndarray | None
    null_goes_left: bool
    left: "Split | Leaf"
    right: "Split | Leaf"
    cover: int

    def sends_left(self, batch: np.ndarray) -> np.ndarray:
        values = batch[self.feature]
        if self.left_categories is not None:
            is_null = np.isnan(values)
            listed = self.left_categories[np.where(is_null, -1, values).astype(np.intp)]
            return listed | (is_null & self.null_goes_left)
        # Every comparison with NaN is false.
        return (
            ~(values > self.threshold)
            if self.null_goes_left
            else values <= self.threshold
        )


def predict_tree(node: Split | Leaf, batch: np.ndarray) -> np.ndarray | float:
    """The value of the leaf that each row reaches."""
    values: list[float] = []
    places = assign_leaf_indices(node, batch, values)
    return np.array(values).take(places, mode="clip")


def assign_leaf_indices(
    node: Split | Leaf, batch: np.ndarray, values: list[float]
) -> np.ndarray:
    """Append the node's leaves to `values`, and return the place there of each row's leaf."""
    if isinstance(node, Leaf):
        values.append(node.value)
        return np.array(len(values) - 1, np.min_scalar_type(len(values)))
    left = assign_leaf_indices(node.left, batch, values)
    right = assign_leaf_indices(node.right, batch, values)
    # Arithmetic on small whole numbers is several times quicker than choosing between doubles.
    return right - (right - left) * node.sends_left(batch).view(np.uint8)


def expected_tree_output(node: Split | Leaf) -> float:
    """The tree's output averaged over its training rows."""
    if isinstance(node, Leaf):
        return node.value
    return (
        sum(
            child.cover * expected_tree_output(child)
            for child in (node.left, node.right)
        )
        / node.cover
    )


def compute_path_shapley_values(
    follows: np.ndarray, cover_shares: np.ndarray
) -> np.ndarray:
    """Each path feature's Shapley value for a leaf worth 1, per column of `follows`.

    The leaf's weight is a product over the path's features: whether the row follows the path
    there if the feature is known, else the share of the training rows that did. A Shapley value
    is the integral of that product's derivative as all features go from unknown to known together
    (Owen, "Multilinear extensions of games", 1972). The integrand is a polynomial, so Gaussian
    quadrature is exact.
    """
    is_short = len(cover_shares) <= _MAX_TABULATED_FEATURES
    nodes, weights = (
        _SHORT_PATH_QUADRATURE if is_short else leggauss((len(cover_shares) + 1) // 2)
    )
    gain = follows - cover_shares[:, None]
    integral = np.zeros_like(gain)
    for known, weight in zip((nodes + 1) / 2, weights / 2):
        factors = cover_shares[:, None] + known * gain
        integral += weight * factors.prod(axis=0) / factors
    return gain * integral


@dataclass
class Forest:
    trees: list[Split | Leaf]

    @property
    def base_value(self) -> float:
        return float(sum(expected_tree_output(tree) for tree in self.trees))

    def predict(self, batch: np.ndarray) -> np.ndarray:
        return sum(
            (predict_tree(tree, batch) for tree in self.trees), np.zeros(batch.shape[1])
        )

    def predict_by_stage(self, batch: np.ndarray) -> np.ndarray:
        """Row k holds the predictions of the first k + 1 trees."""
        outputs = np.empty((len(self.trees), batch.shape[1]))
        for output, tree in zip(outputs, self.trees):
            output[:] = predict_tree(tree, batch)
        return outputs.cumsum(axis=0)

    def contributions(self, batch: np.ndarray) -> np.ndarray:
        """Exact path-dependent Shapley values, in the shape of the batch."""
        result = np.zeros_like(batch)
        for tree in self.trees:
            kind_of_row, examples = _group_rows_by_decisions(tree, batch)
            by_feature = defaultdict(float)
            for leaf, path in _iter_leaf_paths(tree, examples, {}):
                for feature, values in zip(path, self._leaf_contributions(leaf, path)):
                    by_feature[feature] += values
            for feature, values in by_feature.items():
                result[feature] += values[kind_of_row]
        return result

    @cached_property
    def _tables(self) -> dict[Leaf, np.ndarray]:
        return {}

    def _leaf_contributions(self, leaf: Leaf, path: "_Path") -> np.ndarray:
        follows, cover_shares = map(np.array, zip(*path.values()))
        if len(path) > _MAX_TABULATED_FEATURES:
            return leaf.value * compute_path_shapley_values(follows, cover_shares)
        bits = np.arange(len(path), dtype=np.uint8)[:, None]
        if leaf not in self._tables:
            every_way = (np.arange(2 ** len(path)) >> bits) & 1
            self._tables[leaf] = leaf.value * compute_path_shapley_values(
                every_way, cover_shares
            )
        ways = (follows.view(np.uint8) * (1 << bits)).sum(axis=0, dtype=np.uint8)
        return self._tables[leaf].take(ways, axis=1)


def _collect_splits(node: Split | Leaf) -> list[Split]:
    return (
        []
        if isinstance(node, Leaf)
        else [node, *_collect_splits(node.left), *_collect_splits(node.right)]
    )


def _group_rows_by_decisions(
    tree: Split | Leaf, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's kind, and a batch with one row of each. A tree's splits treat a kind alike."""
    kinds = np.zeros(batch.shape[1], dtype=np.intp)
    for splits in batched(_collect_splits(tree), _DECISIONS_PER_KEY):
        for eight in batched(splits, 8):
            byte = np.zeros(len(kinds), np.uint8)
            for split in eight:
                byte += byte + split.sends_left(batch).view(np.uint8)
            kinds = 256 * kinds + byte
        kinds, _ = pd.factorize(kinds)
    examples = np.empty(kinds.max() + 1, dtype=np.intp)
    examples[kinds] = np.arange(len(kinds))
    return kinds, batch.take(examples, axis=1)


# Per feature on a path: which rows pass all of its splits, and the share of training rows that did.
_Path = dict[int, tuple[np.ndarray, float]]


def _iter_leaf_paths(
    node: Split | Leaf, batch: np.ndarray, path: _Path
) -> Iterator[tuple[Leaf, _Path]]:
    if isinstance(node, Leaf):
        if path:
            yield node, path
        return
    follows, share = path.get(node.feature, (True, 1.0))
    goes_left = node.sends_left(batch)
    for child, goes_there in ((node.left, goes_left), (node.right, ~goes_left)):
        step = (follows & goes_there, share * child.cover / node.cover)
        yield from _iter_leaf_paths(child, batch, path | {node.feature: step})
