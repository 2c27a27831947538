import numpy as np
import pytest

from demandloom.models.trees import Leaf, Split, assign_leaf_indices, predict_tree


def make_bisection_tree(start, end):
    """Build a balanced tree with one leaf per integer i in [start, end), predicting i / 2."""
    if end - start == 1:
        return Leaf(start / 2, 1)
    middle = (start + end) // 2
    return Split(
        0,
        middle - 1,
        None,
        True,
        make_bisection_tree(start, middle),
        make_bisection_tree(middle, end),
        1,
    )


@pytest.mark.parametrize(("n_leaves", "n_bytes"), [(2, 1), (63, 1), (600, 2)])
def test_leaf_indices_use_smallest_dtype_and_predict_correctly(n_leaves, n_bytes):
    tree = make_bisection_tree(0, n_leaves)
    batch = np.arange(n_leaves, dtype=float)[None]
    assert assign_leaf_indices(tree, batch, []).itemsize == n_bytes
    assert np.array_equal(predict_tree(tree, batch), batch[0] / 2)
