"""Naive reference implementation of connected components."""

import numpy as np


def min_id_per_component(adjacency, ids):
    """Return the smallest id in each node's component, given a boolean adjacency matrix.

    Null ids sort last.
    """
    labels = np.array([np.inf if node_id is None else node_id for node_id in ids])
    while (
        (new_labels := np.minimum(labels, np.where(adjacency, labels, np.inf).min(1)))
        < labels
    ).any():
        labels = new_labels
    return [None if np.isinf(label) else int(label) for label in labels]
