"""Distributed connected components, without collecting the edges or any single component."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.skew import salted_join
from demandloom.scratch import checkpoint_to_shared_storage
from demandloom.sources.outputs import resolve_output_folder


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one (node, root) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src][roots_differ]
        dst = root[dst][roots_differ]
    return nodes, nodes[root]


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `component` column: the minimum `label` reachable from each `node` via `a`-`b` edges.

    Each iteration maps every node to the minimum of itself and its neighbours and contracts the
    edges, until none remain. Nodes are ordered by hash, so a path shrinks by a constant factor per
    iteration regardless of node IDs. All steps use partial aggregates and salted or one-to-one
    joins.
    """
    # Unlike checkpoints, tables have known sizes, so plan estimates don't compound per iteration.
    scratch_folder = resolve_output_folder(nodes_df.sparkSession, "components", None)
    # xxhash64 is collision-free for a single integer input.
    edges_df = edges_df.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    row_count = F.count("*").alias("count")
    parent_dfs = []
    for iteration in count():
        canonical_df = edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges_df = checkpoint_to_shared_storage(
            canonical_df.filter(F.col("a") != F.col("b")).distinct()
        )
        if parent_dfs and edges_df.isEmpty():
            break
        endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("_from"), "a")
        min_neighbours_df = endpoints_df.groupBy("_from").agg(
            F.min("a").alias("_to"), row_count
        )
        parent_df = scratch_folder.write(f"moves-{iteration}", min_neighbours_df)
        parent_dfs.append(parent_df.drop("count"))
        for endpoint in ("a", "b"):
            joined_df = salted_join(
                edges_df,
                parent_df.withColumnRenamed("_from", endpoint),
                endpoint,
                salt=["a", "b"],
            )
            edges_df = joined_df.drop(endpoint, "count").withColumnRenamed(
                "_to", endpoint
            )

    roots_df = parent_dfs.pop()
    while parent_dfs:
        parent_df = parent_dfs.pop()
        parent_roots_df = (
            parent_df.groupBy("_to")
            .agg(row_count)
            .join(roots_df.toDF("_to", "_root"), "_to", "left")
        )
        root_lookup_df = scratch_folder.write(
            f"targets-{len(parent_dfs)}", parent_roots_df
        )
        resolved_df = salted_join(parent_df, root_lookup_df, "_to", salt=["_from"])
        roots_df = resolved_df.select("_from", F.coalesce("_root", "_to").alias("_to"))
    hashed_df = nodes_df.withColumn("_from", F.xxhash64("node"))
    connected_df = checkpoint_to_shared_storage(
        hashed_df.select("_from", "label").join(roots_df, "_from")
    )
    min_labels_df = connected_df.groupBy("_to").agg(
        F.min("label").alias("component"), row_count
    )
    labelled_df = salted_join(
        connected_df, checkpoint_to_shared_storage(min_labels_df), "_to", salt=["_from"]
    )
    return (
        hashed_df.join(labelled_df.select("_from", "component"), "_from", "left")
        .withColumn("component", F.coalesce("component", "label"))
        .drop("_from")
    )
