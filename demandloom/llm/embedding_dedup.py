"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first. Most bucket collisions are false positives, so candidates
are prefiltered with compact sign sketches and full vectors are shuffled only to tiles where they
may have a match. A pair can collide in many buckets but is counted only in the first, which is
derived from the vectors' bucket lists. Tasks therefore emit one count and one edge per vector, and
the pairs of a dense cluster are never materialized as a table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.arrow_batches import matrix_to_list_column, map_arrow_batches
from demandloom.llm.buckets import find_close_pairs, compare_tiles, assign_tiles
from demandloom.llm.components import spanning_forest_edges, with_connected_components
from demandloom.llm.cross_polytope import CrossPolytopeIndex, find_probe_collisions
from demandloom.llm.sign_sketches import (
    pairwise_hamming_distances,
    max_hamming_distance,
    sign_sketches,
)
from demandloom.llm.skew import salted_join
from demandloom.scratch import checkpoint_to_shared_storage

# Allowed false negative rate of the sketch prefilter for pairs exactly at the cosine threshold.
SKETCH_MISS_RATE = 1e-6


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    slice_size: int = 512,
) -> DataFrame:
    """Cluster embeddings into connected components by cosine similarity.

    Returns one row per vector with `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked only if their double-precision cosine similarity is at least
    `min_cosine`. The index is tuned to achieve `recall` for pairs exactly at that threshold.
    `n_links` is the number of direct neighbors, `component_id` is the smallest id in the connected
    component, and `kept` is true for that id.

    An `embedding` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked, and neither are vectors of different lengths. Duplicate rows are linked to each other
    and each gets an output row. Null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    input_df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    if input_df.schema[1].dataType.simpleString() != "array<float>":
        input_df = input_df.withColumn(
            "embedding", F.col("embedding").cast("array<double>")
        )
    valid_df = input_df.filter(_is_finite_nonzero()).withColumn(
        "digest", _embedding_digest()
    )
    vectors = checkpoint_to_shared_storage(
        valid_df.groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("label"), F.count("*").alias("count"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_vectors, dimensions = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    index = CrossPolytopeIndex.tuned(n_vectors, dimensions or 1, min_cosine, recall)
    edges = checkpoint_to_shared_storage(
        _find_verified_edges(vectors, index, dimensions or 1, min_cosine, slice_size)
    )

    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    nodes = vectors.drop("embedding").join(degrees, "node", "left")
    components = checkpoint_to_shared_storage(with_connected_components(nodes, edges))
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("count") - 1).alias("n_links")
    clustered_df = salted_join(valid_df, components, "digest", salt=["vec_id"]).select(
        "vec_id", n_links, F.col("component").alias("component_id")
    )
    invalid_df = input_df.filter(~_is_finite_nonzero()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return clustered_df.union(invalid_df).withColumn(
        "kept", F.equal_null("vec_id", "component_id")
    )


def _is_finite_nonzero() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding, used as a join key to avoid shuffling the vector."""
    return F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("low", "high"))
    )


def _to_scaled_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaled by powers of two so squaring cannot overflow."""
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _find_verified_edges(
    vectors: DataFrame,
    index: CrossPolytopeIndex,
    width: int,
    min_cosine: float,
    slice_size: int,
) -> DataFrame:
    """Return edges (`a`, `b`) spanning all similar pairs, with partial `n_links` counts for `a`."""

    def hash_vectors(batch: pa.RecordBatch) -> list[pa.Array]:
        matrix = _to_scaled_matrix(batch["embedding"], width)
        buckets = index.buckets(matrix).reshape(len(batch), -1)
        return [
            matrix_to_list_column(buckets),
            matrix_to_list_column(sign_sketches(matrix)),
        ]

    def verify_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes, counts, bucket = (
            tiles[name].to_numpy() for name in ("node", "count", "bucket")
        )
        lengths = tiles["embedding"].value_lengths().to_numpy()
        probes = (
            tiles["buckets"].flatten().to_numpy().reshape(len(tiles), index.tables, -1)
        )
        matrix = _to_scaled_matrix(tiles["embedding"], width)
        norms = np.linalg.norm(matrix, axis=1)

        def are_close(left_rows: slice, right_rows: slice) -> np.ndarray:
            dot_products = matrix[left_rows] @ matrix[right_rows].T
            return (
                dot_products / (norms[left_rows, None] * norms[right_rows])
                >= min_cosine
            )

        for left, right in find_close_pairs(tiles, are_close):
            pair_mask = _first_collision_bucket(probes, left, right) == bucket[left]
            pair_mask &= lengths[left] == lengths[right]
            left, right = left[pair_mask], right[pair_mask]
            members, roots = spanning_forest_edges(nodes[left], nodes[right])
            endpoints = np.searchsorted(members, nodes[np.concatenate([left, right])])
            n_links = np.bincount(
                endpoints, counts[np.concatenate([right, left])]
            ).astype(np.int64)
            yield pa.record_batch({"a": members, "b": roots, "n_links": n_links})

    hashed_df = checkpoint_to_shared_storage(
        map_arrow_batches(
            vectors,
            hash_vectors,
            inputs=["embedding"],
            keep=["node", "count", "embedding"],
            adds="buckets array<bigint>, sketch array<bigint>",
        )
    )
    bucket_entries = hashed_df.select(
        "node", F.posexplode("buckets").alias("probe", "bucket")
    ).withColumn("resident", F.col("probe") % index.probes == 0)
    tile_members = assign_tiles(bucket_entries, slice_size)
    candidates = _prefilter_by_sketch(
        tile_members, hashed_df.select("node", "sketch"), min_cosine
    )
    candidate_vectors = candidates.join(hashed_df.drop("sketch"), "node")
    return compare_tiles(
        candidate_vectors, verify_candidates, "a bigint, b bigint, n_links bigint"
    )


def _prefilter_by_sketch(
    members: DataFrame, sketches: DataFrame, min_cosine: float
) -> DataFrame:
    """Keep members whose sketch is within the Hamming threshold of another in the same tile."""
    max_distance = max_hamming_distance(min_cosine, SKETCH_MISS_RATE)
    columns = members.columns

    def filter_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bits = tiles["sketch"].flatten().to_numpy().reshape(len(tiles), -1)
        has_match = np.zeros(len(tiles), bool)

        def are_close(left_rows: slice, right_rows: slice) -> np.ndarray:
            return (
                pairwise_hamming_distances(bits[left_rows], bits[right_rows])
                <= max_distance
            )

        for left, right in find_close_pairs(tiles, are_close):
            has_match[left] = has_match[right] = True
        yield tiles.select(columns).filter(has_match)

    return compare_tiles(
        members.join(sketches, "node"), filter_candidates, members.schema.simpleString()
    )


def _first_collision_bucket(
    probes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's first collision bucket, or -1 if neither probes the other's bucket."""
    buckets = np.full(len(left), -1)
    unresolved = np.arange(len(left))
    for table in probes.swapaxes(0, 1):
        collided, bucket = find_probe_collisions(
            table[left[unresolved]], table[right[unresolved]]
        )
        buckets[unresolved[collided]] = bucket[collided]
        unresolved = unresolved[~collided]
    return buckets
