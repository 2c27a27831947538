import numpy as np
import pytest
from pyspark.sql import functions as F

from demandloom.arrow_batches import create_small_dataframe
from demandloom.llm import jobs
from demandloom.llm.cross_polytope import (
    CrossPolytopeIndex,
    hadamard_transform,
    find_probe_collisions,
)
from demandloom.llm.embedding_dedup import SKETCH_MISS_RATE, group_similar_embeddings
from demandloom.llm.sign_sketches import (
    pairwise_hamming_distances,
    max_hamming_distance,
    sign_sketches,
)
from tests.llm.corpus import sorted_tuples
from tests.llm.graphs import min_id_per_component

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly this cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * np.vecdot(vectors, orthogonal)[:, None]
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_produces_hadamard_matrix():
    matrix = hadamard_transform(np.eye(32))
    assert set(matrix.ravel()) == {-1, 1}
    assert (matrix @ matrix.T == 32 * np.eye(32)).all()


@pytest.mark.parametrize(
    "n_vectors, dimensions", [(1_000, 3), (50_000, 64), (10**10, 100)]
)
def test_recall_at_threshold_holds_across_index_sizes(n_vectors, dimensions):
    rng = np.random.default_rng(7)
    vectors = l2_normalise(rng.normal(size=(1500, dimensions)))
    index = CrossPolytopeIndex.tuned(
        n_vectors, dimensions, min_cosine=0.95, recall=0.999
    )
    left = index.buckets(vectors)
    right = index.buckets(rotate_to_cosine(vectors, 0.95, rng))
    collisions = np.array(
        [find_probe_collisions(left[:, i], right[:, i])[0] for i in range(index.tables)]
    )

    assert collisions.any(axis=0).mean() > 0.99
    assert collisions.mean() > 1.5 * (left[:, :, 0] == right[:, :, 0]).mean()


@pytest.mark.parametrize(
    "dimensions, cosine", [(2, 0.95), (3, 0.5), (64, 0.95), (768, 0.99)]
)
def test_sketch_filter_keeps_pairs_at_threshold(dimensions, cosine):
    rng = np.random.default_rng(3)
    vectors = l2_normalise(rng.normal(size=(2000, dimensions)))
    left = sign_sketches(vectors)
    right = sign_sketches(rotate_to_cosine(vectors, cosine, rng))
    max_distance = max_hamming_distance(cosine, SKETCH_MISS_RATE)
    assert pairwise_hamming_distances(left, right).diagonal().max() <= max_distance


def test_sketch_filter_rejects_unrelated_vectors():
    left, right = map(sign_sketches, np.random.default_rng(4).normal(size=(2, 500, 64)))
    assert (
        pairwise_hamming_distances(left, right)
        <= max_hamming_distance(0.95, SKETCH_MISS_RATE)
    ).mean() < 0.001
    assert max_hamming_distance(1.0, SKETCH_MISS_RATE) == 0


def test_finds_pairs_just_above_threshold_among_unrelated_vectors(spark):
    rng = np.random.default_rng(5)
    base = l2_normalise(rng.normal(size=(3000, 64)))
    vectors = np.concatenate([rotate_to_cosine(base[:1000], 0.9501, rng), base])
    embeddings = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    linked = group_similar_embeddings(embeddings).where("n_links > 0").collect()

    assert len(linked) >= 0.99 * 2000
    assert all(
        row.vec_id < 2000 and row[1:3] == (1, row.vec_id % 1000) for row in linked
    )


@pytest.mark.parametrize("slice_size", [512, 7])
def test_links_and_groups_match_brute_force(spark, slice_size):
    rng = np.random.default_rng(1)
    base = l2_normalise(rng.normal(size=(150, 48)))
    neighbours = rotate_to_cosine(base[:40], 0.97, rng)
    cluster = rotate_to_cosine(base[[50] * 60], 0.99, rng)
    vectors = np.concatenate(
        [
            base,
            neighbours,
            rotate_to_cosine(neighbours, 0.97, rng),
            rotate_to_cosine(base[60:80], 0.9499, rng),
        ]
        + [cluster, cluster[:5], 8 * base[90:95]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    components = min_id_per_component(adjacency, ids)
    is_kept = [vec_id == min_id for vec_id, min_id in zip(ids, components)]
    expected = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components, is_kept)

    embeddings = create_small_dataframe(spark, zip(ids, vectors.tolist()), SCHEMA)
    actual = group_similar_embeddings(embeddings, slice_size=slice_size).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1.0, 2.0, 0.0]),
    ]
    embeddings = create_small_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
    )
    actual = group_similar_embeddings(
        embeddings.withColumns({"kept": F.lit(1), "node": F.lit(1)})
    ).collect()

    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 21)]
    linked = [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    assert sorted_tuples(actual) == sorted_tuples(singletons + linked)
    assert group_similar_embeddings(embeddings.limit(0)).collect() == []


def test_signed_zeros_are_duplicates_but_reordered_components_are_not(spark):
    vectors = [[1.0, 0.0], [1.0, -0.0], [0.0, 1.0], [1.0, 0.0, 0.0], [-1.0, 0.0]]
    actual = group_similar_embeddings(
        create_small_dataframe(spark, enumerate(vectors), SCHEMA)
    ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (2, 3, 4)]
    assert sorted(actual) == [(0, 1, 0, True), (1, 1, 0, False), *singletons]


def test_job_returns_exact_link_count_per_vector(spark, sample_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    vectors = l2_normalise(np.stack(embeddings_pdf.embedding).astype(float))
    actual = (
        jobs.near_duplicate_embeddings(spark, sample_dir).orderBy("vec_id").toPandas()
    )
    assert list(actual.n_links) == list((vectors @ vectors.T >= 0.95).sum(axis=1) - 1)
