import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from demandloom.llm import jobs
from demandloom.llm.components import spanning_forest_edges, with_connected_components
from demandloom.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    fingerprint,
    group_by_simhash,
)
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.llm.graphs import min_id_per_component

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_simhash_clusters(rows):
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    ids = [row["doc_id"] for row in rows]
    adjacency = np.array(
        [[(a ^ b).bit_count() <= 3 for a in fingerprints] for b in fingerprints]
    )
    return sorted_tuples(
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            min_id_per_component(adjacency, ids),
        )
    )


def make_near_duplicate_chain():
    """Yield documents that change one word at a time, so the ends match only transitively."""
    rng = random.Random(3)
    words = generate_text(3, 400).split()
    for doc_id in rng.sample(range(500), 80):
        words[rng.randrange(400)] = f"Word{doc_id}"
        yield make_document(doc_id, " ".join(words))


def test_fingerprints_differing_in_three_bits_share_a_blocking_key():
    masks = [mask % 2**64 for mask in block_masks(max_distance=3, key_blocks=3)]
    assert len(masks) == 20 and min(mask.bit_count() for mask in masks) > 30
    for bits in combinations([2**position for position in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    "text", ["A", "a É", "a b c d", "x y " * 70_000 + generate_text(1, 9)], ids=len
)
def test_fingerprint_matches_reference_for_short_tied_and_long_texts(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("slice_size", [512, 2])
def test_clusters_match_brute_force_with_and_without_bucket_tiling(spark, slice_size):
    rows = [*make_near_duplicate_chain(), *make_edge_case_documents()]
    documents_df = create_documents_df(
        spark, rows, clashing=["node", "kept", "fingerprint"]
    )
    clusters = (
        group_by_simhash(documents_df, slice_size=slice_size).drop("kept").collect()
    )
    assert sorted_tuples(clusters) == reference_simhash_clusters(rows)
    assert len({row.component_id for row in clusters}) < len(
        {row.fingerprint for row in clusters}
    )


def test_keeps_one_row_per_cluster_and_preserves_input_columns(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(950, generate_text(904, 55).upper()),
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, rows, clashing=["kept"])
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        900,
        903,
        904,
        904,
        907,
        908,
        909,
    ]
    assert {row.kept for row in deduplicated} == {"extra"}


def test_job_matches_brute_force(spark, sample_dir):
    clusters = jobs.near_duplicate_documents(spark, sample_dir).collect()
    assert sorted_tuples(row[:3] for row in clusters) == reference_simhash_clusters(
        read_sample_documents(sample_dir)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in clusters)


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_chains(spark):
    nodes_df = spark.range(600).select(
        F.col("id").alias("node"), F.col("id").alias("label")
    )
    edges_df = (
        spark.range(600).filter("id % 300 > 0").selectExpr("id AS a", "id - 1 AS b")
    )
    sizes = (
        with_connected_components(nodes_df, edges_df)
        .groupBy("component")
        .count()
        .collect()
    )
    assert dict(sizes) == {0: 300, 300: 300}


def test_spanning_forest_preserves_connected_components():
    nodes, roots = spanning_forest_edges(
        np.array([9, 7, 5, -4, 3]), np.array([7, 5, 3, 8, 9])
    )
    assert dict(zip(nodes, roots)) == {-4: -4, 8: -4, 3: 3, 5: 3, 7: 3, 9: 3}
