"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku et al., 2007).

A fingerprint is split into `max_distance + key_blocks` blocks. Two fingerprints within Hamming
distance `max_distance` must match in at least `key_blocks` blocks, so they share a bucket for at
least one combination of that many blocks. Comparing only within buckets therefore misses no pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.batches import apply_text_udf
from demandloom.llm.buckets import find_close_pairs, compare_tiles, assign_tiles
from demandloom.llm.components import spanning_forest_edges, with_connected_components
from demandloom.llm.documents import (
    ID,
    KEY,
    text_bytes_column,
    doc_id_from_key,
    join_results,
    key_columns,
    unwrap_documents,
)
from demandloom.llm.skew import salted_join
from demandloom.scratch import checkpoint_to_shared_storage

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLES_PER_STEP = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bitwise majority of the text's shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_STEP):
        shifted_words = (
            words[i : i + _SHINGLES_PER_STEP] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = [xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of `key_blocks` blocks."""
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"need a distance of 0 or more, a key block, and at most {FINGERPRINT_BITS} blocks"
        )
    bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in zip(bounds, bounds[1:])]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    slice_size: int = 512,
) -> DataFrame:
    """Return one row per document with `doc_id`, hex `fingerprint`, `component_id` and `kept`.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Two documents are linked if the Hamming distance
    between their fingerprints is at most `max_distance`. `component_id` is the smallest id in the
    connected component, and `kept` flags that document. Increasing `key_blocks` produces more,
    smaller buckets; neither it nor `slice_size` affects the result.

    Null or blank text has fingerprint 0 and is linked like any other. Long texts are not
    truncated, and a tied bit resolves to 0. Null ids sort last. Duplicate input rows produce
    identical output rows. Other columns are ignored, and empty input returns an empty result.
    """
    groups_df = _assign_groups(
        documents, shingle_words, max_distance, key_blocks, slice_size
    )
    return groups_df.select(
        doc_id_from_key(),
        F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        doc_id_from_key(f"component.{ID}").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    slice_size: int = 512,
) -> DataFrame:
    """Keep one full row per `group_by_simhash` group, even if that row has exact duplicates."""
    groups_df = _assign_groups(
        documents, shingle_words, max_distance, key_blocks, slice_size
    )
    retained_df = join_results(
        documents, groups_df.filter("kept").select(KEY), "left_semi"
    )
    return unwrap_documents(retained_df.dropDuplicates(KEY))


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    key_blocks: int,
    slice_size: int,
) -> DataFrame:
    masks = block_masks(max_distance, key_blocks)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        )

    def verify_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes = tiles["node"].to_numpy()
        bits = nodes.view(np.uint64)

        def is_within_distance(left_rows: slice, right_rows: slice) -> np.ndarray:
            return (
                np.bitwise_count(bits[left_rows, None] ^ bits[right_rows])
                <= max_distance
            )

        for left, right in find_close_pairs(tiles, is_within_distance):
            yield pa.record_batch(
                [*spanning_forest_edges(nodes[left], nodes[right])], names=["a", "b"]
            )

    node = apply_text_udf(compute_fingerprints, pa.int64(), text_bytes_column()).alias(
        "node"
    )
    fingerprints_df = checkpoint_to_shared_storage(
        documents.select(*key_columns(), node)
    )
    # Deduplicate fingerprints so each is searched once, regardless of how many documents share it.
    aggregations = [F.min(F.struct(*KEY)).alias("label"), F.count("*").alias("count")]
    nodes_df = checkpoint_to_shared_storage(
        fingerprints_df.groupBy("node").agg(*aggregations)
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = nodes_df.select(
        "node",
        F.explode(F.array(bucket_keys)).alias("bucket"),
        F.lit(True).alias("resident"),
    )
    edges_df = compare_tiles(
        assign_tiles(bucketed_df, slice_size), verify_candidates, "a bigint, b bigint"
    )
    groups_df = checkpoint_to_shared_storage(
        with_connected_components(nodes_df, edges_df).drop("label")
    )
    return salted_join(fingerprints_df, groups_df, "node", salt=KEY).withColumn(
        "kept", F.struct(*KEY) == F.col("component")
    )
