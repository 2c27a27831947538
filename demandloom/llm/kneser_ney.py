"""Per-language byte n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte-level modeling needs no vocabulary or word segmentation, so it works for any script. Spark
counts the n-grams of all documents and estimates the model without pruning.

The model is stored in log space so that backoff is additive. A context's weight is the log of the
probability mass it reserves for lower orders. An n-gram's weight is the log ratio of its
probability to the backoff estimate. The log probability of a byte is the uniform log probability
plus the weights of its contexts and n-grams at every order, with unseen entries contributing zero.
Weights can therefore be split across multiple stores, looked up independently and summed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm.batches import (
    byte_lengths,
    iter_byte_slices,
    concat_bytes,
    build_list_array,
    apply_text_udf,
    concat_ranges,
    split_batches_by_bytes,
    sliding_uint64_windows,
)
from demandloom.llm.documents import KEY, text_bytes_column, key_columns
from demandloom.operators.joins import broadcast_if_small
from demandloom.scratch import checkpoint_to_shared_storage

MAX_ORDER = 7

# Document start and end markers. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"

# Discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_ALPHABET_SIZE = 256
_PART_BYTES = 100_000
# Weights are fixed-point integers (millionths), so sums don't depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000
_SCORES_TYPE = pa.struct([("weight", pa.int64()), ("pending", pa.list_(pa.int64()))])


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model.

    `arrays` is a broadcast of sorted hashes and their weights. `overflow` holds the rare entries
    that exceeded the broadcast size limit.
    """

    order: int
    arrays: Broadcast
    overflow: DataFrame | None


def fit_ngram_model(
    documents: DataFrame, order: int = 5, max_array_entries: int = 4_000_000
) -> NgramModel:
    """Fit one model per `lang` on all documents, treating null as a separate language.

    Up to `max_array_entries` of the most frequent entries (12 bytes each) are broadcast. The rest
    stay in an overflow DataFrame that is joined at scoring time. The split does not affect scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    entries = checkpoint_to_shared_storage(
        _compute_weights(
            _apply_discounts(_compute_adjusted_counts(documents, order)), order
        )
    )

    n_entries, min_magnitude = 0, 0
    for magnitude, count in sorted(
        entries.groupBy("magnitude").count().collect(), reverse=True
    ):
        n_entries += count
        if n_entries > max_array_entries:
            min_magnitude = magnitude + 1
            break
    is_frequent = F.col("magnitude") >= min_magnitude
    table = (
        entries.filter(is_frequent).select("hash", "weight").toArrow().sort_by("hash")
    )
    arrays = (table["hash"].to_numpy(), table["weight"].to_numpy())
    overflow = (
        entries.filter(~is_frequent).select("hash", "weight") if min_magnitude else None
    )
    return NgramModel(
        order, documents.sparkSession.sparkContext.broadcast(arrays), overflow
    )


def score_documents(
    documents: DataFrame, model: NgramModel, *columns: Column
) -> DataFrame:
    """Return each row's key, `columns` and `surprisal`.

    `surprisal` is the negative log probability of the text, including the end marker.
    """
    order = model.order
    arrays = model.arrays
    has_overflow = model.overflow is not None

    def lookup_weights(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return _lookup_text_weights(
            texts, languages, order, *arrays.value, has_overflow
        )

    scored_df = checkpoint_to_shared_storage(
        documents.select(
            *key_columns(),
            *columns,
            (F.octet_length(text_bytes_column()) + 1).alias("_events"),
            apply_text_udf(
                lookup_weights, _SCORES_TYPE, text_bytes_column(), _language_hash()
            ).alias("_scores"),
        )
    )
    weight = F.col("_scores.weight")
    if has_overflow:
        overflow_weights = (
            scored_df.dropDuplicates(KEY)
            .select(*KEY, F.explode("_scores.pending").alias("hash"))
            .join(model.overflow, "hash")
            .groupBy(KEY)
            .agg(F.sum("weight").alias("_rest"))
        )
        scored_df = scored_df.join(overflow_weights, KEY, "left")
        weight += F.coalesce("_rest", F.lit(0))
    surprisal = (
        math.log(_ALPHABET_SIZE) * F.col("_events") - weight / _FIXED_POINT_SCALE
    )
    return scored_df.withColumn("surprisal", surprisal).drop(
        "_events", "_scores", "_rest"
    )


def _language_hash() -> Column:
    return F.xxhash64(F.col("lang").cast("string")).alias("language")


def _ngram_suffix(order: int) -> Column:
    """Drop the first byte of an n-gram, which is encoded as a big-endian integer."""
    return F.col("gram").bitwiseAND(_ALPHABET_SIZE ** (order - 1) - 1)


class _NgramChunk(NamedTuple):
    """Dictionary-encoded n-grams for a chunk of text in one language.

    Each entry of `rows` contributes `n_events` n-grams, stored as `codes` that index into `grams`.
    """

    language: np.int64
    rows: np.ndarray
    n_events: np.ndarray
    grams: np.ndarray
    codes: np.ndarray


def _iter_ngram_chunks(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[_NgramChunk]:
    """Yield the n-grams ending at each byte of the texts. A long text may span multiple chunks."""
    languages = languages.to_numpy()
    for language in np.unique(languages):
        rows, parts = [], []
        for row in np.flatnonzero(languages == language):
            padded = START * (order - 1) + texts[row].as_py() + END
            for offset in range(0, len(padded) - order + 1, _PART_BYTES):
                rows.append(row)
                parts.append(padded[offset : offset + _PART_BYTES + order - 1])
        rows = np.array(rows)
        parts = pa.array(parts, pa.binary())
        for part_slice in iter_byte_slices(parts):
            data = concat_bytes(parts[part_slice])
            lengths = byte_lengths(parts[part_slice])
            in_bounds = np.ones(len(data), bool)
            overlap = np.full(len(lengths), order - 1)
            in_bounds[concat_ranges(np.cumsum(lengths) - overlap, overlap)] = False
            grams = (
                sliding_uint64_windows(data, ">")[:-1] >> np.uint64(64 - 8 * order)
            )[in_bounds]
            encoded = pa.array(grams.view(np.int64)).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            yield _NgramChunk(
                language, rows[part_slice], lengths - overlap, unique_grams, codes
            )


def _compute_adjusted_counts(documents: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of every order.

    Below the highest order, `count` is the continuation count (number of distinct preceding bytes).
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            for language, *_, grams, codes in _iter_ngram_chunks(
                batch["text"], batch["language"], order
            ):
                languages = np.full(len(grams), language)
                raw_counts = np.bincount(codes)
                yield pa.record_batch(
                    {"language": languages, "gram": grams, "seen": raw_counts}
                )

    highest_order_df = checkpoint_to_shared_storage(
        documents.select(text_bytes_column().alias("text"), _language_hash())
        .mapInArrow(count_ngrams, "language bigint, gram bigint, seen bigint")
        .groupBy("language", "gram")
        .agg(F.sum("seen").alias("seen"))
    )
    levels = [
        highest_order_df.withColumns({"count": F.col("seen"), "order": F.lit(order)})
    ]
    for lower_order in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "language", _ngram_suffix(lower_order + 1).alias("gram")
        )
        counts_df = by_suffix.agg(
            F.sum("seen").alias("seen"), F.count("*").alias("count")
        )
        levels.append(counts_df.withColumn("order", F.lit(lower_order)))
    return checkpoint_to_shared_storage(reduce(DataFrame.unionByName, levels))


def _apply_discounts(grams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` mass."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discount_exprs = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discount_exprs.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    discounts = grams.groupBy("language", "order").agg(
        F.array(discount_exprs).alias("discounts")
    )

    context_window = Window.partitionBy("language", "order", "context")
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    context_total = F.sum("count").over(context_window)
    return checkpoint_to_shared_storage(
        grams.join(
            broadcast_if_small(checkpoint_to_shared_storage(discounts)),
            ["language", "order"],
        )
        .withColumn("context", F.shiftright("gram", 8))
        .select(
            "language",
            "order",
            "gram",
            "seen",
            ((F.col("count") - discount) / context_total).alias("share"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
    )


def _compute_weights(grams: DataFrame, order: int) -> DataFrame:
    """Return the `hash`, `weight` and `magnitude` (log2 frequency) of every context and n-gram."""
    by_context = grams.groupBy(
        "language",
        (-F.col("order")).alias("order"),
        F.shiftright("gram", 8).alias("gram"),
    )
    weight_dfs = [
        by_context.agg(
            F.log(F.max("backoff")).alias("weight"), F.sum("seen").alias("seen")
        )
    ]
    lower_order_df = None
    for n in range(1, order + 1):
        level = grams.filter(F.col("order") == n).withColumn("suffix", _ngram_suffix(n))
        if lower_order_df is None:
            level = level.withColumn("lower", F.lit(1 / _ALPHABET_SIZE))
        else:
            level = level.join(lower_order_df, ["language", "suffix"])
        backoff_probability = F.col("backoff") * F.col("lower")
        log_ratio = F.log1p(F.col("share") / backoff_probability).alias("weight")
        weight_dfs.append(level.select("language", "order", "gram", log_ratio, "seen"))
        probability = (F.col("share") + backoff_probability).alias("lower")
        lower_order_df = level.select(
            "language", F.col("gram").alias("suffix"), probability
        )

    @F.arrow_udf("bigint")
    def hash_ngrams_udf(
        languages: pa.Array, orders: pa.Array, values: pa.Array
    ) -> pa.Array:
        return pa.array(
            _hash_ngrams(languages.to_numpy(), orders.to_numpy(), values.to_numpy())
        )

    return reduce(DataFrame.unionByName, weight_dfs).select(
        hash_ngrams_udf("language", "order", "gram").alias("hash"),
        F.rint(F.col("weight") * _FIXED_POINT_SCALE).cast("int").alias("weight"),
        F.floor(F.log2("seen")).alias("magnitude"),
    )


def _hash_ngrams(
    language: np.ndarray, order: np.ndarray | int, grams: np.ndarray
) -> np.ndarray:
    """Hash n-grams, with no collisions within a language. A negative order denotes a context."""
    tagged = grams ^ (np.asarray(order, np.int64) << 8 * MAX_ORDER)
    return (tagged ^ language) * np.int64(0x2545F4914F6CDD1D)


def _lookup_text_weights(
    texts: pa.Array,
    languages: pa.Array,
    order: int,
    hashes: np.ndarray,
    weights: np.ndarray,
    collect_misses: bool,
) -> pa.StructArray:
    """Sum each text's weights found in the arrays, and optionally list the missing hashes."""
    totals = np.zeros(len(texts), np.int64)
    miss_rows = [np.empty(0, np.int64)]
    miss_hashes = [np.empty(0, np.int64)]
    for language, rows, n_events, grams, codes in _iter_ngram_chunks(
        texts, languages, order
    ):
        suffixes = {n: grams & (_ALPHABET_SIZE**n - 1) for n in range(1, order + 1)}
        query_hashes = np.stack(
            [_hash_ngrams(language, n, suffix) for n, suffix in suffixes.items()]
            + [
                _hash_ngrams(language, -n, suffix >> 8)
                for n, suffix in suffixes.items()
            ]
        )
        found, values = map(
            np.stack,
            zip(*(_search_hashes(hashes, weights, query) for query in query_hashes)),
        )
        starts = np.cumsum(n_events) - n_events
        np.add.at(totals, rows, np.add.reduceat(values.sum(axis=0)[codes], starts))
        if collect_misses:
            positions = np.flatnonzero(~found.all(axis=0)[codes])
            query_idx, position_idx = np.nonzero(~found[:, codes[positions]])
            miss_hashes.append(query_hashes[query_idx, codes[positions[position_idx]]])
            miss_rows.append(
                rows[np.searchsorted(starts, positions[position_idx], side="right") - 1]
            )
    row_indices = np.concatenate(miss_rows)
    misses_per_text = build_list_array(
        np.concatenate(miss_hashes)[np.argsort(row_indices)],
        np.bincount(row_indices, minlength=len(texts)),
    )
    return pa.StructArray.from_arrays(
        [pa.array(totals), misses_per_text], fields=list(_SCORES_TYPE)
    )


def _search_hashes(
    hashes: np.ndarray, weights: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each query hash was found, and its weight (0 if missing).

    Queries are searched in sorted order for cache locality.
    """
    if not len(hashes):
        return np.zeros(len(query_hashes), bool), np.zeros_like(query_hashes)
    encoded = pa.array(query_hashes).dictionary_encode()
    unique_hashes, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    positions = np.minimum(np.searchsorted(hashes, unique_hashes), len(hashes) - 1)
    found = hashes[positions] == unique_hashes
    inverse = rank[encoded.indices.to_numpy()]
    return found[inverse], (weights[positions] * found)[inverse]
