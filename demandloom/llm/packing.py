"""Pack pieces into training sequences using best-fit decreasing, with optimality bounds.

Pieces are hash-partitioned into partitions of bounded size, and each is packed independently. Dual
feasible functions give a lower bound on the number of sequences a partition needs; a packing that
meets the bound is optimal. Partitions with an optimality gap reshuffle their underfilled sequences
and are repacked. Only item ids and lengths take part in these rounds; token ids are shuffled once,
when sequences are assembled.
"""

import logging
import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.batches import concat_ranges
from demandloom.llm.documents import original_column, unwrap_documents, wrap_documents
from demandloom.scratch import checkpoint_to_shared_storage

log = logging.getLogger(__name__)

_MAX_DUAL_FEASIBLE_STEPS = 20
_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, partition_id bigint, "
    "gap bigint, offered boolean"
)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, using the functions of Fekete and Schepers (2001).

    A dual feasible function rescales items so that any set that fits in one bin still fits, which
    makes the rescaled total a lower bound. Each function tried here drops items below a threshold,
    rounds items that leave less free space than the threshold up to a full bin, and rounds the rest
    down to a number of discrete steps.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(scaled_sizes: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(scaled_sizes * counts)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int((n_large_items - (-medium_item_totals // bin_size)).max())

    best_bound = compute_bound(sizes, capacity)
    for steps in range(1, _MAX_DUAL_FEASIBLE_STEPS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        rounded = np.where(remainder == 0, steps * sizes, quotient * capacity)
        best_bound = max(best_bound, compute_bound(rounded, steps * capacity))
    return best_bound


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    partition_pieces: int = 10_000,
    max_exchanges: int = 4,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, laying pieces out contiguously from 0.

    `pieces` must have a `length` between 1 and `capacity`; any other value raises an error. Input
    columns are preserved unless they share a name with an output column. `partition_id` is the
    partition that last packed the piece, and `gap` is an upper bound on that partition's excess
    sequences: 0 means its packing is optimal.

    Repacking continues while it reduces the sequence count, for at most `max_exchanges` rounds.
    Every piece is assigned regardless of when it stops. Duplicate rows are packed separately, and
    pieces of equal length are packed in read order. Empty input yields empty output.
    """
    indexed_pieces = checkpoint_to_shared_storage(
        wrap_documents(pieces, F.monotonically_increasing_id().alias("item"))
    )
    length = original_column("length").cast("long")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"a piece must hold between 1 and {capacity} tokens")
    )
    pending = indexed_pieces.select(
        "item", validated_length.alias("length"), F.col("item").alias("sequence_id")
    )
    n_pieces = n_sequences = indexed_pieces.count()
    first_partition_id = 0
    finalized = []
    for round_index in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pieces / partition_pieces))
        packed = checkpoint_to_shared_storage(
            _repartition_and_pack(pending, first_partition_id, n_partitions, capacity)
        )
        is_sequence_start = F.col("offset") == 0
        needs_repack = F.col("offered")
        n_packed_sequences, n_pending_sequences, n_pieces = packed.agg(
            *map(
                F.count_if,
                [is_sequence_start, is_sequence_start & needs_repack, needs_repack],
            )
        ).first()
        log.info(
            "%d partitions packed %d sequences into %d",
            n_partitions,
            n_sequences,
            n_packed_sequences,
        )
        if (
            n_partitions == 1
            or n_packed_sequences == n_sequences
            or round_index == max_exchanges
        ):
            finalized.append(packed)
            break
        # Full sequences and subsets of an optimal packing cannot be improved, so their gap is 0.
        finalized.append(
            packed.filter(~needs_repack).withColumn("gap", F.lit(0).cast("long"))
        )
        pending = packed.filter(needs_repack)
        n_sequences = n_pending_sequences
        first_partition_id += n_partitions

    output_columns = ["sequence_id", "offset", "partition_id", "gap"]
    placements = reduce(DataFrame.unionByName, finalized).select(
        "item", *output_columns
    )
    return unwrap_documents(
        indexed_pieces.join(placements, "item"),
        **{name: F.col(name) for name in output_columns},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token `ids`, `doc_ids` and `offsets`."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(members.alias("members"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )


def _repartition_and_pack(
    items: DataFrame, first_partition_id: int, n_partitions: int, capacity: int
) -> DataFrame:
    """Hash-partition items by sequence, keeping each sequence intact, and pack each partition."""

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition.sort_by("item"), capacity)

    partition_id = first_partition_id + F.pmod(
        F.xxhash64("sequence_id", F.lit(first_partition_id)), F.lit(n_partitions)
    )
    return (
        items.select(
            "item", "length", "sequence_id", partition_id.alias("partition_id")
        )
        .groupBy("partition_id")
        .applyInArrow(pack, _PLACEMENT_SCHEMA)
    )


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, keeping its existing packing if that uses fewer sequences."""
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    _, existing_bins = np.unique(
        partition["sequence_id"].to_numpy(), return_inverse=True
    )
    bins = min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max)
    item_counts = np.bincount(bins)
    bin_loads = np.bincount(bins, lengths)
    gap = len(item_counts) - bin_count_lower_bound(lengths, capacity)
    needs_repack = bin_loads < capacity
    if gap == 0:
        # If the partition is optimal, repack only its emptiest sequence so others can use the slack.
        needs_repack &= np.arange(len(bin_loads)) == bin_loads.argmin()

    order = np.argsort(bins, kind="stable")
    items, lengths = items[order], lengths[order]
    bin_start_indices = np.arange(len(items)) - concat_ranges(
        np.zeros_like(item_counts), item_counts
    )
    global_offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_start_indices],
            "offset": global_offsets - global_offsets[bin_start_indices],
            "partition_id": partition["partition_id"],
            "gap": np.full(len(items), gap),
            "offered": np.repeat(needs_repack, item_counts),
        }
    )
