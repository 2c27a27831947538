"""Pairwise comparison within hash buckets, using tiles of bounded size.

A typical bucket fits in one tile. An oversized bucket is hash-partitioned into slices, and each
pair of slices forms a tile, so every pair of members is compared exactly once and the work is
spread across tasks. Candidate pairs are generated within each task and never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.skew import salted_join
from demandloom.scratch import checkpoint_to_shared_storage

_TILE_KEY = ["bucket", "low", "high"]
_PAIRS_PER_CHUNK = 200_000


def assign_tiles(entries_df: DataFrame, slice_size: int) -> DataFrame:
    """Assign each `node` in a `bucket` to a `slice` and emit one row per tile that includes it.

    A tile is identified by its bucket and its `low` and `high` slices. Buckets with fewer than
    two entries, or with no `resident` entry, need no comparison and are dropped.
    """
    bucket_counts_df = checkpoint_to_shared_storage(
        entries_df.groupBy("bucket")
        .agg(F.count("*").alias("count"), F.bool_or("resident").alias("inhabited"))
        .filter((F.col("count") > 1) & F.col("inhabited"))
    )
    n_slices = F.ceil(F.col("count") / slice_size).cast("int")
    slice_id = F.pmod(F.xxhash64("bucket", "node"), n_slices).cast("int")
    return (
        salted_join(entries_df, bucket_counts_df, "bucket", salt=["node"])
        .withColumns(
            {"slice": slice_id, "other": F.explode(F.sequence(F.lit(0), n_slices - 1))}
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .select(*_TILE_KEY, "slice", "node")
    )


def compare_tiles(
    members_df: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition members by tile key and apply `compare_fn` to batches of complete tiles."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = _tile_bounds(rows)[-2]
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield from compare_fn(rows[:last_tile_start])
        for rows in pending:
            yield from compare_fn(rows)

    sorted_df = members_df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "slice"
    )
    return sorted_df.mapInArrow(compare_partition, schema)


def find_close_pairs(
    tiles: pa.RecordBatch, match_fn: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching pairs in bounded chunks.

    `match_fn` compares two row ranges and returns a boolean match matrix.
    """
    bounds = _tile_bounds(tiles)
    slice_ids, low, high = (tiles[name].to_numpy() for name in ("slice", "low", "high"))
    low_stops = bounds[:-1] + np.add.reduceat(
        slice_ids == low, bounds[:-1], dtype=np.int64
    )
    chunk, n_pairs = [], 0
    for start, low_stop, stop in zip(
        bounds.tolist(), low_stops.tolist(), bounds[1:].tolist()
    ):
        high_start = start if low[start] == high[start] else low_stop
        left, right = match_fn(
            slice(start, low_stop), slice(high_start, stop)
        ).nonzero()
        chunk.append((left + start, right + high_start))
        n_pairs += len(left)
        if n_pairs >= _PAIRS_PER_CHUNK or stop == len(tiles):
            left, right = map(np.concatenate, zip(*chunk))
            yield left[left < right], right[left < right]
            chunk, n_pairs = [], 0


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY])
    key_changed = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
