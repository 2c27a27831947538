"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A corpus doesn't fit in one suffix array, and merging all pairs of shards is quadratic, so text is
partitioned by content. Each window of `min_bytes` has a partition key, its *route*: the minimum
hash (minimiser) of the short substrings, or *anchors*, that it contains. Identical windows have the
same route and adjacent windows usually do, so a text splits into overlapping excerpts, each with
one route. The excerpts are sorted by route and split into shards. Each shard finds its internal
repeats with its suffix array, then is merged by binary search with the shards that share a route
with it. A route with a single excerpt and no internal repetition can't contain a repeat, so its
text is not shuffled.

Boilerplate and duplicate documents cause skewed routes. Their excerpts are deduplicated and then
searched recursively as a separate corpus, with longer anchors that distinguish the surrounding
text. The cost of a skewed route therefore scales with its distinct excerpts, not its row count.

Hashes are used only for partitioning. Matching compares bytes, so there are no false positives or
false negatives.
"""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.batches import (
    byte_lengths,
    concat_bytes,
    apply_text_udf,
    concat_ranges,
    split_batches_by_bytes,
    sliding_uint64_windows,
)
from demandloom.llm.documents import (
    KEY,
    text_bytes_column,
    doc_id_from_key,
    key_columns,
)
from demandloom.llm.skew import salted_join
from demandloom.llm.suffix_arrays import MAX_SHARD_BYTES, Shard
from demandloom.scratch import checkpoint_to_shared_storage

_BLOCK_WINDOWS = 32_768
_EXCERPTS_PER_BATCH = 50_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOCATION_FIELDS = [
    *((name, pa.int64()) for name in KEY),
    ("start", pa.int32()),
    ("end", pa.int32()),
]
_SPANS_SCHEMA = pa.schema(_LOCATION_FIELDS)
_ROUTED_SCHEMA = pa.schema([*_LOCATION_FIELDS, ("route", pa.int64())])
_EXCERPTS_SCHEMA = pa.schema(
    [
        *_ROUTED_SCHEMA,
        ("crowded", pa.bool_()),
        ("excerpt", pa.binary()),
        ("copies", pa.int32()),
    ]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMAINDER_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())])


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1_000_000,
    max_route_excerpts: int = 65_536,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans` as
    end-exclusive UTF-8 byte offsets, and the remaining bytes in `kept`. All occurrences are
    removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Repeats are detected on the original input only.

    A route with more than `max_route_excerpts` excerpts is treated as skewed and repartitioned
    with longer anchors. Neither this limit nor `shard_bytes` affects the result.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as
    repeats of each other, and each produces an output row, as do rows with null ids. Other columns
    are ignored, and empty input returns an empty result.
    """
    if not 8 <= min_bytes <= _BLOCK_WINDOWS or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"min_bytes must be from 8 to {_BLOCK_WINDOWS}, shard_bytes at most {MAX_SHARD_BYTES}"
        )
    texts = documents.select(*key_columns(), text_bytes_column().alias("text"))
    anchor_sizes = sorted({max(8, min_bytes * quarters // 4) for quarters in (1, 3, 4)})
    spans_df = (
        _find_repeated_spans(texts, anchor_sizes, shard_bytes, max_route_excerpts)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("found"))
    )
    remainder = apply_text_udf(
        _remove_spans, _REMAINDER_TYPE, F.col("text"), F.col("found")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return (
        texts.join(spans_df, KEY, "left")
        .select(doc_id_from_key(), n_bytes, remainder.alias("remainder"))
        .select("doc_id", "n_bytes", "remainder.*")
    )


def _find_repeated_spans(
    texts: DataFrame,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    max_route_excerpts: int,
) -> DataFrame:
    """Return spans covering all repeated windows. The last of `anchor_sizes` is the window width."""
    (anchor_size, *larger_sizes), width = anchor_sizes, anchor_sizes[-1]
    routed_df = texts.mapInArrow(
        lambda batches: _route_excerpts(batches, width, anchor_size),
        from_arrow_schema(_ROUTED_SCHEMA),
    )

    # A window can repeat within an excerpt only if its minimiser does. Such excerpts are emitted
    # twice, so they pass the count filter.
    route_counts_df = checkpoint_to_shared_storage(
        routed_df.groupBy("route").count().where(F.col("count") > 1)
    )
    is_skewed = (F.col("count") > max_route_excerpts) & F.lit(bool(larger_sizes))
    candidates_df = (
        salted_join(routed_df, route_counts_df, "route", salt=[*KEY, "start"])
        .withColumn("crowded", is_skewed)
        .groupBy(KEY)
        .agg(
            F.collect_set(F.struct("start", "end", "route", "crowded")).alias("wanted")
        )
    )
    excerpts_df = texts.join(candidates_df, KEY).mapInArrow(
        _extract_excerpts, from_arrow_schema(_EXCERPTS_SCHEMA)
    )

    def match_by_route(df: DataFrame) -> DataFrame:
        sorted_df = (
            df.drop("crowded").repartition("route").sortWithinPartitions("route")
        )
        return sorted_df.mapInArrow(
            lambda batches: _match_excerpts(batches, width, shard_bytes),
            from_arrow_schema(_SPANS_SCHEMA),
        )

    if route_counts_df.where(is_skewed).isEmpty():
        return match_by_route(excerpts_df)
    excerpts_df = checkpoint_to_shared_storage(excerpts_df)
    skewed_df = excerpts_df.where("crowded")
    distinct_df = _deduplicate_excerpts(skewed_df)
    spans_df = _find_repeated_spans(
        distinct_df.select(*KEY, "text"), larger_sizes, shard_bytes, max_route_excerpts
    )
    return match_by_route(excerpts_df.where(~F.col("crowded"))).union(
        _map_spans_to_source(spans_df, distinct_df, skewed_df)
    )


def _deduplicate_excerpts(excerpts_df: DataFrame) -> DataFrame:
    """Return each distinct excerpt as `text`, with a surrogate key, `copies` and one source `place`."""
    location = F.min(F.struct(*KEY, "start")).alias("place")
    return checkpoint_to_shared_storage(
        excerpts_df.groupBy(F.col("excerpt").alias("text"))
        .agg(F.count("*").alias("count"), F.sum("copies").alias("copies"), location)
        .withColumns(
            dict(zip(KEY, [F.monotonically_increasing_id(), F.xxhash64("text")]))
        )
    )


def _map_spans_to_source(
    spans_df: DataFrame, distinct_df: DataFrame, excerpts_df: DataFrame
) -> DataFrame:
    """Return source offsets of duplicated excerpts in full, and of the spans within unique ones."""
    has_duplicates = F.col("copies") > 1
    duplicated_df = distinct_df.where(has_duplicates).select(
        F.col("text").alias("excerpt"), "count"
    )
    full_spans_df = salted_join(
        excerpts_df, duplicated_df, "excerpt", salt=[*KEY, "start"]
    ).select(_SPANS_SCHEMA.names)
    location = F.col("place")
    partial_spans_df = spans_df.join(
        distinct_df.where(~has_duplicates).select(*KEY, location), KEY
    ).select(
        *(location[name] for name in KEY),
        *(location["start"] + F.col(bound) for bound in _SPAN_TYPE.names),
    )
    return full_spans_df.union(partial_spans_df)


def _compute_minimisers(
    block: bytes, width: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash at each position and the minimum anchor hash in each window."""
    hashes = sliding_uint64_windows(block)[: len(block) - 7] * _HASH_MULTIPLIER
    for shift in _doubling_steps(8, anchor_size):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:]
    minimisers = hashes = hashes.view(np.int64)
    for shift in _doubling_steps(1, width - anchor_size + 1):
        minimisers = np.minimum(minimisers[:-shift], minimisers[shift:])
    return hashes, minimisers


def _doubling_steps(length: int, target: int) -> Iterator[int]:
    while length < target:
        step = min(length, target - length)
        yield step
        length += step


def _route_excerpts(
    batches: Iterator[pa.RecordBatch], width: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the location and route of every excerpt."""
    for batch in split_batches_by_bytes(batches, "text"):
        data = concat_bytes(batch["text"])
        lengths = byte_lengths(batch["text"])
        offsets = np.cumsum(lengths) - lengths
        is_window_start = np.ones(len(data), bool)
        tail_lengths = np.minimum(lengths, width - 1)
        is_window_start[
            concat_ranges(offsets + lengths - tail_lengths, tail_lengths)
        ] = False
        parts = []
        for base in range(0, len(data) - width + 1, _BLOCK_WINDOWS):
            block = data[base : base + _BLOCK_WINDOWS + width - 1]
            hashes, minimisers = _compute_minimisers(block, width, anchor_size)
            run_starts, run_ends = _find_route_runs(
                hashes, minimisers, is_window_start[base : base + len(minimisers)]
            )
            parts.append(
                (base + run_starts, base + run_ends + width - 1, minimisers[run_starts])
            )
        if parts:
            start, end, route = map(np.concatenate, zip(*parts))
            doc_indices = np.searchsorted(offsets, start, side="right") - 1
            keys = batch.select(KEY).take(doc_indices).columns
            columns = [
                *keys,
                start - offsets[doc_indices],
                end - offsets[doc_indices],
                route,
            ]
            yield pa.record_batch(columns, names=_ROUTED_SCHEMA.names).cast(
                _ROUTED_SCHEMA
            )


def _find_route_runs(
    hashes: np.ndarray, minimisers: np.ndarray, is_window_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of each run of windows sharing a route, twice if its minimiser repeats."""
    changes = (minimisers[1:] != minimisers[:-1]) | (
        is_window_start[1:] != is_window_start[:-1]
    )
    bounds = np.flatnonzero(np.concatenate([[True], changes, [True]]))
    is_valid = is_window_start[bounds[:-1]]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid]
    sizes = ends - starts + len(hashes) - len(minimisers)
    matches = np.flatnonzero(
        hashes[concat_ranges(starts, sizes)] == np.repeat(minimisers[starts], sizes)
    )
    repeats = np.minimum(
        np.diff(np.searchsorted(matches, np.cumsum(sizes)), prepend=0), 2
    )
    return np.repeat(starts, repeats), np.repeat(ends, repeats)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the candidate excerpts listed in the `wanted` column, with their text."""
    for batch in split_batches_by_bytes(batches, "text"):
        rows = []
        for *key, text, candidates in zip(
            *batch.select([*KEY, "text", "wanted"]).to_pydict().values()
        ):
            for start, end, route, is_skewed in map(dict.values, candidates):
                rows.append((*key, start, end, route, is_skewed, text[start:end]))
                if len(rows) >= _EXCERPTS_PER_BATCH:
                    yield _combine_duplicate_excerpts(rows)
                    rows = []
        if rows:
            yield _combine_duplicate_excerpts(rows)


def _combine_duplicate_excerpts(rows: list[tuple]) -> pa.RecordBatch:
    """Combine identical excerpts map-side, so their text is shuffled once per batch.

    The first occurrence carries the text and the count. The rest get empty text and a synthetic
    route that spreads them across partitions.
    """
    *metadata, excerpts = zip(*rows)
    ids, versions, start, end, route, is_skewed = map(np.array, metadata)
    excerpts = pa.array(excerpts, pa.binary())
    codes = excerpts.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    copies = np.zeros(len(rows), np.int32)
    copies[first_indices] = counts
    route = np.where(copies > 0, route, versions + ids + np.arange(len(rows)))
    payload = pc.if_else(copies > 0, excerpts, b"")
    columns = [
        ids,
        versions,
        start,
        end,
        route,
        is_skewed & (copies > 0),
        payload,
        copies,
    ]
    return pa.record_batch(columns, names=_EXCERPTS_SCHEMA.names).cast(_EXCERPTS_SCHEMA)


class _RoutedShard:
    """A shard with the routes and source locations of its excerpts."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        encoded = batch["excerpt"].dictionary_encode()
        self.places = batch.select(_SPANS_SCHEMA.names)
        self.routes = batch["route"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.codes = encoded.indices.to_numpy()
        self.index = Shard(
            encoded.dictionary, np.bincount(self.codes, self.copies), width
        )

    def merge(self, previous: "_RoutedShard") -> None:
        self.index.merge(
            previous.index, np.unique(self.codes[self.routes == previous.routes[-1]])
        )

    def spans(self) -> Iterator[pa.RecordBatch]:
        yield self.places.filter(self.copies == 0).cast(_SPANS_SCHEMA)
        excerpt_indices, start, end = self.index.repeated_spans()
        first_span = np.searchsorted(excerpt_indices, self.codes)
        counts = np.searchsorted(excerpt_indices, self.codes, side="right") - first_span
        locations = self.places.take(np.repeat(np.arange(len(counts)), counts))
        span_indices = concat_ranges(first_span, counts)
        offsets = locations["start"].to_numpy()
        columns = [
            *locations.select(KEY).columns,
            offsets + start[span_indices],
            offsets + end[span_indices],
        ]
        yield pa.record_batch(columns, names=_SPANS_SCHEMA.names).cast(_SPANS_SCHEMA)


def _match_excerpts(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in the excerpts. The input must be sorted by route."""
    pending: deque[_RoutedShard] = deque()
    for batch in split_batches_by_bytes(batches, "excerpt", shard_bytes):
        shard = _RoutedShard(batch, width)
        while pending and pending[0].routes[-1] != shard.routes[0]:
            yield from pending.popleft().spans()
        for previous in pending:
            shard.merge(previous)
        if pending and shard.index.excerpts.equals(pending[-1].index.excerpts):
            # Duplicates of one excerpt can fill any number of shards; only one needs to be buffered.
            yield from pending.pop().spans()
        pending.append(shard)
    for shard in pending:
        yield from shard.spans()


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.StructArray:
    remainders = []
    for text, sorted_spans in zip(texts.to_pylist(), found.to_pylist()):
        bounds: list[int] = []
        for start, end in sorted_spans or ():
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        starts, ends = bounds[::2], bounds[1::2]
        remaining = b"".join(
            text[gap_start:gap_end]
            for gap_start, gap_end in zip([0, *ends], [*starts, None])
        )
        remainders.append((list(zip(starts, ends)), remaining))
    return pa.array(remainders, _REMAINDER_TYPE)
