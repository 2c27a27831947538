"""Suffix and LCP arrays for finding repeated substrings in a shard of text."""

import numpy as np
import pyarrow as pa

from demandloom.llm.batches import (
    byte_lengths,
    concat_bytes,
    concat_ranges,
    sliding_uint64_windows,
)

# Two ranks and a position are packed into one 64-bit sort key.
_INDEX_BITS = 21
_INITIAL_SORT_BYTES = 5
MAX_SHARD_BYTES = 2**_INDEX_BITS - _INITIAL_SORT_BYTES

_LANE_LENGTH = 64
_SEARCHES_PER_CALL = 20_000


def build_suffix_array(text: bytes) -> np.ndarray:
    """Build the suffix array of `text` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first ranked by their leading bytes. Each pass then doubles the sorted depth by
    breaking ties with the rank of the suffix `depth` bytes ahead. Suffixes with a unique rank are
    skipped in later passes.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES:,} bytes")
    suffixes = np.empty(size, np.int64)
    # Positions past the end get the lowest ranks, in reverse, so that shorter suffixes sort first.
    ranks = np.concatenate(
        [np.zeros(size), np.arange(_INITIAL_SORT_BYTES)[::-1]]
    ).astype(np.int32)
    unsorted = np.arange(size)
    prefixes = sliding_uint64_windows(text, ">")[:size] >> np.uint64(
        64 - 8 * _INITIAL_SORT_BYTES
    )
    keys = prefixes.view(np.int64) << _INDEX_BITS | unsorted
    depth = _INITIAL_SORT_BYTES
    while len(unsorted):
        keys.sort()
        suffixes[unsorted] = starts = keys & (2**_INDEX_BITS - 1)
        keys >>= _INDEX_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[starts] = new_ranks = (
            np.maximum.accumulate(unsorted * is_boundary[:-1]) + _INITIAL_SORT_BYTES
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        unsorted, starts = unsorted[tied], starts[tied]
        keys = (
            new_ranks[tied] << _INDEX_BITS | ranks[starts + depth]
        ) << _INDEX_BITS | starts
        depth *= 2
    return suffixes


def build_lcp_array(text: bytes, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor.

    Lengths are capped at `limit`. The LCP drops by at most one from one text position to the next
    (Kasai et al., 2001), so each comparison resumes from there. To vectorise this, the text is
    split into fixed-length lanes that advance in lockstep.
    """
    size = len(text)
    words = sliding_uint64_windows(text)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lcp = np.empty(size, np.int32)
    match_lengths = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(_LANE_LENGTH):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[starts]
        max_lengths = np.minimum(limit, size - np.maximum(starts, prev_starts))
        match_lengths = np.maximum(match_lengths[: len(starts)] - 1, 0)
        active_lanes = np.flatnonzero(match_lengths < max_lengths)
        while len(active_lanes):
            lengths = match_lengths[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + lengths]
                ^ words[prev_starts[active_lanes] + lengths]
            )
            lengths += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            match_lengths[active_lanes] = lengths
            active_lanes = active_lanes[
                (diff_bits == 0) & (lengths < max_lengths[active_lanes])
            ]
        lcp[starts] = match_lengths = np.minimum(match_lengths, max_lengths)
    return lcp[suffixes]


class Shard:
    """A set of document excerpts indexed by one suffix array.

    A *window* is a substring of `width` bytes within one excerpt. Suffixes with the same first
    `width` bytes are adjacent in the array and form an equivalence *class*. `repeated` flags the
    classes whose window is known to occur more than once. `copies` is the number of occurrences of
    each excerpt.
    """

    def __init__(self, excerpts: pa.Array, copies: np.ndarray, width: int):
        text = concat_bytes(excerpts)
        lengths = byte_lengths(excerpts)
        self.excerpts, self.width = excerpts, width
        self.offsets = np.cumsum(lengths) - lengths
        self.n_windows = np.maximum(lengths - width + 1, 0)
        self.suffixes = build_suffix_array(text)
        self.strings = np.ndarray(
            len(text), f"S{width}", text + bytes(width), strides=(1,)
        )
        self.classes = np.empty(len(text), np.int32)
        is_class_start = build_lcp_array(text, self.suffixes, width) < width
        self.classes[self.suffixes] = np.cumsum(is_class_start) - 1
        window_classes = self.classes[concat_ranges(self.offsets, self.n_windows)]
        occurrences = np.bincount(
            window_classes, np.repeat(copies, self.n_windows), len(text)
        )
        self.occupied = occurrences > 0
        self.repeated = occurrences > 1

    def merge(self, other: "Shard", excerpt_indices: np.ndarray) -> None:
        """Search `other` for the given excerpts' windows and mark matches as repeated in both shards."""
        if not len(other.suffixes):
            return
        starts = concat_ranges(
            self.offsets[excerpt_indices], self.n_windows[excerpt_indices]
        )
        sorted_starts = starts[np.unique(self.classes[starts], return_index=True)[1]]
        for offset in range(0, len(sorted_starts), _SEARCHES_PER_CALL):
            query_starts = sorted_starts[offset : offset + _SEARCHES_PER_CALL]
            queries = self.strings[query_starts]
            ranks = np.searchsorted(other.strings, queries, "right", other.suffixes) - 1
            other_starts = other.suffixes[ranks]
            is_match = (other.strings[other_starts] == queries) & other.occupied[
                other.classes[other_starts]
            ]
            self.repeated[self.classes[query_starts[is_match]]] = True
            other.repeated[other.classes[other_starts[is_match]]] = True

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the excerpt index and excerpt-relative start and end of each run of repeated windows."""
        starts = concat_ranges(self.offsets, self.n_windows)
        starts = starts[self.repeated[self.classes[starts]]]
        first = starts[np.diff(starts, prepend=-2) > 1]
        last = starts[np.diff(starts, append=len(self.classes) + 2) > 1]
        excerpt_indices = np.searchsorted(self.offsets, first, side="right") - 1
        return (
            excerpt_indices,
            first - self.offsets[excerpt_indices],
            last + self.width - self.offsets[excerpt_indices],
        )
