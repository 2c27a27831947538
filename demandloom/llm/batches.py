"""Helpers for processing text in Python in byte-limited slices, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4_000_000

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    With the 64 MB default, each core holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 95 // 100)


def iter_byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into smaller batches based on the byte size of `column`."""
    for batch in batches:
        for row_slice in iter_byte_slices(batch[column], max_bytes):
            yield batch[row_slice]


def apply_text_udf(
    batch_fn: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column,
    *other_cols: Column,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to byte-limited slices of `text` and `other_cols`."""

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        chunks = [
            batch_fn(*(array[rows] for array in arrays))
            for rows in iter_byte_slices(arrays[0])
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it in a filter.
    return F.arrow_udf(
        apply_to_slices, from_arrow_type(return_type)
    ).asNondeterministic()(text, *other_cols)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array) -> bytes:
    return b"".join(texts.cast(pa.binary()).to_pylist())


def sliding_uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 at each byte offset from 0 through `len(data)`, zero-padding the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
