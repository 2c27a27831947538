"""Helpers for running NumPy on Arrow batches, for the few steps that SQL cannot express."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_PACKED = "_packed_batch"


def map_arrow_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    *,
    inputs: Sequence[str],
    keep: Sequence[str],
    adds: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Return the `keep` columns followed by the columns that `batch_fn` computes from `inputs`.

    `adds` is the DDL schema of the new columns. `batch_rows` limits memory use per call. Unlike a
    scalar UDF, this evaluates each row once, even if the optimiser pushes down later filters.
    """
    keep = list(keep)
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(adds)]
    )
    names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batch_rows, batches):
            yield pa.record_batch(
                [*batch.select(keep).columns, *batch_fn(batch)], names=names
            )

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(map_partition, schema)


def sum_arrow_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    batch_rows: int = 2_000,
) -> np.ndarray:
    """Reduce each batch to a small array with `batch_fn` and return the element-wise sum.

    `df` can also be the output of `serialize_batches`; `batch_fn` then gets deserialized batches.
    """
    is_serialized = df.columns == [_PACKED]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _split_batches(
            batch_rows, _deserialize_batches(batches) if is_serialized else batches
        )
        subtotal = sum(map(batch_fn, chunks), np.zeros(shape)).ravel()
        yield pa.record_batch({"cell": np.arange(subtotal.size), "value": subtotal})

    sums_df = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    total = np.zeros(shape)
    for flat_index, value in sums_df.collect():
        total.flat[flat_index] = value
    return total


def serialize_batches(df: DataFrame, batch_rows: int) -> DataFrame:
    """Serialize each batch to a single compressed Arrow IPC value.

    Persisting the result avoids converting every field to Arrow again on each pass.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in _split_batches(batch_rows, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({_PACKED: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_partition, f"{_PACKED} binary")


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for value in batch[_PACKED]:
            yield from pa.ipc.open_stream(value.as_buffer(), options=options)


def _split_batches(
    max_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it doesn't require a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = [pa.array(column) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def list_column_to_numpy(column: pa.Array) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row, filling null elements with 0."""
    values = column.flatten()
    end_offsets = np.cumsum(column.value_lengths().to_numpy())
    filled = values.fill_null(0) if values.null_count else values
    return np.split(filled.to_numpy(zero_copy_only=False), end_offsets[:-1])


def matrix_to_list_column(
    matrix: np.ndarray, lengths: np.ndarray | None = None
) -> pa.Array:
    """Convert a matrix to a list column, optionally truncating its rows to `lengths`."""
    n_rows, n_cols = matrix.shape
    if lengths is None:
        lengths = np.full(n_rows, n_cols)
        values = matrix.ravel()
    else:
        values = matrix[np.arange(n_cols) < lengths[:, None]]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
