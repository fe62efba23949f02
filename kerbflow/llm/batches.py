"""Utilities for processing Arrow batches in bounded-size chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, setting the session's Arrow batch size limit to 6 MB if it is unset.

    Several copies of each batch are held outside the executor heap, and Spark's default limit is 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 6 * MEGABYTE)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with borrowed_memory():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


@contextmanager
def borrowed_memory() -> Iterator[None]:
    """Temporarily switch Arrow to the system allocator used by NumPy, releasing unused memory on entry and exit.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    # PyArrow releases the currently active pool, regardless of which pool the method is called on.
    original_pool.release_unused()
    pa.set_memory_pool(system_pool)
    system_pool.release_unused()
    try:
        yield
    finally:
        system_pool.release_unused()
        pa.set_memory_pool(original_pool)


def slice_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``most_bytes`` of string and binary data.

    An oversized row gets its own slice. Each row adds 256 bytes of overhead, which also bounds the row count.
    """
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        row_ends, start = np.cumsum(row_sizes), 0
        while start < len(batch):
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        row_ends,
                        row_ends[start] - row_sizes[start] + most_bytes,
                        "right",
                    )
                ),
            )
            yield batch.slice(start, end - start)
            start = end


def make_batch_converter(
    schema: str,
) -> Callable[[Iterable[tuple]], Iterator[pa.RecordBatch]]:
    """Return an executor-side function that converts tuples matching ``schema`` into batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def to_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in rows:
            buffer.append(row)
            size += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, (bytes, str, list))
            )
            if size >= 2 * MEGABYTE:
                yield to_batch(buffer)
                buffer, size = [], 0
        if buffer:
            yield to_batch(buffer)

    return to_batches


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which yields tuples matching ``schema``."""
    to_batches = make_batch_converter(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in slice_batches(batches)
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        return to_batches(func(rows))

    return map_batches(df, process_partition, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their start offsets. The last offset is the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets. The last offset is the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``targets``. Return a found mask and indices, which are only meaningful where found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, bool), np.zeros(targets.shape, np.intp)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return sorted_values[indices] == targets, indices
