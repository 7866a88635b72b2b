"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.sources.shipping import ship_library

SLICE_BYTES = 2**21
BATCH_BYTES = 2**23

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at ``BATCH_BYTES`` if the session sets no limit.

    The default batch size is 64 MiB, and the executor and its Python worker hold several copies of each batch.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def schema_with_doc_id(df: DataFrame, fields: str) -> StructType:
    """Return a schema with the ``doc_id`` field of ``df`` followed by the fields in the DDL string ``fields``."""
    return StructType([df.schema["doc_id"], *StructType.fromDDL(fields)])


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns as NumPy or Arrow arrays."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(list(columns), names=names)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(to_record_batches, schema)


def map_values(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map rows of ``doc_id`` and one binary value to ``doc_id`` and the ``fields`` that ``compute`` returns."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches, 1, slice_bytes):
            yield batch["doc_id"], *compute(batch[1])

    return map_batches(df, transform, schema_with_doc_id(df, fields))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches, in order, into slices holding at most ``max_bytes`` of a binary column, plus one row."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to at most ``max_size``, excluding each slice's last element."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // max_size)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive lists to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the raw bytes of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary column. Inverse of ``pack``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
