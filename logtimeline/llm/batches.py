"""Helpers for processing Arrow batches in slices to bound task memory regardless of input size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def slice_batch(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `limit` bytes. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > limit:
        yield from slice_batch(batch.slice(0, len(batch) // 2), limit)
        yield from slice_batch(batch.slice(len(batch) // 2), limit)
    elif len(batch):
        yield batch


def map_slices(df: DataFrame, fn: Callable[..., Sequence], schema: str) -> DataFrame:
    """Apply `fn` to each slice. `fn` takes and returns columns, and may change the row count."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch):
                yield pa.record_batch(list(fn(*part.columns)), schema=arrow_schema)

    return df.mapInArrow(_copy_function_name(fn, wrapper), schema)


def apply_arrow_udf(
    fn: Callable[..., Sequence], schema: str, *columns: Column | str
) -> Column:
    """Apply `fn` as a struct-valued Arrow UDF. `fn` takes and returns the columns of a slice."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def wrapper(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): array for i, array in enumerate(arrays)})
        parts = [
            pa.record_batch(list(fn(*part.columns)), schema=arrow_schema)
            for part in slice_batch(batch)
        ]
        return pa.concat_batches(parts).to_struct_array()

    return F.arrow_udf(_copy_function_name(fn, wrapper), schema)(*columns)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes without validation. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, plus the final end offset."""
    return lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _copy_function_name(fn: Callable, wrapper: Callable) -> Callable:
    """Name `wrapper` after `fn` so that query plans show the wrapped function's name."""
    wrapper.__name__ = getattr(fn, "func", fn).__name__.lstrip("_")
    return wrapper
