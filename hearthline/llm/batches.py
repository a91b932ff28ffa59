"""Helpers for applying Python functions to Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, as the UDFs expect."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` bytes (for strings) or elements (for lists)."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // slice_size)) + 1).tolist(),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if stop > start)


def make_batched_udf(
    function: Callable[..., Sequence], schema_ddl: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl`` for each row.

    ``function`` receives a slice of each argument, sized by the first argument, and returns one
    sequence of values per field. Results are yielded per slice, so working memory is bounded by
    the slice size and the longest text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arguments[0], slice_size):
                results = function(*(argument[row_slice] for argument in arguments))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_type)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))
            # Python workers are reused and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return arrow_udf(evaluate, schema)


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, appending ``terminator`` to each, and return the bytes and offsets."""
    binary_type = pa.large_binary()
    joined = pc.binary_join_element_wise(
        texts.cast(binary_type),
        pa.scalar(terminator, binary_type),
        pa.scalar(b"", binary_type),
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. The segments must cover all values."""
    non_empty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), sums.dtype)
    result[non_empty] = sums
    return result
