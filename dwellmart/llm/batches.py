"""Process Arrow batches in bounded-size slices so that task memory does not grow with input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import dwellmart

# Serialize the UDF code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(dwellmart)

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 17


def map_texts(
    texts: Column, batch_fn: Callable[[list], Iterable], result_type: str
) -> Column:
    """Apply `batch_fn` to successive slices of the non-null `texts` column using an Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it inside filters.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        slices = slice_by_size(iter_texts(batch), len)
        return pa.chunked_array(
            [pa.array(batch_fn(part), arrow_type) for part in slices], arrow_type
        ).combine_chunks()

    return arrow_udf(process_batch, data_type).asNondeterministic()(texts)


def iter_texts(texts: pa.Array) -> Iterator[str | bytes]:
    """Iterate over an array of non-null values. Spark strings may hold invalid UTF-8, which is decoded as U+FFFD."""
    data = (text.as_buffer().to_pybytes() for text in texts)
    return (
        (raw.decode(errors="replace") for raw in data)
        if texts.type in (pa.string(), pa.large_string())
        else data
    )


def slice_by_size(
    items: Iterable, size_fn: Callable[..., int], limit: int = SLICE_BYTES
) -> Iterator[list]:
    """Yield lists of consecutive items, ending each list as soon as its total size reaches `limit`."""
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        size += size_fn(item)
        if size >= limit:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
