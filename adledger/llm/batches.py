"""Helpers for running Arrow UDFs in bounded memory, regardless of the text lengths in a batch."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from adledger.scratch import materialize
from adledger.session import session_options

Value = TypeVar("Value")
ArrayFunction = Callable[[pa.Array], pa.Array]

_SLICE_LENGTH = 2**20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def iter_slices(values: pa.Array, length: int = _SLICE_LENGTH) -> Iterator[pa.Array]:
    """Yield row-aligned slices of a string or list array, of about ``length`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // length
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:stop]
        # Arrow's pool retains freed memory; release it so that NumPy and Python can reuse it.
        pa.default_memory_pool().release_unused()


def sliced_udf(func: ArrayFunction, return_type: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF for small results. Several in one projection share a Python worker."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices(values)])

    return arrow_udf(apply_in_slices, return_type)


def streaming_udf(func: ArrayFunction, return_type: str) -> Callable[[Column], Column]:
    """Create an iterator Arrow UDF that streams large results from the worker slice by slice.

    It is marked nondeterministic only to stop the optimizer from duplicating it into a filter.
    """

    def stream_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return arrow_udf(stream_slices, return_type).asNondeterministic()


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame using small Arrow batches to leave Python workers more memory."""
    with session_options(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df, label)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Value], *data
) -> Callable[[], Value]:
    """Broadcast plain, bounded-size data; return a getter that calls ``factory`` once per worker.

    The result is cached in the Python worker's copy of the broadcast and is released with it.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Value:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one row per NumPy array, reinterpreted as ``dtype``."""
    values = np.concatenate(arrays).view(dtype) if arrays else np.empty(0, dtype)
    return list_array_from_lengths(pa.array(values), [len(array) for array in arrays])


def list_array_from_lengths(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
