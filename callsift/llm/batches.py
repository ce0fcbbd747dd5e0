"""Apply vectorized functions to a text column in batches of bounded byte size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.session import register_pickle_by_value

# Intermediate arrays use about 20x the memory of their text, so Spark's batches are split further.
SLICE_BYTES = 2 * 2**20

T = TypeVar("T")


def broadcast_with_code(df: DataFrame, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size with its code, so executors need not install the package."""
    register_pickle_by_value()
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles to the wrapped value, which is serialized with cloudpickle.

    Broadcasts use standard pickle, which serializes classes only by reference.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices that each total under ``limit``, excluding the last row."""
    slice_ids = offsets(sizes)[:-1] // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(bounds) if end > start]


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``slice_bytes`` each, without splitting any text."""
    return slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the :func:`sanitize_text` output, returning one value per text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])

    register_pickle_by_value()
    # Catalyst would evaluate a deterministic UDF a second time for any filter on its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        sanitize_text(text)
    )
