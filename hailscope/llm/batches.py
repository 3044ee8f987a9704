"""Helpers for processing Arrow batches in bounded-size slices within a task."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Shipped = TypeVar("Shipped")

# Vectorized operations need a few dozen bytes of memory per byte of input text.
SLICE_BYTES = 2**20


def pickle_by_value(obj: Shipped) -> Shipped:
    """Register this package for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return obj


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(pickle_by_value(value)))


class _PickleByValueWrapper:
    """Unpickles to the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield one or more consecutive slices, each exceeding ``limit`` by at most its last item."""
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, piece_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``piece_bytes`` of text in the non-null ``column``."""
    for batch in filter(len, batches):
        for rows in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), piece_bytes
        ):
            yield batch[rows]


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated non-null texts and their offsets, including the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``func`` to slices of ``texts`` as an Arrow UDF that returns one value per text."""

    def apply(batch):
        sizes = pc.binary_length(batch).to_numpy()
        return pa.concat_arrays([func(batch[rows]) for rows in slice_by_size(sizes)])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(pickle_by_value(apply), result_type).asNondeterministic()(texts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, piece_bytes: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Rebatch input sorted by the numeric column ``key`` so that no key spans two batches."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        if pending.nbytes >= piece_bytes:
            keys = pending[key].to_numpy()
            if split_point := int(np.searchsorted(keys, keys[-1])):
                yield pending[:split_point]
                pending = pending[split_point:]
    if pending:
        yield pending


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned 64-bit integers."""
    values = (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> 32)
