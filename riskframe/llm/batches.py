"""NumPy and Arrow helpers for kernels that process batches of variable-length rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")


def iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's lazy ``batches`` with Arrow and NumPy sharing the system allocator, then release unused memory.

    Arrow's default allocator retains much of its freed memory even when asked to release it, and Spark reuses
    Python workers. Without this, a worker keeps both libraries' peak memory through all later stages, even when idle.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from batches
    finally:
        pa.set_memory_pool(original_pool)
        system_pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flat buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most one row, to bound kernel memory."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_by_bytes(values: pa.Array, target_bytes: int) -> list[slice]:
    """Apply ``slice_by_size`` to string or binary values using their byte lengths."""
    return slice_by_size(pc.binary_length(values).to_numpy(), target_bytes)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key and its indices, in ascending order."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    for indices in np.split(
        order, np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    ):
        if len(indices):
            yield int(keys[indices[0]]), indices


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    _, offsets, data = (large_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. NULL lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def broadcast_with_worker_cache(
    spark: SparkSession, load_model: Callable[[bytes], Built], model_bytes: bytes
) -> Callable[[], Built]:
    """Broadcast a serialized model and return a function that tasks call to get ``load_model(model_bytes)``.

    Each Python worker loads the model once and caches it for as long as it runs tasks for the same operator.
    """
    broadcast = spark.sparkContext.broadcast({"model": model_bytes})

    def get_model() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = load_model(cache["model"])
        return cache["built"]

    return get_model
