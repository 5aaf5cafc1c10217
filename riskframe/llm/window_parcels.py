"""Shuffles windows in packed blocks, one per bucket. One row per window would be many times the corpus size.

Blocks shrink as the bucket count grows, so above ``MAX_DIRECT_BUCKETS`` the shuffle runs in two stages. Buckets
are divided into equal-sized groups, and each source emits one block per group. An intermediate bucket in that
group receives blocks from as many sources as the group has buckets, and repacks them by final bucket. This keeps
blocks full for corpora of up to hundreds of terabytes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from riskframe.llm.batches import flatten_binary, group_indices_by_key
from riskframe.llm.word_windows import (
    WindowPositions,
    concat_positions,
    unpack_positions,
)

# One row per block. A block with NULL ``hashes`` holds known duplicates. In a two-stage shuffle, ``onward`` holds
# each window's final bucket as an offset within its group.
WINDOW_BATCH_SCHEMA = "bucket INT, hashes BINARY, places BINARY, onward BINARY"
MAX_DIRECT_BUCKETS = 10_000

_WINDOW_BATCH_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "hashes": pa.binary(),
        "places": pa.binary(),
        "onward": pa.binary(),
    }
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowPartitioner:
    """Hash-partitions windows into ``n_buckets`` by a 64-bit key, limiting each task to about one bucket of data."""

    def __init__(self, n_buckets: int) -> None:
        self._buckets = n_buckets
        self._district = 1 if n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)

    def pack(
        self,
        source_id: int,
        keys: np.ndarray,
        positions: WindowPositions,
        hashes: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Pack windows, already sorted by position, into blocks. ``source_id`` is any integer identifying the source."""
        groups, bucket_offsets = np.divmod(
            _hash_partition(keys, self._buckets), self._district
        )
        intermediate_offset = _hash_partition(
            np.array([source_id], np.int64), self._district
        )
        return _pack_window_batches(
            groups * self._district + intermediate_offset,
            positions,
            hashes,
            bucket_offsets if self._district > 1 else None,
        )

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the blocks and group them by final bucket."""
        if self._district > 1:
            blocks = self._by_bucket(blocks).applyInArrow(
                lambda bucket_blocks: self._repack(bucket_blocks), WINDOW_BATCH_SCHEMA
            )
        return self._by_bucket(blocks)

    def _by_bucket(self, blocks: DataFrame) -> GroupedData:
        return blocks.repartition(self._buckets, "bucket").groupBy("bucket")

    def _repack(self, blocks: pa.Table) -> pa.Table:
        first_bucket = blocks["bucket"][0].as_py() // self._district * self._district
        repacked = []
        for mask in (blocks["hashes"].is_valid(), blocks["hashes"].is_null()):
            for batch in blocks.filter(mask).combine_chunks().to_batches():
                positions = extract_positions(batch)
                hashes = flatten_binary(batch["hashes"])[0].view(np.uint64)
                order = np.lexsort((positions.starts, positions.doc_ids))
                buckets = first_bucket + flatten_binary(batch["onward"])[0].view(
                    np.uint16
                )[order].astype(np.int64)
                repacked.append(
                    _pack_window_batches(
                        buckets,
                        positions.take(order),
                        hashes[order] if len(hashes) else None,
                        None,
                    )
                )
        return pa.Table.from_batches(repacked, _WINDOW_BATCH_ARROW_SCHEMA)


def extract_positions(blocks: pa.Table | pa.RecordBatch) -> WindowPositions:
    """Unpack and concatenate the window positions of all blocks."""
    return concat_positions(
        [unpack_positions(packed.as_py()) for packed in blocks["places"]]
    )


def _hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (keys.view(np.uint64) * _HASH_MULTIPLIER >> 24) % n_partitions


def _pack_window_batches(
    buckets: np.ndarray,
    positions: WindowPositions,
    hashes: np.ndarray | None,
    bucket_offsets: np.ndarray | None,
) -> pa.RecordBatch:
    blocks = [
        {
            "bucket": bucket,
            "hashes": None if hashes is None else hashes[indices].tobytes(),
            "places": positions.take(indices).packed(),
            "onward": (
                None
                if bucket_offsets is None
                else bucket_offsets[indices].astype(np.uint16).tobytes()
            ),
        }
        # Downcast to the smallest integer dtype for a faster sort.
        for bucket, indices in group_indices_by_key(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        )
    ]
    return pa.RecordBatch.from_pylist(blocks, _WINDOW_BATCH_ARROW_SCHEMA)
