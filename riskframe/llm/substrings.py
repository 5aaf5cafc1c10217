"""Substring deduplication: removes passages seen earlier in the same document or in one with a smaller id.

Every sliding window of words is hashed and shuffled by hash to find duplicates. The duplicates are then shuffled
by document and merged into intervals. Windows are shuffled in packed blocks, at under ten bytes per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, octet_length

from riskframe.llm.batches import (
    slice_by_bytes,
    to_list_array,
    iter_with_memory_release,
)
from riskframe.llm.documents import (
    TEXT_OR_EMPTY,
    drop_null_ids,
    get_unused_column_name,
    select_id_and_text,
)
from riskframe.llm.expressions import WORD_PATTERN
from riskframe.llm.window_parcels import (
    WINDOW_BATCH_SCHEMA,
    WindowPartitioner,
    extract_positions,
)
from riskframe.llm.word_windows import (
    WindowPositions,
    hash_windows,
    concat_positions,
    split_duplicate_windows,
    unpack_positions,
)

WINDOW_WORDS = 20
BUCKET_BYTES = 6 << 20

_MIN_BUCKETS = 16
_INTERVALS_SQL_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove words covered by a duplicate window from ``text``, and add ``removed``, ``n_words`` and ``n_removed``.

    The first occurrence of a passage is kept, as is the whitespace between the remaining words.
    ``removed`` lists the intervals from ``find_removal_intervals``; ``n_words`` is the word count before removal.

    NULL texts and texts shorter than a window are unchanged. Copies of a row are not matched against each other,
    and rows with a NULL id are dropped. Other columns are preserved unless an output column has the same name.
    Empty input returns an empty result.
    """

    @arrow_udf("binary")
    def remove_intervals_udf(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        pairs = zip(texts, intervals.to_pylist())
        return pa.array(
            [
                (
                    _remove_intervals(text.as_py(), doc_intervals)
                    if doc_intervals
                    else None
                )
                for text, doc_intervals in pairs
            ],
            pa.binary(),
        )

    intervals_col = get_unused_column_name(docs)
    intervals = find_removal_intervals(docs, window, bucket_bytes).withColumnRenamed(
        "removed", intervals_col
    )
    joined = (
        drop_null_ids(docs)
        .join(intervals, "doc_id", "left")
        .select(docs["*"], intervals_col)
    )
    affected_text = expr(
        f"if({intervals_col} IS NOT NULL, CAST({TEXT_OR_EMPTY} AS BINARY), NULL)"
    )
    removed_expr = f"coalesce({intervals_col}, array())"
    output_columns = {
        "text": coalesce(
            remove_intervals_udf(affected_text, intervals_col).cast("string"), "text"
        ),
        "removed": expr(removed_expr),
        "n_words": expr(
            f"CAST(regexp_count({TEXT_OR_EMPTY}, {WORD_PATTERN}) AS BIGINT)"
        ),
        "n_removed": expr(
            f"aggregate({removed_expr}, 0L, (total, cut) -> total + cut.end - cut.start)"
        ),
    }
    return joined.withColumns(output_columns).drop(intervals_col)


def find_removal_intervals(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``removed``, the maximal word intervals covered by duplicate windows.

    Documents without duplicates are omitted. Intervals have zero-based ``start`` and exclusive ``end`` word offsets.
    There is one bucket per ``bucket_bytes`` of text, so task memory does not grow with the corpus. One hash selects
    the bucket and the other is compared within it. The false positive probability per window is therefore the
    bucket's window count divided by 2 ** 64, about 1e-13 at any corpus size.
    """
    corpus = select_id_and_text(docs)
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitioner = WindowPartitioner(
        max(math.ceil(total_bytes / bucket_bytes), _MIN_BUCKETS)
    )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], bucket_bytes)
        )
        return iter_with_memory_release(
            blocks
            for chunk in chunks
            for blocks in _build_window_batches(chunk, window, partitioner)
        )

    def find_duplicates(
        bucket_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sorted_chunks = map(
            WindowPositions.in_order,
            _find_duplicates_in_bucket(batches, bucket_bytes // 4),
        )
        return iter_with_memory_release(
            partitioner.pack(bucket_key[0].as_py(), duplicates.doc_ids, duplicates)
            for duplicates in sorted_chunks
        )

    def merge_windows(blocks: pa.Table) -> pa.Table:
        return _merge_intervals(extract_positions(blocks), window)

    # Sort for determinism: a retried task must find the same local duplicates and emit the same blocks.
    by_hash = partitioner.deliver(
        corpus.sortWithinPartitions("doc_id").mapInArrow(
            emit_windows, WINDOW_BATCH_SCHEMA
        )
    )
    by_document = partitioner.deliver(
        by_hash.applyInArrow(find_duplicates, WINDOW_BATCH_SCHEMA)
    )
    return by_document.applyInArrow(
        merge_windows, f"doc_id BIGINT, removed {_INTERVALS_SQL_TYPE}"
    )


def _build_window_batches(
    docs: pa.RecordBatch, window: int, partitioner: WindowPartitioner
) -> Iterator[pa.RecordBatch]:
    """Hash and pack windows, deduplicating map-side so that a frequent window's hash is shuffled once per batch."""
    doc_ids = docs["doc_id"].to_numpy()
    hashes, partition_keys, positions = hash_windows(doc_ids, docs["text"], window)
    is_first, duplicates = split_duplicate_windows(hashes, positions)
    duplicates = duplicates.in_order()
    yield partitioner.pack(
        doc_ids[0], partition_keys[is_first], positions.take(is_first), hashes[is_first]
    )
    yield partitioner.pack(doc_ids[0], duplicates.doc_ids, duplicates)


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[WindowPositions]:
    """Yield a bucket's duplicate windows chunk by chunk, keeping only the first occurrence of each hash as state."""
    hashes = np.empty(0, np.uint64)
    positions = WindowPositions(np.empty(0, np.int64), np.empty(0, np.int32))
    for chunk in _iter_window_chunks(batches, chunk_size):
        hashes = np.concatenate(
            [
                hashes,
                *(
                    np.frombuffer(hash_bytes, np.uint64)
                    for hash_bytes, _ in chunk
                    if hash_bytes
                ),
            ]
        )
        positions = concat_positions(
            [
                positions,
                *(
                    block_positions
                    for hash_bytes, block_positions in chunk
                    if hash_bytes
                ),
            ]
        )
        is_first, duplicates = split_duplicate_windows(hashes, positions)
        hashes = hashes[is_first]
        positions = positions.take(is_first)
        yield concat_positions(
            [
                duplicates,
                *(
                    block_positions
                    for hash_bytes, block_positions in chunk
                    if not hash_bytes
                ),
            ]
        )


def _iter_window_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[list[tuple[bytes | None, WindowPositions]]]:
    chunk, n_windows = [], 0
    for batch in batches:
        for hashes, packed in zip(batch["hashes"], batch["places"]):
            positions = unpack_positions(packed.as_py())
            chunk.append((hashes.as_py(), positions))
            n_windows += len(positions.starts)
            if n_windows >= chunk_size:
                yield chunk
                chunk, n_windows = [], 0
    yield chunk


def _merge_intervals(duplicates: WindowPositions, window: int) -> pa.Table:
    """Merge overlapping or adjacent windows into intervals for each document."""
    doc_ids, starts = duplicates.in_order()
    is_boundary = (np.diff(doc_ids) != 0) | (np.diff(starts) > window)
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    intervals = pa.StructArray.from_arrays(
        [starts[is_start], starts[is_end] + window], ["start", "end"]
    )
    unique_doc_ids, offsets = np.unique(doc_ids[is_start], return_index=True)
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "removed": to_list_array(intervals, np.append(offsets, len(intervals))),
        }
    )


def _remove_intervals(text: bytes, intervals: list[dict[str, int]]) -> bytes:
    """Remove the words in each interval along with their trailing whitespace."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [
        0,
        *word_starts.take(
            [interval[field] for interval in intervals for field in ("start", "end")],
            mode="clip",
        ),
        None,
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
