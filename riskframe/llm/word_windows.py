"""Rabin-Karp hashing of word windows, and compact serialization of their positions for the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from riskframe.llm.batches import lengths_to_offsets, concat_ranges

# Odd multipliers of two independent polynomial hashes modulo 2 ** 64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_POSITION_DTYPE = np.dtype([("id_step", "<i8"), ("start", "<i4")])


class WindowPositions(NamedTuple):
    """The document id and starting word index of each window."""

    doc_ids: np.ndarray
    starts: np.ndarray

    def take(self, indexer: np.ndarray) -> WindowPositions:
        """Return the positions selected by an index array or boolean mask."""
        return WindowPositions(self.doc_ids[indexer], self.starts[indexer])

    def in_order(self) -> WindowPositions:
        """Return the positions sorted by document id and start."""
        return self.take(np.lexsort((self.starts, self.doc_ids)))

    def packed(self) -> bytes:
        """Serialize id deltas and starts as compressed byte planes. Sorted positions take under two bytes each."""
        records = np.empty(len(self.starts), _POSITION_DTYPE)
        records["id_step"], records["start"] = (
            np.diff(self.doc_ids, prepend=0),
            self.starts,
        )
        return zstandard.compress(
            records.view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize).T.tobytes(), 1
        )


def unpack_positions(packed: bytes) -> WindowPositions:
    """Deserialize the output of ``WindowPositions.packed``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _POSITION_DTYPE.itemsize, -1
    )
    records = planes.T.ravel().view(_POSITION_DTYPE)
    return WindowPositions(np.cumsum(records["id_step"]), records["start"].copy())


def concat_positions(parts: Sequence[WindowPositions]) -> WindowPositions:
    """Concatenate several ``WindowPositions`` into one."""
    return WindowPositions(*map(np.concatenate, zip(*parts)))


def hash_windows(
    doc_ids: np.ndarray, texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, WindowPositions]:
    """Return two independent 64-bit hashes and the position of every sliding window of ``window`` words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(trimmed)
    word_counts = pc.list_value_length(words).to_numpy()
    # Arrow splits an empty text into one empty word, which must not produce a window.
    window_counts = np.maximum(word_counts - window + 1, 0) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    window_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts)

    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    word_hashes = np.frombuffer(digests, np.uint64).reshape(-1, len(_HASH_BASES)).T
    hashes_a, hashes_b = (
        _compute_rolling_hash(row[encoded.indices.to_numpy()], base, window)[
            window_starts
        ]
        for row, base in zip(word_hashes, _HASH_BASES)
    )
    return (
        hashes_a,
        hashes_b,
        WindowPositions(
            np.repeat(doc_ids, window_counts),
            concat_ranges(0, window_counts).astype(np.int32),
        ),
    )


def split_duplicate_windows(
    hashes: np.ndarray, positions: WindowPositions
) -> tuple[np.ndarray, WindowPositions]:
    """Return a mask of the first occurrence of each hash, and the positions of later occurrences.

    A position that appears twice because of a duplicate input row is not a duplicate of itself.
    """
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    has_duplicate = np.zeros(len(hashes), bool)
    has_duplicate[order[1:][equals_next]] = has_duplicate[order[:-1][equals_next]] = (
        True
    )
    candidates = np.flatnonzero(has_duplicate)
    candidates = candidates[
        np.lexsort(
            (
                positions.starts[candidates],
                positions.doc_ids[candidates],
                hashes[candidates],
            )
        )
    ]

    same_hash = np.diff(hashes[candidates]) == 0
    different_position = (np.diff(positions.doc_ids[candidates]) != 0) | (
        np.diff(positions.starts[candidates]) != 0
    )
    is_first = np.ones(len(hashes), bool)
    is_first[candidates[1:][same_hash]] = False
    return is_first, positions.take(candidates[1:][same_hash & different_position])


def _compute_rolling_hash(values: np.ndarray, base: int, window: int) -> np.ndarray:
    """Compute ``sum(values[i + j] * base ** j)`` for every window start i, as a difference of prefix sums."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(base, -1, 2**64), np.uint64)
    )
