"""Caches token ids per distinct text segment. Words repeat so often that this saves most of a tokenizer's work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.batches import to_binary_array, slice_by_bytes, flatten_lists

CACHE_BYTES = 64 << 20

_NEW_BYTES_PER_BATCH = 1 << 18


class TokenizationCache:
    """Memoizes ``encode_fn``, a function from binary values to lists of token ids.

    The cache is cleared when it exceeds ``max_bytes``. Its contents affect only performance, never the result.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._forget()

    def encode(
        self, text_bytes: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts delimited by ``offsets``, and the offsets of each text's ids.

        ``split_mask`` marks each pair of adjacent bytes where the text can be split without changing its token ids.
        """
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(text_bytes, boundaries).dictionary_encode()
        cache_indices = self._rows_of(segments.dictionary)
        ids, segment_offsets = flatten_lists(
            self._ids.take(cache_indices).take(segments.indices)
        )
        return ids, segment_offsets[np.searchsorted(boundaries, offsets)]

    def _rows_of(self, distinct_segments: pa.Array) -> np.ndarray:
        if self._units.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        segment_indices = (
            pc.index_in(self._units, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )

        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._units) + np.arange(len(misses))
        encoded = [
            self._encode(misses[row_slice])
            for row_slice in slice_by_bytes(misses, _NEW_BYTES_PER_BATCH)
        ]
        self._units = pa.concat_arrays([self._units, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _forget(self) -> None:
        self._units, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
