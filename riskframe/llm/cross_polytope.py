"""Cross-polytope locality-sensitive hashing (LSH) with multiprobe (Andoni et al., 2015).

Each hash randomly rotates a unit vector and returns the nearest signed axis (vertex). The rotation is approximated
by three rounds of sign flips, each followed by a fast Hadamard transform. Two hashes identify a cell (bucket) in a
table. A query probes its own cells first, and then those of its next nearest vertices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskframe.llm.batches import lengths_to_offsets, concat_ranges

AXES = 64
VERTICES = 2 * AXES
CELLS = VERTICES**2

_SIGN_FLIP_ROUNDS = 3
_VALUES_PER_BATCH = 1 << 17
# _PROBE_ORDER lists pairs of vertex ranks, most promising first. _PROBE_RANK maps each pair to its index in that order.
_RANKS = np.arange(VERTICES)
_PROBE_ORDER = np.argsort(
    np.outer(_RANKS + 1, _RANKS + 1).ravel(), kind="stable"
).astype(np.int16)
_PROBE_RANK = np.argsort(_PROBE_ORDER).reshape(VERTICES, VERTICES).astype(np.int16)


class CrossPolytopeHash:
    """Hash functions for all LSH tables. Probe number p of a query targets table p modulo ``tables``."""

    def __init__(self, dimension: int, tables: int, seed: int) -> None:
        self.dimension, self.tables = dimension, tables
        self._width = max(1 << (dimension - 1).bit_length(), AXES)
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (_SIGN_FLIP_ROUNDS, self._width, 1, 2 * tables)
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell in each table."""
        nearest_vertices = np.concatenate(
            [similarities.argmax(axis=-1) for similarities in self._closeness(vectors)]
        )
        return (nearest_vertices[..., 0] * VERTICES + nearest_vertices[..., 1]).astype(
            np.int16
        )

    def preferences(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each vector, yield the vertices sorted from nearest to farthest, indexed by table and hash."""
        for similarities in self._closeness(vectors):
            yield from np.argsort(-similarities, axis=-1, kind="stable")

    def probe_plan(self, num_probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the table index and the two vertex ranks for each of the first ``num_probes`` probes."""
        probe_ranks, table_ids = np.divmod(
            np.arange(min(num_probes, self.tables * CELLS)), self.tables
        )
        return table_ids, *np.divmod(
            _PROBE_ORDER[probe_ranks].astype(np.int64), VERTICES
        )

    def probes_to_reach(
        self, vertex_order: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return the number of probes a query needs to find each vector, given the vectors' ``cells``."""
        vertex_ranks = np.argsort(vertex_order, axis=-1)
        table_ids = np.arange(self.tables)
        probe_ranks = _PROBE_RANK[
            vertex_ranks[table_ids, 0, cells // VERTICES],
            vertex_ranks[table_ids, 1, cells % VERTICES],
        ].astype(np.int64)
        return (probe_ranks * self.tables + table_ids).min(axis=1) + 1

    def _closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batched inner products of rotated vectors with the vertices, shaped (vector, table, hash, vertex)."""
        batch_size = max(_VALUES_PER_BATCH // self._signs[0].size, 1)
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            rotated = np.zeros((self._width, len(batch), 2 * self.tables), np.float32)
            rotated[: self.dimension] = (batch.T / np.linalg.norm(batch, axis=1))[
                :, :, None
            ]
            for signs in self._signs:
                rotated = hadamard_transform(rotated * signs)
            projections = (
                rotated[:AXES]
                .transpose(1, 2, 0)
                .reshape(len(batch), self.tables, 2, AXES)
            )
            yield np.concatenate([projections, -projections], axis=-1)


class HashTables:
    """Inverted index from each table's cells to the rows of one shard."""

    def __init__(self, cells: np.ndarray) -> None:
        self._size, tables = cells.shape
        keys = (cells + CELLS * np.arange(tables)).ravel()
        self._rows = (np.argsort(keys) // tables).astype(np.int32)
        self._offsets = lengths_to_offsets(
            np.bincount(keys, minlength=tables * CELLS)
        ).astype(np.int32)

    def probe(
        self, vertex_order: np.ndarray, plan: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return a boolean mask of the rows in the cells that a query probes."""
        table_ids, first_ranks, second_ranks = plan
        keys = (
            table_ids * CELLS
            + vertex_order[table_ids, 0, first_ranks] * VERTICES
            + vertex_order[table_ids, 1, second_ranks]
        )
        starts = self._offsets[keys]
        candidate_mask = np.zeros(self._size, bool)
        candidate_mask[
            self._rows[concat_ranges(starts, self._offsets[keys + 1] - starts)]
        ] = True
        return candidate_mask


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform in place along axis 0, whose length must be a power of two."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return values
