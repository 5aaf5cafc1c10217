"""Pairwise column comoments (means, squared deviations and cross products) over rows where both values are finite.

Results have shape (6, columns, columns). ``[:, a, b]`` holds the row count, the means of a and b, the sums of
their squared deviations, and the sum of the products of their deviations.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# A sum of squared deviations below this fraction of the raw sum of squares indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5
_CELLS_PER_BATCH = 1 << 20


def of_rows(columns: np.ndarray) -> np.ndarray:
    """Compute the comoments of an array of shape (columns, rows).

    Most pairs use matrix products of median-centred columns. These suffer catastrophic cancellation when a pair's
    values are tightly clustered far from the column median, so such pairs are recomputed around their own means.
    """
    is_finite = np.isfinite(columns)
    sorted_values = np.sort(np.where(is_finite, columns, np.inf), axis=1)
    medians = np.take_along_axis(
        sorted_values,
        np.maximum(is_finite.sum(axis=1, keepdims=True) - 1, 0) // 2,
        axis=1,
    )
    centres = np.where(np.isfinite(medians), medians, 0)
    centred = np.where(is_finite, columns - centres, 0)
    mask = is_finite.astype(float)

    counts = mask @ mask.T
    sums = centred @ mask.T
    raw_squares = centred**2 @ mask.T
    mean_offsets = sums / np.maximum(counts, 1)
    means = centres + mean_offsets
    squares = raw_squares - sums * mean_offsets
    result = np.stack(
        [
            counts,
            means,
            means.T,
            squares,
            squares.T,
            centred @ centred.T - sums * mean_offsets.T,
        ]
    )

    is_unstable = squares < _CANCELLATION_THRESHOLD * raw_squares
    unstable_pairs = np.argwhere(is_unstable | is_unstable.T)
    for pair_batch in np.array_split(
        unstable_pairs, 1 + len(unstable_pairs) * columns.shape[1] // _CELLS_PER_BATCH
    ):
        left, right = pair_batch.T
        both_finite = is_finite[left] & is_finite[right]
        values = np.where(both_finite, columns[pair_batch.T], 0)
        pair_means = values.sum(axis=2) / counts[left, right]
        deviations = np.where(both_finite, values - pair_means[:, :, None], 0)
        result[1:, left, right] = [
            *pair_means,
            *(deviations**2).sum(axis=2),
            deviations.prod(axis=0).sum(axis=1),
        ]
    result[1:3] *= counts > 0
    return result


def merged(current: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the comoments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    counts = current[0] + other[0]
    other_weight = other[0] / np.maximum(counts, 1)
    mean_deltas = other[1:3] - current[1:3]
    correction = (
        current[0]
        * other_weight
        * np.stack([*mean_deltas**2, mean_deltas[0] * mean_deltas[1]])
    )
    return np.stack(
        [
            counts,
            *(current[1:3] + other_weight * mean_deltas),
            *(current[3:] + other[3:] + correction),
        ]
    )


# Pickle this module by value so executors need NumPy installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
