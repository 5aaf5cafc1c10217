"""Vectorised tree traversal over a single Arrow batch, run on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# A node is either a leaf index or a split: (feature index, threshold, missing_left, left, right).
# A tree is a (root node, leaf values) pair.
Tree = tuple[int | tuple, np.ndarray]


def to_feature_columns(feature_values: pa.ListArray, num_features: int) -> np.ndarray:
    """Transpose per-row feature lists into one contiguous array per feature, converting NULL to NaN."""
    flat_values = feature_values.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        flat_values.reshape(len(feature_values), num_features).T
    )


def iter_staged_margins(
    trees: Sequence[Tree], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cumulative margins after each tree. The same array is updated in place."""
    margins = np.zeros(columns.shape[1])
    for root, leaf_values in trees:
        margins += leaf_values.take(
            _traverse_node(root, columns, np.min_scalar_type(len(leaf_values) - 1))
        )
        yield margins


def predict_margins(trees: Sequence[Tree], columns: np.ndarray) -> np.ndarray:
    """Return each row's margin, summed over all trees."""
    *_, margins = iter_staged_margins(trees, columns)
    return margins


def predict_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    root, leaf_values = tree
    return np.broadcast_to(
        _traverse_node(root, columns, np.min_scalar_type(len(leaf_values) - 1)),
        columns.shape[1],
    )


def _traverse_node(
    node: int | tuple, columns: np.ndarray, leaf_dtype: np.dtype
) -> int | np.ndarray:
    if isinstance(node, int):
        return node
    feature_index, threshold, missing_left, left, right = node
    # Comparisons with NaN are false, so test for the branch that missing values do not take.
    if missing_left:
        takes_other = columns[feature_index] > threshold
        default_branch = left
        other_branch = right
    else:
        takes_other = columns[feature_index] <= threshold
        default_branch = right
        other_branch = left
    default_branch = _traverse_node(default_branch, columns, leaf_dtype)
    other_branch = _traverse_node(other_branch, columns, leaf_dtype)
    # Branchless equivalent of np.where(takes_other, other_branch, default_branch), and several times faster.
    return default_branch ^ (
        takes_other.view(np.uint8).astype(leaf_dtype, copy=False)
        * (default_branch ^ other_branch)
    )


# Pickle this module by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
