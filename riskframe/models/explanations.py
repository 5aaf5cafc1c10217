"""Decomposes a margin into a base value and per-feature contributions along each row's decision paths.

A node's expected value is the mean leaf value of the background rows that reach it. Each split attributes the
change in expected value to its feature (Saabas, 2014), so the base value and contributions sum exactly to the margin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.literals import array, double, text
from riskframe.models.nodes import ModelSet
from riskframe.models.tree_walk import Tree, to_feature_columns, predict_leaf_indices
from riskframe.operators.columns import Expressions


def explain_margins(
    df: DataFrame,
    background: DataFrame,
    models: ModelSet,
    features: Expressions,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols``, ``feature``, and ``contribution``, ``base_margin`` and ``margin`` averaged over the models.

    A row's contributions depend only on the leaves it reaches, so they are precomputed per leaf. Neither
    DataFrame is shuffled, and only per-leaf counts are collected to the driver.
    """
    trees = models.trees
    n_features = len(models.features)
    n_models = len(models.rounds)
    all_trees = [tree for model in trees.value.values() for tree in model]
    base_values, contribution_tables = zip(
        *map(
            _compute_leaf_contributions,
            all_trees,
            _count_rows_per_leaf(background, models, features),
        )
    )
    broadcast_contributions = df.sparkSession.sparkContext.broadcast(
        contribution_tables
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = [tree for model in trees.value.values() for tree in model]
        for batch in batches:
            *passthrough, feature_values = batch.columns
            columns = to_feature_columns(feature_values, n_features)
            totals = np.zeros(columns.shape)
            margin = np.zeros(len(batch))
            for tree, (feature_indices, leaf_contributions) in zip(
                forest, broadcast_contributions.value
            ):
                leaves = predict_leaf_indices(tree, columns)
                totals[feature_indices] += leaf_contributions.take(leaves, axis=1)
                margin += tree[1].take(leaves)
            contributions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * n_features, totals.T.ravel()
            )
            yield pa.record_batch(
                [*passthrough, contributions, pa.array(margin)],
                names=[*keep_cols, "totals", "margin"],
            )

    schema = df.selectExpr(
        *keep_cols, "array(0D) AS totals", "0D AS margin"
    ).schema.toNullable()
    summed = df.selectExpr(
        *keep_cols, f"{models.inputs(features)} AS _values"
    ).mapInArrow(explain_batches, schema)
    return summed.selectExpr(
        *keep_cols, "margin", "posexplode(totals) AS (position, total)"
    ).selectExpr(
        *keep_cols,
        f"{array(map(text, models.features), 'STRING')}[position] AS feature",
        f"total / {n_models} AS contribution",
        f"{double(sum(base_values) / n_models)} AS base_margin",
        f"margin / {n_models} AS margin",
    )


def _count_rows_per_leaf(
    df: DataFrame, models: ModelSet, features: Expressions
) -> list[np.ndarray]:
    """Count the rows that reach each leaf, returning one array per tree."""
    trees = models.trees
    n_features = len(models.features)
    end_offsets = np.cumsum(
        [len(leaf_values) for model in trees.value.values() for _, leaf_values in model]
    )

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = [tree for model in trees.value.values() for tree in model]
        leaf_counts = np.zeros(end_offsets[-1], np.int64)
        for batch in batches:
            columns = to_feature_columns(batch[0], n_features)
            for tree, counts in zip(forest, np.split(leaf_counts, end_offsets[:-1])):
                counts += np.bincount(
                    predict_leaf_indices(tree, columns), minlength=len(counts)
                )
        yield pa.record_batch(
            {
                "leaf": np.flatnonzero(leaf_counts),
                "n_rows": leaf_counts[leaf_counts > 0],
            }
        )

    partial_counts = df.selectExpr(f"{models.inputs(features)} AS _values").mapInArrow(
        count_rows, "leaf BIGINT, n_rows BIGINT"
    )
    leaves, n_rows = partial_counts.groupBy("leaf").sum("n_rows").toArrow().columns
    totals = np.zeros(end_offsets[-1])
    totals[leaves.to_numpy()] = n_rows.to_numpy()
    return np.split(totals, end_offsets[:-1])


def _compute_leaf_contributions(
    tree: Tree, leaf_counts: np.ndarray
) -> tuple[float, tuple[np.ndarray, np.ndarray]]:
    """Return the root's expected value, the tree's feature indices, and each feature's contribution per leaf."""
    root, leaf_values = tree
    path_contributions: dict[int, Counter] = {}

    def get_leaves(node: int | tuple) -> list[int]:
        return (
            [node]
            if isinstance(node, int)
            else get_leaves(node[-2]) + get_leaves(node[-1])
        )

    def compute_expected_value(node: int | tuple, parent_value: float) -> float:
        if isinstance(node, int):
            return leaf_values[node]
        leaves = get_leaves(node)
        n_rows = leaf_counts[leaves].sum()
        return (
            leaf_counts[leaves] @ leaf_values[leaves] / n_rows
            if n_rows
            else parent_value
        )

    def traverse(node: int | tuple, node_value: float, contributions: Counter) -> None:
        if isinstance(node, int):
            path_contributions[node] = contributions
            return
        for child in node[-2:]:
            child_contributions = contributions.copy()
            child_value = compute_expected_value(child, node_value)
            child_contributions[node[0]] += child_value - node_value
            traverse(child, child_value, child_contributions)

    base_value = compute_expected_value(root, 0.0)
    traverse(root, base_value, Counter())
    feature_indices = np.array(
        sorted(set().union(*path_contributions.values())), np.intp
    )
    leaf_contributions = [
        [path_contributions[leaf][feature_index] for leaf in range(len(leaf_values))]
        for feature_index in feature_indices.tolist()
    ]
    return base_value, (
        feature_indices,
        np.array(leaf_contributions, float).reshape(
            len(feature_indices), len(leaf_values)
        ),
    )
