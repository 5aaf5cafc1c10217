"""The node table, and its compact form for scoring.

``fold`` numbers the model and ``tree_no`` its trees, from 1. Node 0 is a tree's root. At a split, a row
goes left if its feature is at most ``threshold``, or is missing while ``missing_left`` is true. A model's
margin is the sum of the leaf values reached, in log-odds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe.errors import InvalidDataError
from riskframe.functions.literals import array
from riskframe.models.tree_walk import Tree
from riskframe.operators.columns import Expressions

NODE_SCHEMA = (
    "fold INT, tree_no INT, node_no INT, is_leaf BOOLEAN, feature STRING, threshold DOUBLE, "
    "missing_left BOOLEAN, left_no INT, right_no INT, leaf_value DOUBLE"
)
# Above five models of 10,000 trees with 34 leaves each; about 70 MB once broadcast.
MAX_NODES = 3_500_000


class Node(NamedTuple):
    """One row of the node table. The defaults are what a leaf or a split leaves unused."""

    fold: int
    tree_no: int
    node_no: int
    is_leaf: bool
    feature: str = ""
    threshold: float = 0.0
    missing_left: bool = False
    left_no: int = -1
    right_no: int = -1
    leaf_value: float = 0.0


class ModelSet:
    """The models of a node table, broadcast to the executors once their size has been checked.

    A model's size follows from its settings and not from the data, so scoring needs no shuffle.
    """

    def __init__(self, nodes: DataFrame, max_nodes: int = MAX_NODES) -> None:
        table = nodes.select(*Node._fields).limit(max_nodes + 1).toArrow()
        if not 0 < table.num_rows <= max_nodes:
            raise InvalidDataError(
                f"A set of models must have between 1 and {max_nodes} nodes."
            )
        rows = [
            Node(*row) for row in zip(*(column.to_pylist() for column in table.columns))
        ]

        self.features = sorted({node.feature for node in rows if not node.is_leaf})
        trees = _compile_models(
            rows, {feature: position for position, feature in enumerate(self.features)}
        )
        self.rounds = {fold: len(model) for fold, model in trees.items()}
        self.trees = nodes.sparkSession.sparkContext.broadcast(trees)

    def inputs(self, features: Expressions) -> str:
        """An array of just the features that the trees split on, so that a scan reads no others."""
        absent = [name for name in self.features if name not in features]
        if absent:
            raise InvalidDataError(
                f"The rows lack {len(absent)} features of the models, such as {absent[0]!r}."
            )
        return array((features[name] for name in self.features), "DOUBLE")


def truncate_to_round(nodes: DataFrame, last_rounds: Mapping[int, int]) -> DataFrame:
    """Cut each fold's model after its given round."""
    limits = ", ".join(f"{fold}, {last}" for fold, last in last_rounds.items())
    return nodes.filter(f"tree_no <= map({limits})[fold]")


def _compile_models(
    rows: list[Node], positions: Mapping[str, int]
) -> dict[int, list[Tree]]:
    by_tree: dict[tuple[int, int], dict[int, Node]] = defaultdict(dict)
    for node in rows:
        by_tree[node.fold, node.tree_no][node.node_no] = node

    models: dict[int, list[Tree]] = defaultdict(list)
    for (fold, tree_no), nodes in sorted(by_tree.items()):
        if tree_no != len(models[fold]) + 1:
            raise InvalidDataError(f"Model {fold} lacks tree {len(models[fold]) + 1}.")
        try:
            models[fold].append(_compile_tree(nodes, positions))
        except KeyError as absent:
            raise InvalidDataError(
                f"Tree {tree_no} of model {fold} lacks node {absent}."
            ) from None
    return dict(models)


def _compile_tree(nodes: Mapping[int, Node], positions: Mapping[str, int]) -> Tree:
    leaf_values: list[float] = []

    def nest(node: Node) -> int | tuple:
        if node.is_leaf:
            leaf_values.append(node.leaf_value)
            return len(leaf_values) - 1
        children = nest(nodes[node.left_no]), nest(nodes[node.right_no])
        return positions[node.feature], node.threshold, node.missing_left, *children

    return nest(nodes[0]), np.array(leaf_values)
