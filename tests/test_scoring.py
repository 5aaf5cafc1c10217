"""Tests for scoring with node tables and for model validation."""

import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.errors import InvalidDataError
from riskframe.features.applications import resolve_features
from riskframe.models.nodes import NODE_SCHEMA, ModelSet, Node
from riskframe.models.scoring import compute_ensemble_scores, compute_out_of_fold_scores
from riskframe.operators.reshape import create_small_df
from tests.support import rows, sigmoid


def make_stump(
    fold, tree_no, threshold, left_value, right_value, missing_left=False, feature="x"
):
    return [
        Node(fold, tree_no, 0, False, feature, threshold, missing_left, 1, 2),
        Node(fold, tree_no, 1, True, leaf_value=left_value),
        Node(fold, tree_no, 2, True, leaf_value=right_value),
    ]


def make_model_set(spark, nodes, **limits):
    return ModelSet(create_small_df(spark, nodes, NODE_SCHEMA), **limits)


def test_thresholds_are_inclusive_and_nulls_follow_default_direction(spark):
    models = make_model_set(
        spark,
        make_stump(1, 1, 0.5, 1.0, 2.0, missing_left=True)
        + make_stump(1, 2, 0.5, 10.0, 20.0),
    )
    df = create_small_df(
        spark,
        [(1, x) for x in (None, -math.inf, 0.5, 0.6, math.inf)],
        "fold INT, x DOUBLE",
    )
    scored_df = compute_out_of_fold_scores(df, models, {"x": "x"}, ["x"])
    assert [margin for _, margin in rows(scored_df.select("x", "margin"))] == [
        21.0,
        11.0,
        11.0,
        22.0,
        22.0,
    ]


def test_ensemble_averages_probabilities_with_leaf_only_trees(spark):
    models = make_model_set(
        spark,
        [Node(1, 1, 0, True, leaf_value=-4.0), Node(2, 1, 0, True, leaf_value=1.0)],
    )
    (scored_row,) = compute_ensemble_scores(
        spark.range(1), models, {}, ["id"]
    ).collect()
    assert tuple(scored_row) == pytest.approx(
        (0, (sigmoid(-4) + sigmoid(1)) / 2, sigmoid(-4), sigmoid(1))
    )


def test_scoring_supports_trees_with_more_than_256_leaves(spark):
    def build_subtree(node_no, low, high):
        if high - low == 1:
            return [Node(1, 1, node_no, True, leaf_value=float(low))]
        middle = (low + high) // 2
        left_no = 2 * node_no + 1
        right_no = 2 * node_no + 2
        split = Node(
            1, 1, node_no, False, "x", middle - 0.5, node_no % 2 == 0, left_no, right_no
        )
        return [
            split,
            *build_subtree(left_no, low, middle),
            *build_subtree(right_no, middle, high),
        ]

    df = spark.range(300).selectExpr("id", "1 AS fold")
    scored_df = compute_out_of_fold_scores(
        df, make_model_set(spark, build_subtree(0, 0, 300)), {"x": "id"}, ["id"]
    )
    assert rows(scored_df.select("id", "margin")) == [(i, i) for i in range(300)]


def test_oversized_or_incomplete_models_raise(spark):
    stump = make_stump(1, 1, 0.5, 1.0, 2.0)
    with pytest.raises(InvalidDataError, match="between 1 and 2 nodes"):
        make_model_set(spark, stump, max_nodes=2)
    with pytest.raises(InvalidDataError, match="lacks node 2"):
        make_model_set(spark, stump[:2])
    with pytest.raises(InvalidDataError, match="lacks tree 2"):
        make_model_set(spark, stump + make_stump(1, 3, 0.5, 1.0, 2.0))


def test_missing_input_feature_is_named_in_error(spark):
    with pytest.raises(InvalidDataError, match="'x'"):
        make_model_set(spark, make_stump(1, 1, 0.5, 1.0, 2.0)).inputs({"y": "y"})
    with pytest.raises(InvalidDataError, match="'shoe_size'"):
        resolve_features(spark.range(1), ["shoe_size"])
