"""Tests for gradient boosting on a synthetic signal and the resulting node tables."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from riskframe.errors import RiskframeError
from riskframe.models.mllib_trees import parse_trees
from riskframe.models.nodes import ModelSet
from riskframe.models.scoring import compute_ensemble_scores
from riskframe.operators.cleaning import with_derived_columns
from riskframe.operators.columns import get_features
from tests.support import rows

HOLDOUT_CONDITION = "id % 4 = 0"


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a feature matrix where high or null ``debt`` predicts default and no other feature is informative."""

    def uniform_expr(seed):
        return f"(pmod(xxhash64(id, {seed}), 1000) / 1000)"

    features_df = spark.range(1_200).selectExpr(
        "id",
        f"if(id % 10 = 1, NULL, {uniform_expr(1)}) AS debt",
        "CASE id % 9 WHEN 0 THEN double('inf') WHEN 1 THEN double('-inf') "
        f"WHEN 2 THEN NULL ELSE {uniform_expr(2)} END AS noise",
        "1 AS constant",
        "CAST(NULL AS DOUBLE) AS blank",
        "CAST(id = 7 AS INT) AS rare",
    )
    return with_derived_columns(
        features_df,
        {"y": f"CAST({uniform_expr(3)} < if(debt <= 0.85, 0.03, 0.6) AS INT)"},
    )


def collect_labels_and_scores(matrix_df, nodes):
    scored_df = compute_ensemble_scores(
        matrix_df, ModelSet(nodes), get_features(matrix_df), ["id", "y"]
    )
    return np.array(rows(scored_df.select("id", "y", "score"))).T[1:]


def test_partially_parsed_debug_string_raises():
    mock_model = SimpleNamespace(
        toDebugString="If (feature 0 in {1.0})\nPredict: 1.0\nPredict: 2.0",
        totalNumNodes=3,
    )
    with pytest.raises(RiskframeError, match="2 of the model's 3"):
        parse_trees(mock_model)
