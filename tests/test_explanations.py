"""Tests for feature contributions against a row-by-row tree traversal."""

from collections import Counter, defaultdict

import pytest

from riskframe.features.applications import union_applications, resolve_features
from riskframe.plans.saved_models import explain_predictions
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    LABEL,
    SAVED_MODELS,
)
from riskframe.sources.tables import read_tables


def trace_decision_path(tree, feature_values):
    path = [tree[0]]
    while not (node := path[-1])["is_leaf"]:
        value = feature_values[node["feature"]]
        goes_left = (
            node["missing_left"] if value is None else value <= node["threshold"]
        )
        path.append(tree[node["left_no" if goes_left else "right_no"]])
    return path


def test_contributions_match_decision_paths_and_sum_to_margin(spark, rough_dir):
    tables = read_tables(spark, rough_dir, (*APPLICATION_TABLES, SAVED_MODELS))
    trees = defaultdict(dict)
    for node in tables[SAVED_MODELS].toArrow().to_pylist():
        trees[node["fold"], node["tree_no"]][node["node_no"]] = node
    names = sorted(
        {
            node["feature"]
            for tree in trees.values()
            for node in tree.values()
            if not node["is_leaf"]
        }
    )
    union_df = union_applications(tables)
    applications = union_df.selectExpr(
        APPLICANT_KEY, LABEL, *resolve_features(union_df, names).values()
    ).collect()
    features_by_applicant = {row[0]: dict(zip(names, row[2:])) for row in applications}
    unlabelled_ids = [row[0] for row in applications if row[1] is None]

    contributions = Counter()
    for tree in trees.values():
        leaf_values_by_node = defaultdict(list)
        for applicant_id in features_by_applicant.keys() - unlabelled_ids:
            path = trace_decision_path(tree, features_by_applicant[applicant_id])
            for node in path:
                leaf_values_by_node[node["node_no"]].append(path[-1]["leaf_value"])
        for applicant_id in unlabelled_ids:
            parent_mean, feature = 0.0, "base"
            for node in trace_decision_path(tree, features_by_applicant[applicant_id]):
                leaf_values = (
                    [node["leaf_value"]]
                    if node["is_leaf"]
                    else leaf_values_by_node[node["node_no"]] or [parent_mean]
                )
                contributions[applicant_id, feature] += (
                    sum(leaf_values) / len(leaf_values) - parent_mean
                ) / 5
                parent_mean = sum(leaf_values) / len(leaf_values)
                feature = node["feature"]

    actual = explain_predictions(spark, rough_dir).toPandas()
    assert sorted(zip(actual[APPLICANT_KEY], actual.feature)) == [
        (key, name) for key in sorted(unlabelled_ids) for name in names
    ]
    assert list(actual.contribution) == pytest.approx(
        [contributions[key] for key in zip(actual[APPLICANT_KEY], actual.feature)]
    )
    assert list(actual.base_margin.unique()) == pytest.approx(
        [contributions[unlabelled_ids[0], "base"]]
    )
    totals = (
        actual.groupby(APPLICANT_KEY).contribution.transform("sum") + actual.base_margin
    )
    assert list(actual.margin) == pytest.approx(list(totals))
