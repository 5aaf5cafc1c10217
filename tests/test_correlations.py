"""Tests for pairwise correlations against a per-pair NumPy reference."""

from itertools import combinations

import numpy as np
import pytest

from riskframe.operators.columns import get_features
from riskframe.operators.correlations import compute_correlations
from riskframe.operators.reshape import create_small_df
from riskframe.plans import matrices
from tests.support import rows


def reference_correlation(left, right):
    finite_mask = np.isfinite(left) & np.isfinite(right)
    pair = np.array([left[finite_mask], right[finite_mask]])
    has_variance = (
        finite_mask.sum() > 1
        and (pair.std(axis=1, ddof=1) > 1e-6 * (1 + abs(pair.mean(axis=1)))).all()
    )
    return finite_mask.sum(), (
        pytest.approx(np.corrcoef(pair)[0, 1], abs=1e-8) if has_variance else None
    )


def test_correlations_handle_missing_values_infinities_constants_and_outliers(spark):
    rng = np.random.default_rng(1)
    row_index = np.arange(300)
    noise = rng.normal(size=(4, 300))
    columns = {
        "plain": noise[0],
        "gappy": np.where(
            row_index % 3,
            noise[0] + noise[1],
            rng.choice([np.nan, np.inf, -np.inf], 300),
        ),
        "mostly_huge": np.where(row_index < 30, noise[0] / 100, 1e12 + noise[2]),
        "flat_at_first": np.where(row_index < 30, 0.1, 1e9 * (5 + noise[3])),
        "only_at_first": np.where(row_index < 30, noise[0] - noise[3], np.nan),
        "once": np.where(row_index == 7, 1.0, np.nan),
        "never": np.full(300, np.nan),
        "constant": np.full(300, 0.3),
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    pairs = list(combinations(sorted(columns), 2))
    expected = [
        (left, right, *reference_correlation(columns[left], columns[right]))
        for left, right in pairs
    ]
    assert rows(compute_correlations(df.repartition(4), get_features(df))) == expected
    assert rows(compute_correlations(df.limit(0), get_features(df))) == [
        (*pair, 0, None) for pair in pairs
    ]


def test_feature_correlations_cover_all_pairs_and_match_reference(spark, rough_dir):
    matrix_df = matrices.build_feature_matrix(spark, rough_dir).drop("sk_id_curr")
    columns = dict(zip(get_features(matrix_df), matrix_df.toPandas().to_numpy(float).T))
    actual = matrices.feature_correlations(spark, rough_dir).toArrow().to_pylist()
    assert sorted((row["feature_a"], row["feature_b"]) for row in actual) == list(
        combinations(sorted(columns), 2)
    )
    for left, right, *stats in map(dict.values, actual[::7]):
        assert tuple(stats) == reference_correlation(columns[left], columns[right])
