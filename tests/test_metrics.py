"""Tests for exact and approximate ranking metrics against brute-force references."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from riskframe.operators.estimates import estimate_auc_metrics, downsample_pr_curve
from riskframe.operators.metrics import compute_auc_metrics, compute_pr_curve, roc_auc
from riskframe.operators.ordering import running_totals
from riskframe.operators.reshape import create_small_df, melt
from riskframe.plans.signals import approx_auc_report, approx_pr_curve
from riskframe.sources.tables import read_labelled
from riskframe.statements import render_statement
from tests.support import (
    assert_same_rows,
    pairwise_roc_auc,
    rows,
    run_sql,
    trapezoid_pr_auc,
)


def test_tied_top_score_counts_half_and_pr_curve_starts_at_precision_one(spark):
    scored_rows = [
        (1, 0.9),
        (0, 0.9),
        (1, 0.6),
        (0, 0.4),
        (0, 0.1),
        (None, 0.5),
        (1, None),
    ]
    curve_df = compute_pr_curve(
        create_small_df(spark, scored_rows, "y INT, s DOUBLE"), "y", "s"
    )
    expected_points = [(1, 0.5, 0.5), (2, 1, 2 / 3), (3, 1, 0.5), (4, 1, 0.4)]
    assert rows(curve_df.select("point", "recall", "precision")) == expected_points
    assert tuple(compute_auc_metrics(curve_df).first()) == pytest.approx(
        (5, 2, 0.4, 0.75, 2 / 3)
    )


def test_auc_across_many_bands_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    groups = rng.choice(
        ["mixed", "tied", "repaid", "defaulted"], 900, p=[0.6, 0.3, 0.05, 0.05]
    )
    labels = np.where(
        groups == "repaid", 0, np.where(groups == "defaulted", 1, rng.random(900) < 0.2)
    )
    scores = np.where(groups == "tied", 0.5, np.round(rng.normal(labels, 1.0), 1))
    scores[:3] = np.inf, -np.inf, -0.0
    df = spark.createDataFrame(pa.table({"part": groups, "y": labels, "s": scores}))

    auc_rows = compute_auc_metrics(
        compute_pr_curve(df, "y", "s", ["part"], partial(running_totals, band_rows=4)),
        ["part"],
    ).collect()
    roc_auc_by_group = {
        row.part: row.roc_auc
        for row in roc_auc(df, "y", "s", ["part"], band_rows=4).collect()
    }
    assert len(auc_rows) == 4
    for row in auc_rows:
        group_data = labels[groups == row.part], scores[groups == row.part]
        assert row.roc_auc == pytest.approx(pairwise_roc_auc(*group_data))
        assert roc_auc_by_group[row.part] == pytest.approx(
            pairwise_roc_auc(*group_data)
        )
        assert row.pr_auc == pytest.approx(trapezoid_pr_auc(*group_data))


def test_approx_auc_is_within_tolerance_with_far_more_positives_than_bins(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "CAST(rand(1) < 0.3 AS INT) AS y", "randn(2) AS noise"
    )
    score_exprs = {
        "smooth": "y + noise",
        "crowded": "1 + (y + noise) * 1e-9",
        "half_tied": "if(noise < 0, 0, y + noise)",
        "sharp": "if(noise > 2, 9 - y / 1000 + noise / 1e6, 3 * y + noise)",
    }
    exact_df = compute_auc_metrics(
        compute_pr_curve(melt(df, score_exprs, ["y"], "name"), "y", "value", ["name"]),
        ["name"],
    )
    for estimate, exact in zip(
        rows(estimate_auc_metrics(df, "y", score_exprs, "name")),
        rows(exact_df),
        strict=True,
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4] == pytest.approx(exact[4], abs=0.0004)
        assert estimate[5] == pytest.approx(exact[5], abs=0.004)


def test_approx_auc_is_exact_with_one_bin_per_positive(spark, rough_dir):
    expected = run_sql(
        render_statement("external_score_metrics"), rough_dir
    ).drop_columns(["base_rate", "lift"])
    assert_same_rows(approx_auc_report(spark, rough_dir), expected)


def test_downsampled_pr_curve_is_exact_at_cutoffs(spark, rough_dir):
    labels, scores = np.array(
        read_labelled(spark, rough_dir)
        .select("target", "ext_source_2")
        .dropna()
        .collect()
    ).T
    curve = rows(approx_pr_curve(spark, rough_dir))
    assert [point[0] for point in curve] == list(range(1, 101))
    assert curve[-1][1] == scores.max()
    for pct, cutoff, tp, fp, precision, recall in curve:
        flagged_labels = labels[scores <= cutoff]
        assert (
            (scores < cutoff).sum()
            <= len(scores) * pct / 100
            <= len(flagged_labels) + 1
        )
        assert (tp, fp) == (
            flagged_labels.sum(),
            len(flagged_labels) - flagged_labels.sum(),
        )
        assert (precision, recall) == pytest.approx(
            (flagged_labels.mean(), tp / labels.sum())
        )


def test_approx_metrics_handle_all_null_scores_and_no_positives(spark):
    df = create_small_df(spark, [(0, 0.5, None)], "y INT, known DOUBLE, unknown DOUBLE")
    assert rows(downsample_pr_curve(df, "y", "unknown")) == []
    assert rows(downsample_pr_curve(df, "y", "known", points=1)) == [
        (1, 0.5, 0, 1, 0.0, None)
    ]
    auc_df = estimate_auc_metrics(
        df, "y", {"known": "known", "unknown": "unknown"}, "name"
    )
    assert rows(auc_df) == [("known", 1, 0, 0.0, None, None)]
