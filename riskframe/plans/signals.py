"""Univariate analysis of how well scores, features and categories predict default, without fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.features import bureau, payments, previous
from riskframe.features.applications import get_numeric_application_features
from riskframe.functions.literals import double
from riskframe.operators.cleaning import with_derived_columns
from riskframe.operators.columns import Expressions, aggregate, get_features
from riskframe.operators.encoding import (
    CATEGORY_LABEL_EXPR,
    count_categories,
    category_equals_expr,
)
from riskframe.operators.estimates import estimate_auc_metrics, downsample_pr_curve
from riskframe.operators.joins import join_feature_blocks
from riskframe.operators.metrics import (
    compute_auc_metrics,
    compute_pr_curve,
    roc_auc,
    with_origin,
)
from riskframe.operators.reshape import create_small_df, melt, fill_missing_groups
from riskframe.operators.rollups import share_expr, build_aggs
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    BUREAU,
    LABEL,
    EXTERNAL_SCORE_COLUMNS,
    PAYMENTS,
    PREVIOUS,
)
from riskframe.sources.tables import read_labelled, read_tables

# External scores are higher for lower-risk applicants, so negate them to rank by risk.
_RISK_SCORE_EXPRS = {source: f"-{source}" for source in EXTERNAL_SCORE_COLUMNS}
_COUNT_AGGS = {"n_rows": "count(1)", "n_positive": f"count_if({LABEL} = 1)"}


def external_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's exact ROC-AUC, PR-AUC and PR-AUC lift over the base rate."""
    metrics = compute_auc_metrics(
        _compute_external_score_curves(spark, data_dir), ["source"]
    )
    return fill_missing_groups(
        metrics, "source", _RISK_SCORE_EXPRS, _COUNT_AGGS
    ).selectExpr("*", "try_divide(pr_auc, base_rate) AS lift")


def external_score_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each external score's exact precision-recall curve, predicting default at or below each cutoff."""
    sources = create_small_df(
        spark, [(source,) for source in _RISK_SCORE_EXPRS], "source STRING"
    )
    curves = with_origin(_compute_external_score_curves(spark, data_dir), sources)
    return curves.selectExpr(
        "source", "point", "0D - score AS cutoff", "tp", "fp", "precision", "recall"
    )


def approx_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each external score's ROC-AUC and PR-AUC with error bounds, without sorting the applicants."""
    metrics = estimate_auc_metrics(
        read_labelled(spark, data_dir), LABEL, _RISK_SCORE_EXPRS, "source"
    )
    return fill_missing_groups(metrics, "source", _RISK_SCORE_EXPRS, _COUNT_AGGS).drop(
        "base_rate"
    )


def approx_pr_curve(
    spark: SparkSession, data_dir: str, source: str = "ext_source_2"
) -> DataFrame:
    """Downsample an external score's precision-recall curve to one point per percentile."""
    return downsample_pr_curve(
        read_labelled(spark, data_dir), LABEL, source
    ).withColumnRenamed("step", "pct")


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and lift, overall and for each value of every categorical column."""
    labelled_df = read_labelled(spark, data_dir)
    n_rows, n_defaults = aggregate(labelled_df, [], _COUNT_AGGS).first()
    categories = count_categories(labelled_df, _COUNT_AGGS, [LABEL])
    counts = categories.selectExpr(
        "column_name", f"{CATEGORY_LABEL_EXPR} AS category", *_COUNT_AGGS
    )
    overall_counts = create_small_df(
        spark, [("all", "all", n_rows, n_defaults)], counts.schema
    )
    rate_expr = "try_divide(n_positive, n_rows)"
    overall_rate_expr = double(n_defaults / n_rows if n_rows else None)
    return with_derived_columns(
        counts.union(overall_counts),
        {
            "default_rate": rate_expr,
            "lift": f"try_divide({rate_expr}, {overall_rate_expr})",
        },
    )


def application_feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC-AUC of each numeric application column."""
    labelled_df = read_labelled(spark, data_dir)
    return _compute_feature_roc_auc(
        labelled_df, get_numeric_application_features(labelled_df)
    )


def history_feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate two key features from each history table by applicant, and compute their exact ROC-AUC."""
    tables = read_tables(spark, data_dir, (BUREAU, PREVIOUS, PAYMENTS))
    tables[PAYMENTS] = payments.with_measures(tables[PAYMENTS])
    aggs_by_table = {
        BUREAU: build_aggs(
            {"days_credit": ("max",), "credit_day_overdue": ("max",)}, bureau.PREFIX
        ),
        PREVIOUS: build_aggs({"days_decision": ("max",)}, previous.PREFIX)
        | {
            "prev_refused_share": share_expr(
                category_equals_expr(previous.STATUS_COL, previous.REFUSED)
            )
        },
        PAYMENTS: build_aggs({"dpd": ("mean",)}, payments.PREFIX)
        | {payments.PAYMENT_COUNT_COL: "count(1)"},
    }
    feature_blocks = [
        aggregate(tables[name], [APPLICANT_KEY], aggs)
        for name, aggs in aggs_by_table.items()
    ]
    applicants = join_feature_blocks(
        read_labelled(spark, data_dir).select(APPLICANT_KEY, LABEL),
        feature_blocks,
        APPLICANT_KEY,
    )
    return _compute_feature_roc_auc(
        applicants, get_features(applicants, without=(APPLICANT_KEY, LABEL))
    )


def _compute_external_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_pr_curve(
        melt(read_labelled(spark, data_dir), _RISK_SCORE_EXPRS, [LABEL], "source"),
        LABEL,
        "value",
        ["source"],
    )


def _compute_feature_roc_auc(
    labelled_df: DataFrame, features: Expressions
) -> DataFrame:
    metrics = roc_auc(melt(labelled_df, features, [LABEL]), LABEL, "value", ["feature"])
    return fill_missing_groups(metrics, "feature", features, _COUNT_AGGS)
