"""Scoring, evaluation and inspection jobs for the deployed fold models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.applications import (
    build_application_expressions,
    union_applications,
    resolve_features,
)
from riskframe.functions.arithmetic import probability
from riskframe.models.cross_validation import fold_curves, plottable_curve
from riskframe.models.explanations import explain_margins
from riskframe.models.importance import importance_report, split_counts, top_features
from riskframe.models.in_service import (
    score_labelled,
    score_with_ensemble,
    with_validation_fold,
)
from riskframe.models.learning_curves import (
    TRAIN_SPLIT,
    VALID_SPLIT,
    staged_auc,
    stopping_rounds,
)
from riskframe.models.nodes import ModelSet, truncate_to_round
from riskframe.models.reports import write_predictions
from riskframe.operators.cleaning import compute_mean, split_by_label
from riskframe.operators.encoding import MISSING_LABEL, Vocabulary, get_indicator_names
from riskframe.operators.metrics import (
    compute_auc_metrics,
    build_lift_table,
    select_operating_points,
    compute_pr_curve,
)
from riskframe.operators.reshape import melt
from riskframe.sources.csv_files import write_csv
from riskframe.sources.folders import write_parquet
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    LABEL,
    SAVED_MODELS,
    TRAIN,
)
from riskframe.sources.tables import Sources, read_table, read_tables
from riskframe.workspace import checkpoint, resolve_output_folder

CURVE_PERIOD = 200
RECALL_GOALS_PCT = range(10, 101, 10)
SEGMENTS = ("name_contract_type", "name_income_type", "organization_type")


def score_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each unlabelled application's predicted probability, averaged over the fold models, to CSV."""
    tables = read_tables(spark, data_dir, (*APPLICATION_TABLES, SAVED_MODELS))
    models = ModelSet(tables[SAVED_MODELS])
    _, unlabelled_df = split_by_label(union_applications(tables), LABEL)
    path = f"{resolve_output_folder(spark, 'predictions', output_dir)}/predictions.csv"
    return write_predictions(
        unlabelled_df, models, resolve_features(unlabelled_df, models.features), path
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each unlabelled application's mean margin into a training baseline and feature contributions."""
    tables = read_tables(spark, data_dir, (*APPLICATION_TABLES, SAVED_MODELS))
    models = ModelSet(tables[SAVED_MODELS])
    labelled_df, unlabelled_df = split_by_label(union_applications(tables), LABEL)
    return explain_margins(
        unlabelled_df,
        labelled_df,
        models,
        resolve_features(labelled_df, models.features),
        [APPLICANT_KEY],
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the out-of-fold score of each labelled application."""
    path = (
        f"{resolve_output_folder(spark, 'out-of-fold', output_dir)}/out_of_fold.parquet"
    )
    return write_parquet(_load_and_score_labelled(spark, data_dir), path)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's training and validation ROC-AUC every 200 boosting rounds and at the final round."""
    tables = read_tables(spark, data_dir, (TRAIN, SAVED_MODELS))
    return _compute_learning_curve(tables, (TRAIN_SPLIT, VALID_SPLIT), CURVE_PERIOD)


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best iteration by applying early stopping to its per-round validation ROC-AUC."""
    return stopping_rounds(
        _compute_learning_curve(read_tables(spark, data_dir, (TRAIN, SAVED_MODELS)))
    )


def score_at_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each model to its early-stopping best iteration, then score the unlabelled applications."""
    tables = read_tables(spark, data_dir, (*APPLICATION_TABLES, SAVED_MODELS))
    best_round_by_fold = dict(
        stopping_rounds(_compute_learning_curve(tables))
        .select("fold", "best_round")
        .collect()
    )
    _, unlabelled_df = split_by_label(union_applications(tables), LABEL)
    return score_with_ensemble(
        unlabelled_df,
        ModelSet(truncate_to_round(tables[SAVED_MODELS], best_round_by_fold)),
    )


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC-AUC, PR-AUC and base rate per fold. Fold 0 pools all out-of-fold scores."""
    return compute_auc_metrics(
        fold_curves(_load_and_score_labelled(spark, data_dir), LABEL, "margin"),
        ["fold"],
    )


def out_of_fold_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full precision-recall curve of the pooled out-of-fold scores, with its no-skill baseline."""
    tables = read_tables(spark, data_dir, (TRAIN, SAVED_MODELS))
    curve = compute_pr_curve(
        score_labelled(tables[TRAIN], ModelSet(tables[SAVED_MODELS])), LABEL, "margin"
    )
    return plottable_curve(
        curve, probability("score"), compute_mean(tables[TRAIN], LABEL)
    )


def recall_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold, confusion matrix, precision and recall at each recall target from 10% to 100%."""
    points = select_operating_points(
        compute_pr_curve(_load_and_score_labelled(spark, data_dir), LABEL, "margin"),
        RECALL_GOALS_PCT,
    )
    threshold_expr = f"{probability('score')} AS threshold"
    return points.selectExpr(
        "recall_goal_pct", threshold_expr, "tp", "fp", "fn", "tn", "precision", "recall"
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by score decile, highest risk first."""
    deciles = build_lift_table(
        _load_and_score_labelled(spark, data_dir),
        APPLICANT_KEY,
        LABEL,
        "margin",
        "score",
    )
    return deciles.withColumnsRenamed(
        {"band": "decile", "positive_rate": "default_rate"}
    )


def model_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics for each contract type, income type and employer type."""
    segment_exprs = {
        column: f"coalesce({column}, '{MISSING_LABEL}')" for column in SEGMENTS
    }
    segment_scores = melt(
        _load_and_score_labelled(spark, data_dir, SEGMENTS),
        segment_exprs,
        [LABEL, "margin"],
        "column_name",
        "STRING",
    )
    group_cols = ["column_name", "category"]
    curve = compute_pr_curve(
        segment_scores.withColumnRenamed("value", "category"),
        LABEL,
        "margin",
        group_cols,
    )
    mean_score_expr = f"sum((positives + negatives) * {probability('score')}) / sum(positives + negatives)"
    metrics = compute_auc_metrics(curve, group_cols, {"mean_score": mean_score_expr})
    return metrics.select(
        *group_cols, "n_rows", "base_rate", "mean_score", "roc_auc", "pr_auc"
    )


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each model splits on each application feature, including unused features."""
    return _count_application_splits(spark, data_dir).select(
        "fold", "feature", "importance"
    )


def mean_importance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report ranking all application features by mean split count, with the spread across folds."""
    report = checkpoint(importance_report(_count_application_splits(spark, data_dir)))
    write_csv(
        report,
        f"{resolve_output_folder(spark, 'importance', output_dir)}/feature_importance.csv",
    )
    return report


def top_features_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold split counts of the top 40 features by split importance."""
    top_features_df = top_features(
        split_counts(read_table(spark, data_dir, SAVED_MODELS))
    )
    return top_features_df.select(
        "feature", "fold", "importance", "mean_importance", "feature_rank"
    )


def _load_and_score_labelled(
    spark: SparkSession, data_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    tables = read_tables(spark, data_dir, (TRAIN, SAVED_MODELS))
    return score_labelled(
        tables[TRAIN], ModelSet(tables[SAVED_MODELS]), passthrough_cols
    )


def _compute_learning_curve(
    tables: Sources, splits: Sequence[str] = (VALID_SPLIT,), period: int = 1
) -> DataFrame:
    models = ModelSet(tables[SAVED_MODELS])
    features = resolve_features(tables[TRAIN], models.features)
    return staged_auc(
        with_validation_fold(tables[TRAIN]), models, features, LABEL, splits, period
    )


def _count_application_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, (*APPLICATION_TABLES, SAVED_MODELS))
    applications = union_applications(tables)
    numeric_features = build_application_expressions(
        applications, Vocabulary({}), deviation_mean=None
    )
    return split_counts(
        tables[SAVED_MODELS], numeric_features, get_indicator_names(applications)
    )
