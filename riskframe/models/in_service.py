"""Score raw applications with the per-fold production models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.features.applications import resolve_features
from riskframe.models.nodes import ModelSet
from riskframe.models.scoring import compute_ensemble_scores, compute_out_of_fold_scores
from riskframe.operators.cleaning import with_derived_columns, split_by_label
from riskframe.operators.folds import NUM_FOLDS
from riskframe.sources.schemas import APPLICANT_KEY, LABEL


def with_validation_fold(applications: DataFrame) -> DataFrame:
    """Filter to labelled applications and assign each a validation ``fold`` based on its key."""
    labelled_df, _ = split_by_label(applications, LABEL)
    return with_derived_columns(
        labelled_df, {"fold": f"CAST(pmod({APPLICANT_KEY}, {NUM_FOLDS}) + 1 AS INT)"}
    )


def score_labelled(
    applications: DataFrame, models: ModelSet, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the key, ``fold``, label and out-of-fold ``margin`` and ``score`` of each labelled application."""
    features = resolve_features(applications, models.features)
    return compute_out_of_fold_scores(
        with_validation_fold(applications),
        models,
        features,
        [APPLICANT_KEY, "fold", LABEL, *keep_cols],
    )


def score_with_ensemble(applications: DataFrame, models: ModelSet) -> DataFrame:
    """Return each application's key and its mean, minimum and maximum probability across all models."""
    return compute_ensemble_scores(
        applications,
        models,
        resolve_features(applications, models.features),
        [APPLICANT_KEY],
    )
