"""Application features: raw application form fields and the features derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskframe.errors import InvalidDataError
from riskframe.functions.arithmetic import (
    ratio,
    row_mean,
    row_product,
    row_stddev,
    null_if_sentinel,
)
from riskframe.operators.cleaning import impute_with_mean, compute_mean
from riskframe.operators.columns import (
    get_numeric_features,
    project,
    get_categorical_columns,
)
from riskframe.operators.encoding import MISSING_LABEL, Vocabulary, category_equals_expr
from riskframe.operators.reshape import union_with_source
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    LABEL,
    MISSING_DATE_SENTINEL,
    EXTERNAL_SCORE_COLUMNS,
)

# Retired applicants have no employment start date.
DAYS_EMPLOYED = null_if_sentinel("days_employed", MISSING_DATE_SENTINEL)
# Standard deviation of the external scores; NULL if fewer than two are present.
EXT_SOURCES_STD_EXPR = row_stddev(EXTERNAL_SCORE_COLUMNS)

DERIVED_FEATURES = {
    "days_employed_percent": ratio(DAYS_EMPLOYED, "days_birth"),
    "income_credit_percent": ratio("amt_income_total", "amt_credit"),
    "income_per_person": ratio("amt_income_total", "cnt_fam_members"),
    "annuity_income_percent": ratio("amt_annuity", "amt_income_total"),
    "payment_rate": ratio("amt_annuity", "amt_credit"),
    "ext_sources_prod": row_product(EXTERNAL_SCORE_COLUMNS),
    "ext_sources_mean": row_mean(EXTERNAL_SCORE_COLUMNS),
}
EXT_SOURCES_STD_COL = "ext_sources_std"


def union_applications_with_origin(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union both application tables, recording the source table name in ``origin``."""
    return union_with_source(
        {name: sources[name] for name in APPLICATION_TABLES}, "origin"
    )


def union_applications(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union both application tables. Rows from the unlabelled table get a NULL label."""
    return union_applications_with_origin(sources).drop("origin")


def get_numeric_application_features(applications: DataFrame) -> dict[str, str]:
    """Return numeric feature expressions, excluding the key and label. The missing-date sentinel becomes NULL."""
    return get_numeric_features(applications, without=(APPLICANT_KEY, LABEL)) | {
        "days_employed": DAYS_EMPLOYED
    }


def compute_ext_sources_std_mean(applications: DataFrame) -> float | None:
    """Compute the mean of the external scores' row-wise standard deviation, used to impute missing values."""
    return compute_mean(applications, EXT_SOURCES_STD_EXPR)


def build_application_expressions(
    applications: DataFrame, vocabulary: Vocabulary, deviation_mean: float | None
) -> dict[str, str]:
    """Build the feature expressions in matrix column order: numeric fields, derived features, one-hot indicators."""
    numeric_exprs = {
        name: sql
        for name, sql in get_numeric_application_features(applications).items()
        if name not in vocabulary.categories
    }
    imputed_std = {
        EXT_SOURCES_STD_COL: impute_with_mean(EXT_SOURCES_STD_EXPR, deviation_mean)
    }
    return numeric_exprs | DERIVED_FEATURES | imputed_std | vocabulary.indicators()


def build_application_features(
    applications: DataFrame,
    vocabulary: Vocabulary,
    deviation_mean: float | None,
    extra_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select each application's key, label and features in a single projection, with no shuffle."""
    label_expr = f"CAST({LABEL if LABEL in applications.columns else 'NULL'} AS INT)"
    features = build_application_expressions(applications, vocabulary, deviation_mean)
    return project(
        applications,
        {APPLICANT_KEY: APPLICANT_KEY, LABEL: label_expr}
        | features
        | dict(extra_columns or {}),
    )


def resolve_features(
    applications: DataFrame, feature_names: Iterable[str]
) -> dict[str, str]:
    """Resolve feature names to SQL expressions for a model saved without its vocabulary.

    One-hot indicators are matched to categorical columns by name prefix, so no fitting is required
    and each application's score is independent of the other rows.
    """
    known_exprs = get_numeric_application_features(applications) | DERIVED_FEATURES
    columns_longest_first = sorted(
        get_categorical_columns(applications), key=len, reverse=True
    )

    def resolve(name: str) -> str:
        if name in known_exprs:
            return known_exprs[name]
        for column in columns_longest_first:
            if name.startswith(f"{column}_"):
                category = name.removeprefix(f"{column}_")
                return f"CAST({category_equals_expr(column, None if category == MISSING_LABEL else category)} AS INT)"
        raise InvalidDataError(
            f"The model reads {name!r}, which cannot be derived from an application."
        )

    return {name: resolve(name) for name in feature_names}
