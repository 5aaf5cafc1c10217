"""Missing value normalisation and imputation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.arithmetic import null_if_nan, null_if_sentinel
from riskframe.functions.literals import double, quote
from riskframe.operators.columns import (
    Expressions,
    get_feature_name,
    get_features,
    project,
)


def with_derived_columns(df: DataFrame, expressions: Expressions) -> DataFrame:
    """Add or replace a few columns from SQL expressions, keeping all others. Names are not sanitised."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with NULL, since Spark treats NaN as greater than any other number."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    cleaned_exprs = {
        get_feature_name(field): null_if_nan(quote(field.name))
        for field in float_fields
    }
    return project(df, get_features(df) | cleaned_exprs) if cleaned_exprs else df


def sentinel_to_null(df: DataFrame, columns: Iterable[str], sentinel: int) -> DataFrame:
    """Replace a missing-value sentinel with NULL in the given columns only."""
    return with_derived_columns(
        df, {column: null_if_sentinel(quote(column), sentinel) for column in columns}
    )


def compute_mean(df: DataFrame, value_expr: str) -> float | None:
    """Compute the mean of an expression's non-null values, for use with ``impute_with_mean``."""
    return df.selectExpr(null_if_nan(f"avg({value_expr})")).first()[0]


def impute_with_mean(value_expr: str, mean: float | None) -> str:
    """Build a SQL expression that replaces NULLs with a precomputed mean."""
    return f"coalesce({value_expr}, {double(mean)})"


def split_by_label(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring."""
    return df.filter(f"{quote(label_col)} IS NOT NULL"), df.filter(
        f"{quote(label_col)} IS NULL"
    )
