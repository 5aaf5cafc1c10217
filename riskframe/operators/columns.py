"""Wide projections with column names derived from data.

Feature names contain raw category values, such as ``occupation_type_Clerks (misc.)``, and may differ only in
case, which Spark ignores. Each feature therefore gets a sanitised, unique column name. Its original name is
stored in the column metadata, which is preserved through joins and Parquet round trips.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType, StructField

from riskframe.functions.literals import quote

# Maps feature names to SQL expressions, in output order.
Expressions = Mapping[str, str]

_FEATURE_METADATA_KEY = "feature"
_NON_WORD_PATTERN = re.compile(r"\W+")


def column_names(features: Iterable[str]) -> list[str]:
    """Sanitise feature names into case-insensitively unique column names of letters, digits and underscores."""
    seen: set[str] = set()
    names = []
    for feature in features:
        name = base_name = _NON_WORD_PATTERN.sub("_", feature)
        suffix = 1
        while name.casefold() in seen:
            suffix += 1
            name = f"{base_name}__{suffix}"
        seen.add(name.casefold())
        names.append(name)
    return names


def get_feature_name(field: StructField) -> str:
    """Return the original feature name from the column metadata, falling back to the column name."""
    return field.metadata.get(_FEATURE_METADATA_KEY, field.name)


def get_features(df: DataFrame, without: Collection[str] = ()) -> dict[str, str]:
    """Map each original feature name to its quoted column name, excluding the columns in ``without``."""
    return {
        get_feature_name(field): quote(field.name)
        for field in df.schema
        if field.name not in without
    }


def get_numeric_features(
    df: DataFrame, without: Collection[str] = ()
) -> dict[str, str]:
    """Like ``get_features``, but for numeric columns only."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    return get_features(df, {*without, *non_numeric_cols})


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the categorical (string) columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def project(df: DataFrame, expressions: Expressions) -> DataFrame:
    """Select all the expressions in a single projection."""
    if column_names(expressions) == list(expressions):
        return df.selectExpr(
            *(f"{sql} AS {quote(name)}" for name, sql in expressions.items())
        )
    return df.select(*_alias_expressions(expressions))


def aggregate(df: DataFrame, keys: Sequence[str], aggs: Expressions) -> DataFrame:
    """Compute all the aggregates in a single ``groupBy``.

    Spark partially aggregates before the shuffle, so a skewed key sends only one row per map task and cannot
    overload the task that does the final aggregation.
    """
    return df.groupBy(*map(quote, keys)).agg(*_alias_expressions(aggs))


def _alias_expressions(expressions: Expressions) -> list[Column]:
    return [
        (
            expr(f"{sql} AS {quote(name)}")
            if name == feature
            else expr(sql).alias(name, metadata={_FEATURE_METADATA_KEY: feature})
        )
        for name, (feature, sql) in zip(column_names(expressions), expressions.items())
    ]
