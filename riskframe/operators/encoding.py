"""One-hot encoding with separate fit and transform steps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.errors import InvalidDataError
from riskframe.functions.arithmetic import count_true
from riskframe.functions.literals import array, quote, text
from riskframe.operators.columns import (
    Expressions,
    aggregate,
    get_features,
    project,
    get_categorical_columns,
)
from riskframe.operators.reshape import create_small_df, summarise_columns, union_all

# Label for a missing category in feature names and reports.
MISSING_LABEL = "nan"
# SQL expressions for the label and indicator name of a ``count_categories`` output row.
CATEGORY_LABEL_EXPR = f"coalesce(category, '{MISSING_LABEL}')"
INDICATOR_NAME_EXPR = f"concat(column_name, '_', {CATEGORY_LABEL_EXPR})"
# Each category becomes a column. Higher cardinality suggests free text or IDs, which are unsuited to one-hot encoding.
MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """The categories of each string column, in code-point order. Determines the encoded schema."""

    categories: Mapping[str, Sequence[str]]

    def conditions(self, with_missing: bool = True) -> dict[str, str]:
        """Map each indicator name, ``<column>_<value>``, to a SQL predicate that matches that value."""
        conditions = {}
        for column, values in self.categories.items():
            for value in [*values, None] if with_missing else values:
                name = f"{column}_{MISSING_LABEL if value is None else value}"
                if name in conditions:
                    raise InvalidDataError(
                        f"Two categories would both be encoded as {name!r}."
                    )
                conditions[name] = category_equals_expr(column, value)
        return conditions

    def indicators(self, with_missing: bool = True) -> dict[str, str]:
        """Map each indicator name to its 0/1 expression."""
        return {
            name: f"CAST({condition} AS TINYINT)"
            for name, condition in self.conditions(with_missing).items()
        }

    def set_indicators(self) -> str:
        """Build a SQL array of a row's active indicator names, assuming it has no unseen categories."""
        name_exprs = [
            f"concat({text(column)}, '_', coalesce({quote(column)}, '{MISSING_LABEL}'))"
            for column in self.categories
        ]
        return array(name_exprs, "STRING")

    def unseen_count(self) -> str:
        """Build a SQL expression that counts a row's out-of-vocabulary values."""
        unseen_conditions = [
            (
                f"{quote(column)} NOT IN ({', '.join(map(text, values))})"
                if values
                else f"{quote(column)} IS NOT NULL"
            )
            for column, values in self.categories.items()
        ]
        return count_true(unseen_conditions)


def category_equals_expr(column: str, value: str | None) -> str:
    """Build a null-safe string equality predicate. A ``value`` of None matches NULL."""
    return f"(CAST({quote(column)} AS STRING) <=> {text(value)})"


def count_categories(
    df: DataFrame,
    aggs: Expressions | None = None,
    keep_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per ``column_name``, ``category`` and ``by`` group for all string columns in a single scan.

    ``aggs`` replaces the default ``n_rows`` aggregate and may reference ``keep_cols``.
    """
    category_exprs = {
        column: quote(column)
        for column in get_categorical_columns(df)
        if column not in by
    }
    aggs = aggs or {"n_rows": "count(1)"}
    summary_df = summarise_columns(
        df,
        category_exprs,
        aggs,
        [*keep_cols, *by],
        ["value", *by],
        "column_name",
        "STRING",
    )
    return summary_df.withColumnRenamed("value", "category")


def count_indicators(
    df: DataFrame, aggs: Expressions | None = None, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``count_categories``, but include a NULL category for every column, even those with no missing values."""
    observed_df = count_categories(df, aggs, keep_cols)
    placeholder_df = create_small_df(
        df.sparkSession,
        [(column,) for column in get_categorical_columns(df)],
        "column_name STRING",
    )
    total_aggs = {
        count_col: f"coalesce(sum({count_col}), 0)"
        for count_col in observed_df.columns[2:]
    }
    return aggregate(
        union_all([observed_df, placeholder_df]),
        ["column_name", "category"],
        total_aggs,
    )


def get_indicator_names(df: DataFrame) -> DataFrame:
    """Return the ``feature`` name of every indicator the string columns would produce, with no cardinality limit."""
    return (
        count_indicators(df).selectExpr(f"{INDICATOR_NAME_EXPR} AS feature").distinct()
    )


def collect_vocabulary(
    categories_df: DataFrame,
    columns: Iterable[str],
    max_categories: int = MAX_CATEGORIES,
) -> Vocabulary:
    """Build a vocabulary from ``column_name`` and ``category`` rows, raising if it exceeds ``max_categories``."""
    non_null_df = categories_df.filter("category IS NOT NULL").select(
        "column_name", "category"
    )
    rows = non_null_df.limit(max_categories + 1).collect()
    if len(rows) > max_categories:
        highest_cardinality = (
            non_null_df.groupBy("column_name")
            .count()
            .orderBy("count", ascending=False)
            .first()
        )
        raise InvalidDataError(
            f"More than {max_categories} categories to encode; {highest_cardinality[0]} alone has {highest_cardinality[1]}. "
            "Drop or coarsen that column."
        )
    return Vocabulary(
        {
            column: sorted(value for name, value in rows if name == column)
            for column in columns
        }
    )


def fit_vocabulary(df: DataFrame, max_categories: int = MAX_CATEGORIES) -> Vocabulary:
    """Fit a vocabulary on all string columns, with no minimum category frequency."""
    columns = get_categorical_columns(df)
    return (
        collect_vocabulary(count_categories(df), columns, max_categories)
        if columns
        else Vocabulary({})
    )


def one_hot_encode(
    df: DataFrame, vocabulary: Vocabulary, with_missing: bool = True
) -> DataFrame:
    """Replace each categorical column with its indicators, appended after the other columns.

    An out-of-vocabulary value is encoded as all zeros.
    """
    return project(
        df,
        get_features(df, without=vocabulary.categories)
        | vocabulary.indicators(with_missing),
    )
