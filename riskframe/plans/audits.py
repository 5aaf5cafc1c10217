"""Data quality checks to run on the source tables before building features."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.applications import (
    get_numeric_application_features,
    union_applications,
    union_applications_with_origin,
)
from riskframe.operators.columns import (
    aggregate,
    get_numeric_features,
    get_categorical_columns,
)
from riskframe.operators.encoding import INDICATOR_NAME_EXPR, count_indicators
from riskframe.operators.profiling import (
    audit_foreign_key,
    count_rows_by_key,
    estimate_distinct,
    estimate_quantiles,
    profile_numeric_columns,
)
from riskframe.operators.reshape import (
    union_with_source,
    summarise_columns,
    union_all,
    fill_missing_groups,
)
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION,
    APPLICATION_TABLES,
    BALANCES,
    BUREAU,
    CREDIT_KEY,
    LABEL,
    LOAN_KEY,
    MISSING_DATE_SENTINEL,
    PAYMENTS,
    PREVIOUS,
    SOURCE_TABLES,
    TEST,
    TRAIN,
)
from riskframe.sources.tables import read_table, read_tables
from riskframe.workspace import checkpoint, map_concurrently

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
_ID_PREFIX = "sk_id_"

# (child table, parent table, join key)
_FOREIGN_KEYS = (
    (BUREAU, APPLICATION, APPLICANT_KEY),
    (PREVIOUS, APPLICATION, APPLICANT_KEY),
    (PAYMENTS, APPLICATION, APPLICANT_KEY),
    (BALANCES, BUREAU, CREDIT_KEY),
    (PAYMENTS, PREVIOUS, LOAN_KEY),
)


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feature job's foreign keys for orphans, childless parents, duplicate rows and skew."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    tables[APPLICATION] = union_all(
        tables[name].select(APPLICANT_KEY) for name in APPLICATION_TABLES
    )
    counts = {
        child: count_rows_by_key(tables[child], [key])
        for child, _, key in _FOREIGN_KEYS
        if child != PAYMENTS
    }
    # The largest table has two foreign keys, so checkpoint its counts to scan for duplicates only once.
    counts[PAYMENTS] = checkpoint(
        count_rows_by_key(tables[PAYMENTS], [APPLICANT_KEY, LOAN_KEY])
    )
    return union_all(
        audit_foreign_key(counts[child], tables[parent], key).selectExpr(
            f"'{child}' AS child_table", f"'{parent}' AS parent_table", "*"
        )
        for child, parent, key in _FOREIGN_KEYS
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric source column except IDs for nulls, zero divisors and the missing-date sentinel."""

    def profile_table(df: DataFrame) -> DataFrame:
        exprs = {
            name: sql
            for name, sql in get_numeric_features(df).items()
            if not name.startswith(_ID_PREFIX)
        }
        return profile_numeric_columns(
            df,
            exprs,
            MISSING_DATE_SENTINEL,
            [name for name in exprs if name.startswith("days_")],
        )

    return _profile_tables(spark, data_dir, SOURCE_TABLES, profile_table).drop(
        "n_infinite"
    )


def approx_source_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of all amount and day-offset columns, to detect outliers and sentinel values."""

    def estimate_table_quantiles(df: DataFrame) -> DataFrame:
        exprs = {
            name: sql
            for name, sql in get_numeric_features(df).items()
            if name.startswith(("amt_", "days_"))
        }
        return estimate_quantiles(df, exprs, PERCENTILES)

    return _profile_tables(
        spark, data_dir, (TRAIN, BUREAU, PREVIOUS, PAYMENTS), estimate_table_quantiles
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of key and categorical columns, to size the rollups and the encoding."""

    def estimate_cardinalities(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name.startswith(_ID_PREFIX)]
        return estimate_distinct(df, keys + get_categorical_columns(df))

    return _profile_tables(spark, data_dir, SOURCE_TABLES, estimate_cardinalities)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicant counts and the default rate for each combination of available histories.

    All tables are unioned and grouped by applicant once, which replaces four joins and is robust to skew.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    credits_df = tables[BUREAU].select(APPLICANT_KEY, CREDIT_KEY).distinct()
    balance_keys_df = (
        tables[BALANCES]
        .select(CREDIT_KEY)
        .distinct()
        .selectExpr(CREDIT_KEY, "true AS has_balance")
    )
    flag_dfs = [
        union_applications(tables).selectExpr(APPLICANT_KEY, LABEL, "true AS applied"),
        credits_df.join(balance_keys_df, CREDIT_KEY, "left").selectExpr(
            APPLICANT_KEY, "true AS has_bureau", "has_balance"
        ),
        tables[PREVIOUS].selectExpr(APPLICANT_KEY, "true AS has_previous"),
        tables[PAYMENTS].selectExpr(APPLICANT_KEY, "true AS has_payments"),
    ]
    history_flags = ["has_bureau", "has_balance", "has_previous", "has_payments"]
    flag_aggs = {flag: f"count({flag}) > 0" for flag in ["applied", *history_flags]}
    applicants_df = aggregate(
        union_all(flag_dfs), [APPLICANT_KEY], flag_aggs | {LABEL: f"max({LABEL})"}
    ).filter("applied")
    coverage_aggs = {
        "n_applicants": "count(1)",
        "n_labelled": f"count({LABEL})",
        "n_positive": f"count_if({LABEL} = 1)",
        "default_rate": f"try_divide(count_if({LABEL} = 1), count({LABEL}))",
    }
    return aggregate(applicants_df, history_flags, coverage_aggs)


def train_test_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count, mean and variance of every numeric feature and indicator between the train and test sets.

    An indicator's mean and variance are derived from its count, so indicator columns are never built.
    """
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    row_counts = map_concurrently(spark, lambda name: tables[name].count(), tables)
    numeric_exprs = get_numeric_application_features(tables[TRAIN])
    applications_df = (
        union_applications_with_origin(tables)
        .selectExpr("*", f"origin = '{TRAIN}' AS in_train")
        .drop("origin")
    )
    splits = {
        "train": ("in_train", row_counts[TRAIN]),
        "test": ("NOT in_train", row_counts[TEST]),
    }

    numeric_aggs, indicator_exprs = {}, []
    for split, (in_split, n_rows) in splits.items():
        for stat, agg_func in (
            ("count", "count"),
            ("mean", "avg"),
            ("var", "var_samp"),
        ):
            numeric_aggs[f"{split}_{stat}"] = f"{agg_func}(if({in_split}, value, NULL))"
        indicator_exprs += [
            f"{n_rows}L AS {split}_count",
            f"try_divide({split}_ones, {n_rows}) AS {split}_mean",
            f"try_divide({split}_ones * ({n_rows}D - {split}_ones), {n_rows}D * ({n_rows} - 1)) AS {split}_var",
        ]
    summary_df = summarise_columns(
        applications_df, numeric_exprs, numeric_aggs, ["in_train"]
    )
    indicator_aggs = {
        f"{split}_ones": f"count_if({in_split})"
        for split, (in_split, _) in splits.items()
    }
    indicator_counts_df = count_indicators(
        applications_df, indicator_aggs, ["in_train"]
    )
    return fill_missing_groups(
        summary_df, "feature", numeric_exprs, ["train_count", "test_count"]
    ).unionByName(
        indicator_counts_df.selectExpr(
            f"{INDICATOR_NAME_EXPR} AS feature", *indicator_exprs
        )
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    profile_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profiles = map_concurrently(
        spark, lambda name: profile_func(read_table(spark, data_dir, name)), names
    )
    return union_with_source(profiles, "table_name").withColumnRenamed(
        "feature", "column_name"
    )
