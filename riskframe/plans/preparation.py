"""Standalone jobs that clean, encode and persist the source tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from riskframe.features import bureau, payments, previous
from riskframe.features.applications import (
    EXT_SOURCES_STD_COL,
    EXT_SOURCES_STD_EXPR,
    get_numeric_application_features,
    compute_ext_sources_std_mean,
    union_applications,
    union_applications_with_origin,
)
from riskframe.features.extracts import linked_extract
from riskframe.functions.arithmetic import count_true
from riskframe.operators.cleaning import (
    with_derived_columns,
    impute_with_mean,
    split_by_label,
)
from riskframe.operators.columns import aggregate, get_features, get_categorical_columns
from riskframe.operators.encoding import (
    INDICATOR_NAME_EXPR,
    fit_vocabulary,
    count_indicators,
    one_hot_encode,
)
from riskframe.operators.naming import model_names
from riskframe.operators.narrowing import (
    ColumnRange,
    compute_column_ranges,
    downcast_numeric_columns,
)
from riskframe.operators.ordering import running_totals
from riskframe.operators.reshape import (
    create_small_df,
    melt,
    union_with_source,
    union_all,
)
from riskframe.sources.folders import write_json, write_parquet
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION,
    APPLICATION_TABLES,
    BALANCES,
    BUREAU,
    CREDIT_KEY,
    LABEL,
    LOAN_KEY,
    PAYMENTS,
    PREVIOUS,
    SCHEDULE_DAY_COLUMNS,
    SOURCE_TABLES,
    TEST,
    TRAIN,
)
from riskframe.sources.tables import read_raw_table, read_table, read_tables
from riskframe.workspace import map_concurrently, resolve_output_folder

logger = logging.getLogger(__name__)


def stack_and_split_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both application tables and write them out as a training set and a scoring set.

    Rows are split by label presence, not by source table. The result includes each row's NULL count.
    """
    applications = union_applications_with_origin(
        read_tables(spark, data_dir, APPLICATION_TABLES)
    )
    splits = dict(zip(("train", "score"), split_by_label(applications, LABEL)))
    folder = resolve_output_folder(spark, "application-sets", output_dir)
    saved_splits = map_concurrently(
        spark,
        lambda role: write_parquet(splits[role], f"{folder}/{role}.parquet"),
        splits,
    )
    if saved_splits["train"].isEmpty():
        logger.warning(
            "No application in %s has a %s, so there is nothing to train on.",
            data_dir,
            LABEL,
        )

    feature_exprs = get_features(
        applications, without=("origin", APPLICANT_KEY, LABEL)
    ).values()
    null_count_expr = count_true([f"{expr} IS NULL" for expr in feature_exprs])
    return union_with_source(saved_splits, "role").selectExpr(
        APPLICANT_KEY, "origin", LABEL, "role", f"{null_count_expr} AS n_missing"
    )


def clean_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application's schedule days, with sentinel values removed, and its credit difference."""
    cleaned_df = previous.clean_previous(read_table(spark, data_dir, PREVIOUS))
    return cleaned_df.select(
        LOAN_KEY, APPLICANT_KEY, *SCHEDULE_DAY_COLUMNS, previous.CREDIT_DIFF_COL
    )


def payment_coverage_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of its instalment each payment covered, and how late or early it was made."""
    payments_df = payments.with_measures(read_table(spark, data_dir, PAYMENTS))
    return payments_df.select(
        APPLICANT_KEY, LOAN_KEY, "num_instalment_number", *payments.MEASURES
    )


def impute_with_training_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing external score standard deviations with the training mean, and save that mean.

    The mean uses labelled rows only, so new applicants cannot leak into any imputed value.
    """
    applications = union_applications(read_tables(spark, data_dir, APPLICATION_TABLES))
    labelled_df, _ = split_by_label(applications, LABEL)
    mean = compute_ext_sources_std_mean(labelled_df)
    write_json(
        spark,
        f"{resolve_output_folder(spark, 'imputation', output_dir)}/means.json",
        {EXT_SOURCES_STD_COL: mean},
    )
    return applications.selectExpr(
        APPLICANT_KEY,
        f"{impute_with_mean(EXT_SOURCES_STD_EXPR, mean)} AS {EXT_SOURCES_STD_COL}",
        f"{EXT_SOURCES_STD_EXPR} IS NULL AS imputed",
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast and write the training, bureau and payment tables, and return the column ranges and chosen types."""
    tables = read_tables(spark, data_dir, (TRAIN, BUREAU, PAYMENTS))
    tables[PAYMENTS] = with_derived_columns(
        tables[PAYMENTS], {"payment_perc": payments.MEASURES["payment_perc"]}
    )
    folder = resolve_output_folder(spark, "narrowed-tables", output_dir)

    def downcast_and_write(name: str) -> list[ColumnRange]:
        ranges = compute_column_ranges(tables[name])
        write_parquet(
            downcast_numeric_columns(tables[name], ranges), f"{folder}/{name}.parquet"
        )
        return ranges

    rows = [
        (name, *column_range[:4])
        for name, ranges in map_concurrently(spark, downcast_and_write, tables).items()
        for column_range in ranges
    ]
    schema = "table_name STRING, column_name STRING, min_value DOUBLE, max_value DOUBLE, narrow_type STRING"
    return create_small_df(spark, rows, schema)


def linked_applicant_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    applicants_per_table: int = 500,
) -> DataFrame:
    """Write a sample that preserves referential integrity, and return its history row counts per applicant."""
    sources = map_concurrently(
        spark, lambda name: read_raw_table(spark, data_dir, name), SOURCE_TABLES
    )
    samples = linked_extract(sources, applicants_per_table)
    folder = resolve_output_folder(spark, "linked-sample", output_dir)
    saved_samples = map_concurrently(
        spark,
        lambda name: write_parquet(samples[name], f"{folder}/{name}.parquet"),
        samples,
    )

    balance_counts = aggregate(
        saved_samples[BALANCES], [CREDIT_KEY], {"balance_rows": "count(1)"}
    )
    dfs = [
        union_applications_with_origin(saved_samples).select(APPLICANT_KEY, "origin"),
        saved_samples[BUREAU].selectExpr(APPLICANT_KEY, "1L AS bureau_rows"),
        saved_samples[BUREAU]
        .select(APPLICANT_KEY, CREDIT_KEY)
        .distinct()
        .join(balance_counts, CREDIT_KEY)
        .drop(CREDIT_KEY),
        saved_samples[PREVIOUS].selectExpr(APPLICANT_KEY, "1L AS previous_rows"),
        saved_samples[PAYMENTS].selectExpr(APPLICANT_KEY, "1L AS payment_rows"),
    ]
    count_aggs = {
        name: f"coalesce(sum({name}), 0)" for df in dfs[1:] for name in df.columns[1:]
    }
    return aggregate(
        union_all(dfs), [APPLICANT_KEY], {"origin": "max(origin)"} | count_aggs
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the vocabulary of every categorical column, numbered in indicator column order.

    Nothing is collected to the driver, so this also works when a column's cardinality is too high to encode.
    ``encoding.collect_vocabulary`` converts one source's saved rows back into a vocabulary.
    """
    tables = read_tables(
        spark, data_dir, (*APPLICATION_TABLES, BUREAU, BALANCES, PREVIOUS)
    )
    sources = {APPLICATION: union_applications(tables)} | {
        name: tables[name] for name in (BUREAU, BALANCES, PREVIOUS)
    }
    counts = union_with_source(
        {name: count_indicators(df) for name, df in sources.items()}, "source"
    )
    numbered_df = running_totals(
        counts.withColumn("entries", lit(1)),
        [asc_nulls_last("category")],
        ["entries"],
        ["source", "column_name"],
    )
    vocabulary = numbered_df.selectExpr(
        "source",
        "column_name",
        "CAST(entries_so_far AS INT) AS position",
        "category",
        f"{INDICATOR_NAME_EXPR} AS indicator",
        "n_rows",
    )
    return write_parquet(
        vocabulary,
        f"{resolve_output_folder(spark, 'vocabulary', output_dir)}/vocabulary.parquet",
    )


def encode_with_training_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the test set with the training vocabulary, write it, and return it in long format."""
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    vocabulary = fit_vocabulary(tables[TRAIN])
    encoded_df = one_hot_encode(
        tables[TEST].select(APPLICANT_KEY, *get_categorical_columns(tables[TRAIN])),
        vocabulary,
    )
    saved_df = write_parquet(
        encoded_df,
        f"{resolve_output_folder(spark, 'encoded', output_dir)}/indicators.parquet",
    )
    return melt(
        saved_df,
        get_features(saved_df, without=[APPLICANT_KEY]),
        [APPLICANT_KEY],
        "indicator",
        "INT",
    )


def model_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise the names of numeric application features, indicators and category shares for other ML libraries."""
    tables = read_tables(spark, data_dir, (*APPLICATION_TABLES, BUREAU, PREVIOUS))
    applications = union_applications(tables)

    def build_indicator_names(
        df: DataFrame, prefix: str = "", suffix: str = ""
    ) -> DataFrame:
        return count_indicators(df).selectExpr(
            f"concat('{prefix}', {INDICATOR_NAME_EXPR}, '{suffix}') AS feature"
        )

    feature_name_dfs = [
        create_small_df(
            spark,
            [(name,) for name in get_numeric_application_features(applications)],
            "feature STRING",
        ),
        build_indicator_names(applications),
        build_indicator_names(tables[BUREAU], bureau.PREFIX, "_mean"),
        build_indicator_names(tables[PREVIOUS], previous.PREFIX, "_mean"),
    ]
    return model_names(union_all(feature_name_dfs))
