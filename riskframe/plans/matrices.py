"""Preprocessing runs that end in a saved feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.applications import union_applications
from riskframe.features.matrix import (
    build_matrix,
    encode,
    fit_encoding,
    build_history_features,
)
from riskframe.operators.columns import get_features
from riskframe.operators.correlations import compute_correlations
from riskframe.operators.narrowing import (
    compute_downcast_ranges,
    downcast_numeric_columns,
    get_numeric_row_bytes,
)
from riskframe.operators.profiling import profile_numeric_columns
from riskframe.operators.reshape import create_small_df
from riskframe.sources.schemas import APPLICANT_KEY, APPLICATION, LABEL
from riskframe.sources.tables import load_sources
from riskframe.workflow import preprocess
from riskframe.workspace import map_concurrently, resolve_output_folder

TRIAL_ROWS = 10_000


def build_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full feature matrix: one wide row per application, with all history features."""
    return preprocess(spark, data_dir, _matrix_path(spark, output_dir))


def build_matrix_inferred_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full feature matrix using CSV schema inference, encoding all inferred string columns."""
    return preprocess(
        spark, data_dir, _matrix_path(spark, output_dir), infer_schema=True
    )


def build_matrix_with_absent_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the matrix, allowing missing history tables. Return selected history features and its column count."""
    matrix = preprocess(spark, data_dir, _matrix_path(spark, output_dir))
    features = (
        "bureau_days_credit_mean",
        "bureau_amt_credit_sum_sum",
        "bureau_active_days_credit_max",
        "instal_count",
    )
    return matrix.selectExpr(
        *_get_output_columns(matrix, features), f"{len(matrix.columns)} AS n_columns"
    )


def build_matrix_capped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows: int = TRIAL_ROWS,
) -> DataFrame:
    """Write a trial matrix from each source's first ``max_rows`` rows, and return one feature per history table."""
    matrix = preprocess(spark, data_dir, _matrix_path(spark, output_dir), max_rows)
    features = (
        "bureau_days_credit_mean",
        "bureau_months_balance_size_mean",
        "prev_amt_credit_mean",
        "instal_count",
    )
    return matrix.select(*_get_output_columns(matrix, features))


def reload_saved_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the matrix to CSV, read it back and profile every feature."""
    matrix = preprocess(spark, data_dir, _matrix_path(spark, output_dir, "csv"))
    profile_df = profile_numeric_columns(
        matrix, get_features(matrix, without=(APPLICANT_KEY, LABEL))
    )
    return profile_df.select(
        "feature",
        "n_rows",
        "n_missing",
        "n_infinite",
        "min_value",
        "max_value",
        "mean_value",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label, over finite value pairs, to find redundant features."""
    matrix, _ = build_matrix(load_sources(spark, data_dir))
    return compute_correlations(matrix, get_features(matrix, without=[APPLICANT_KEY]))


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's row count, column count, uncompressed size and the fraction that downcasting would save."""
    sources = load_sources(spark, data_dir)
    applications_df = union_applications(sources)
    encoding = fit_encoding(applications_df, sources)
    blocks = {APPLICATION: encode(applications_df, encoding)} | build_history_features(
        sources, encoding
    )

    def compute_block_size(name: str) -> tuple:
        block_df = blocks[name]
        ranges = compute_downcast_ranges(block_df)
        n_rows = ranges[0].n_rows
        row_bytes = get_numeric_row_bytes(block_df)
        downcast_bytes = get_numeric_row_bytes(
            downcast_numeric_columns(block_df, ranges)
        )
        return (
            name,
            n_rows,
            len(block_df.columns),
            n_rows * row_bytes,
            n_rows * downcast_bytes,
            1 - downcast_bytes / row_bytes,
        )

    schema = "block STRING, n_rows BIGINT, n_columns INT, n_bytes BIGINT, n_bytes_narrowed BIGINT, saving DOUBLE"
    return create_small_df(
        spark, map_concurrently(spark, compute_block_size, blocks).values(), schema
    )


def _matrix_path(
    spark: SparkSession, output_dir: str | None, extension: str = "parquet"
) -> str:
    return f"{resolve_output_folder(spark, 'matrix', output_dir)}/matrix.{extension}"


def _get_output_columns(matrix: DataFrame, features: tuple[str, ...]) -> list[str]:
    return [
        APPLICANT_KEY,
        LABEL,
        *(feature for feature in features if feature in matrix.columns),
    ]
