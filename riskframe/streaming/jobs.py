"""Streaming entry points. Each takes ``(spark, data_dir)``, processes all available data and returns its table.

When rerun with the same ``output_dir``, a job processes only new files. Where a job's result can be
expressed in SQL, ``sql/<job>.sql`` holds a DuckDB reference query, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.applications import EXT_SOURCES_STD_COL
from riskframe.models.in_service import score_with_ensemble
from riskframe.models.nodes import ModelSet
from riskframe.operators.columns import aggregate
from riskframe.sources.deliveries import (
    BAD,
    GOOD,
    SKIPPED,
    parse_lines,
    apply_header_validation,
)
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    BALANCES,
    BUREAU,
    BUREAU_TYPES,
    CREDIT_KEY,
    RAW_BUREAU_CSV,
    PAYMENTS,
    PREVIOUS,
    SAVED_MODELS,
    TEST,
    TRAIN,
)
from riskframe.sources.tables import read_table, read_tables
from riskframe.streaming.applications import maintain_band_report, maintain_feature_rows
from riskframe.streaming.histories import (
    maintain_balance_rollup,
    maintain_decisions,
    maintain_payment_block,
)
from riskframe.streaming.runtime import append_to_table, stream_table
from riskframe.workspace import resolve_output_folder


def stream_bureau_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming bureau CSV lines and count the valid, invalid and skipped lines per file.

    Valid and quarantined records are partitions of one table, so each batch commits both atomically. Read that
    table through ``apply_header_validation``, which rejects files whose header does not match the expected columns.
    """
    parsed_df = parse_lines(
        stream_table(spark, data_dir, RAW_BUREAU_CSV),
        BUREAU_TYPES,
        (CREDIT_KEY, APPLICANT_KEY),
    )
    ingested_df = append_to_table(
        parsed_df,
        resolve_output_folder(spark, "bureau-ingest", output_dir),
        ["verdict"],
    ).catch_up()
    count_aggs = {
        f"n_{verdict}": f"count_if(verdict = '{verdict}')"
        for verdict in (GOOD, BAD, SKIPPED)
    }
    max_credit_agg = {
        "amt_credit_sum_max": f"max(if(verdict = '{GOOD}', amt_credit_sum, NULL))"
    }
    return aggregate(
        apply_header_validation(ingested_df), ["file_name"], count_aggs | max_credit_agg
    )


def stream_installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each applicant's repayment features from incoming payments, including late and out-of-order data."""
    folder = resolve_output_folder(spark, "repayment-stream", output_dir)
    return maintain_payment_block(
        stream_table(spark, data_dir, PAYMENTS), folder
    ).catch_up()


def stream_balance_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each applicant's two-level balance rollup as monthly reports arrive."""
    balances_df = stream_table(spark, data_dir, BALANCES)
    credits_df = read_table(spark, data_dir, BUREAU)
    return maintain_balance_rollup(
        balances_df,
        credits_df,
        resolve_output_folder(spark, "balance-stream", output_dir),
    ).catch_up()


def stream_previous_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update approved and refused credit statistics per applicant as decisions arrive."""
    folder = resolve_output_folder(spark, "decision-stream", output_dir)
    return maintain_decisions(
        stream_table(spark, data_dir, PREVIOUS), folder
    ).catch_up()


def stream_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature row per incoming application and return a few columns from each feature group."""
    tables = read_tables(spark, data_dir, (TRAIN, BUREAU, PREVIOUS, PAYMENTS))
    folder = resolve_output_folder(spark, "application-stream", output_dir)
    features_df = maintain_feature_rows(
        stream_table(spark, data_dir, TEST), tables[TRAIN], tables, folder
    ).catch_up()
    history_columns = (
        "bureau_days_credit_mean",
        "prev_amt_credit_mean",
        "instal_count",
    )
    return features_df.select(
        APPLICANT_KEY, "payment_rate", EXT_SOURCES_STD_COL, "n_unseen", *history_columns
    )


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming applications with the deployed models."""
    models = ModelSet(read_table(spark, data_dir, SAVED_MODELS))
    scores_df = score_with_ensemble(stream_table(spark, data_dir, TEST), models).select(
        APPLICANT_KEY, "score"
    )
    return append_to_table(
        scores_df, resolve_output_folder(spark, "score-stream", output_dir)
    ).catch_up()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track predicted versus actual default rates by score band as loan outcomes arrive."""
    models = ModelSet(read_table(spark, data_dir, SAVED_MODELS))
    folder = resolve_output_folder(spark, "model-monitor", output_dir)
    return maintain_band_report(
        stream_table(spark, data_dir, TRAIN), models, folder
    ).catch_up()
