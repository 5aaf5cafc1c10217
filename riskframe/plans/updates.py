"""Incremental ingestion of bureau file deliveries and monthly payment batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.bureau_merge import upsert_credit_records, open_credit_table
from riskframe.features.payment_refresh import PaymentFeatureStore, summarise_payments
from riskframe.features.payments import PAYMENT_COUNT_COL, VERSION_COUNT
from riskframe.functions.arithmetic import count_true
from riskframe.operators.cleaning import with_derived_columns
from riskframe.sources.deliveries import (
    good_records,
    infer_file_types,
    parse_files,
    write_partitioned_by_verdict,
)
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    BUREAU,
    BUREAU_TYPES,
    CREDIT_KEY,
    RAW_BUREAU_CSV,
    PAYMENTS,
)
from riskframe.sources.tables import read_table
from riskframe.workspace import (
    new_folder_path,
    resolve_output_folder,
    run_concurrently,
    scratch_table,
)

# First due day of each monthly batch. Batch 0 holds all earlier history and instalments with a NULL due day.
MONTH_STARTS = (-90, -60, -30)


def read_bureau_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid, typed bureau records, and quarantine invalid ones with their file, line and rejection reason."""
    parsed_df = parse_files(
        read_table(spark, data_dir, RAW_BUREAU_CSV),
        BUREAU_TYPES,
        (CREDIT_KEY, APPLICANT_KEY),
    )
    return good_records(
        write_partitioned_by_verdict(
            parsed_df,
            f"{resolve_output_folder(spark, 'deliveries', output_dir)}/lines.parquet",
        )
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types. Null markers never cause a numeric column to become STRING."""
    return infer_file_types(read_table(spark, data_dir, RAW_BUREAU_CSV))


def merge_bureau_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered records into a stored copy of the bureau table, keeping the latest version of each credit."""
    folder = resolve_output_folder(spark, "bureau-merge", output_dir)
    credit_table, records = run_concurrently(
        spark,
        lambda: open_credit_table(
            read_table(spark, data_dir, BUREAU), f"{folder}/credits"
        ),
        lambda: read_bureau_csv(spark, data_dir, new_folder_path(folder, "deliveries")),
    )
    upsert_credit_records(credit_table, records)
    output_cols = (
        "credit_active",
        "amt_credit_sum_debt",
        "days_credit_update",
        "line_id",
        "action",
    )
    return credit_table.read().select(CREDIT_KEY, APPLICANT_KEY, *output_cols)


def refresh_installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the payment feature store from older history, then apply each monthly batch incrementally."""
    batch_expr = count_true([f"days_instalment >= {start}" for start in MONTH_STARTS])
    payments_df = with_derived_columns(
        read_table(spark, data_dir, PAYMENTS), {"batch": batch_expr}
    )
    feature_store = PaymentFeatureStore(
        spark, resolve_output_folder(spark, "repayment-refresh", output_dir)
    )
    with scratch_table(
        summarise_payments(payments_df, "batch"), "batch", "per_applicant"
    ) as summaries:
        for batch_id in range(len(MONTH_STARTS) + 1):
            feature_store.apply_summary(
                summaries.filter(f"batch = {batch_id}"), batch_id
            )
    output_cols = (
        "instal_dpd_max",
        "instal_dpd_mean",
        "instal_amt_payment_sum",
        "instal_payment_diff_var",
    )
    return feature_store.read().select(
        APPLICANT_KEY, "last_batch", PAYMENT_COUNT_COL, VERSION_COUNT, *output_cols
    )
