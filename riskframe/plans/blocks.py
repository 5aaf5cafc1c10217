"""Jobs that build individual feature blocks and analyse the underlying history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.features import bureau, payments, previous
from riskframe.features.applications import (
    DERIVED_FEATURES,
    EXT_SOURCES_STD_COL,
    build_application_features,
    build_application_expressions,
    union_applications,
)
from riskframe.operators.cleaning import with_derived_columns
from riskframe.operators.columns import aggregate, get_features, project
from riskframe.operators.encoding import (
    Vocabulary,
    fit_vocabulary,
    category_equals_expr,
    get_indicator_names,
)
from riskframe.operators.joins import join_feature_blocks
from riskframe.operators.narrowing import (
    ColumnRange,
    compute_downcast_ranges,
    downcast_numeric_columns,
)
from riskframe.operators.reshape import melt, densify_features
from riskframe.operators.rollups import (
    count_links,
    average_item_features,
    compute_sparse_category_shares,
    agg_expr,
    build_aggs,
)
from riskframe.sources.folders import write_parquet
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    BALANCES,
    BUREAU,
    CREDIT_KEY,
    LABEL,
    LOAN_KEY,
    PAYMENTS,
    PREVIOUS,
)
from riskframe.sources.tables import read_table, read_tables
from riskframe.workspace import (
    checkpoint,
    map_concurrently,
    resolve_output_folder,
    run_concurrently,
)


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide application block. Return its derived features and the names of each row's active indicators."""
    applications_df = union_applications(
        read_tables(spark, data_dir, APPLICATION_TABLES)
    )
    # Mean imputation does not widen a range, so one scan before imputing gives both the ranges and the mean.
    unimputed_df = build_application_features(
        applications_df, Vocabulary({}), deviation_mean=None
    )
    vocabulary, ranges = run_concurrently(
        spark,
        lambda: fit_vocabulary(applications_df),
        lambda: compute_downcast_ranges(unimputed_df),
    )
    (deviation_mean,) = (
        col_range.mean_value
        for col_range in ranges
        if col_range.column_name == EXT_SOURCES_STD_COL
    )
    _write_downcast_block(
        build_application_features(applications_df, vocabulary, deviation_mean),
        "application",
        output_dir,
        ranges,
    )

    feature_exprs = build_application_expressions(
        applications_df, vocabulary, deviation_mean
    )
    output_exprs = {
        name: feature_exprs[name]
        for name in ("days_employed", *DERIVED_FEATURES, EXT_SOURCES_STD_COL)
    }
    passthrough_exprs = {APPLICANT_KEY: APPLICANT_KEY, LABEL: LABEL}
    return project(
        applications_df,
        passthrough_exprs | output_exprs | {"indicators": vocabulary.set_indicators()},
    )


def balance_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly balance features as one wide row per credit, and return them in long format."""
    balances_df = read_table(spark, data_dir, BALANCES)
    balance_stats_df = bureau.aggregate_balances_by_credit(
        balances_df, fit_vocabulary(balances_df)
    )
    saved_df = write_parquet(
        balance_stats_df,
        f"{resolve_output_folder(spark, 'balance-block', output_dir)}/balance.parquet",
    )
    return melt(saved_df, get_features(saved_df, without=[CREDIT_KEY]), [CREDIT_KEY])


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide bureau block, and return it without its category shares.

    The balance columns are omitted if ``data_dir`` has no balances table.
    """
    tables = read_tables(spark, data_dir, [BUREAU], optional=[BALANCES])
    vocabularies = map_concurrently(
        spark, lambda name: fit_vocabulary(tables[name]), tables
    )
    balance_stats_df, month_cols = None, []
    if BALANCES in tables:
        balance_stats_df = bureau.aggregate_balances_by_credit(
            tables[BALANCES], vocabularies[BALANCES]
        )
        month_cols = [
            bureau.get_rollup_name(agg_name)
            for agg_name in build_aggs(bureau.MONTH_AGG_SPEC)
        ]
    block_df = checkpoint(
        bureau.build_bureau_features(
            tables[BUREAU], vocabularies[BUREAU], balance_stats_df
        )
    )
    _write_downcast_block(block_df, "bureau", output_dir)
    return block_df.select(
        APPLICANT_KEY, *bureau.CREDIT_STATISTICS, *month_cols, *bureau.STATUS_STATISTICS
    )


def previous_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide previous-application block, and return it without its category shares."""
    previous_df = read_table(spark, data_dir, PREVIOUS)
    block_df = checkpoint(
        previous.build_previous_application_features(
            previous_df, fit_vocabulary(previous_df)
        )
    )
    _write_downcast_block(block_df, "previous", output_dir)
    return block_df.select(
        APPLICANT_KEY, *previous.TERMS_STATISTICS, *previous.DECISION_STATISTICS
    )


def installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the installment block: days past due, payment coverage and amounts paid per applicant."""
    payments_df = read_table(spark, data_dir, PAYMENTS)
    block_df = checkpoint(
        payments.build_payment_features(payments_df, fit_vocabulary(payments_df))
    )
    _write_downcast_block(block_df, "installments", output_dir)
    return block_df


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's share of credits by status, currency and type, including zero shares."""
    credits_df = read_table(spark, data_dir, BUREAU)
    shares_df = densify_features(
        compute_sparse_category_shares(credits_df, APPLICANT_KEY),
        APPLICANT_KEY,
        get_indicator_names(credits_df),
    )
    return with_derived_columns(
        shares_df, {"feature": f"concat('{bureau.PREFIX}', feature, '_mean')"}
    )


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's non-zero category shares for all categorical columns of previous applications."""
    shares_df = compute_sparse_category_shares(
        read_table(spark, data_dir, PREVIOUS), APPLICANT_KEY
    )
    return with_derived_columns(
        shares_df, {"feature": f"concat('{previous.PREFIX}', feature, '_mean')"}
    )


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly status shares per credit, then average them per applicant, weighting credits equally."""
    tables = read_tables(spark, data_dir, (BUREAU, BALANCES))
    shares_df = checkpoint(compute_sparse_category_shares(tables[BALANCES], CREDIT_KEY))
    links_df = checkpoint(
        count_links(tables[BUREAU], APPLICANT_KEY, CREDIT_KEY).join(
            shares_df, CREDIT_KEY, "left_semi"
        )
    )
    totals_df = aggregate(
        links_df.join(shares_df, CREDIT_KEY),
        [APPLICANT_KEY, "feature"],
        {"total": "sum(value * n_links)"},
    )
    counts_df = aggregate(links_df, [APPLICANT_KEY], {"n_credits": "sum(n_links)"})
    means_df = totals_df.join(counts_df, APPLICANT_KEY).selectExpr(
        APPLICANT_KEY, "n_credits", "feature", "total / n_credits AS value"
    )
    feature_name_expr = f"concat('{bureau.PREFIX}', feature, '_mean_mean') AS feature"
    dense_df = densify_features(
        means_df, APPLICANT_KEY, get_indicator_names(tables[BALANCES])
    )
    return dense_df.selectExpr(APPLICANT_KEY, feature_name_expr, "value", "n_credits")


def bureau_status_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau credits by applicant and credit status, excluding null statuses."""
    aggs = {
        "n_rows": "count(1)",
        "n_credits": agg_expr("nunique", CREDIT_KEY),
        "days_credit_mean": agg_expr("mean", "days_credit"),
        "days_credit_max": "max(days_credit)",
        "amt_credit_sum_debt_sum": agg_expr("sum", "amt_credit_sum_debt"),
    }
    credits_df = read_table(spark, data_dir, BUREAU).filter("credit_active IS NOT NULL")
    return aggregate(credits_df, [APPLICANT_KEY, "credit_active"], aggs)


def loan_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join repayment statistics to each approved previous loan. They are all NULL for loans with no payments."""
    tables = read_tables(spark, data_dir, (PREVIOUS, PAYMENTS))
    aggs = {
        "n_payments": "count(1)",
        "n_versions": agg_expr("nunique", payments.VERSION_COL),
    }
    aggs |= build_aggs(
        {"dpd": ("max", "mean"), "amt_payment": ("sum",), "payment_diff": ("var",)}
    )
    loan_stats_df = aggregate(
        payments.with_measures(tables[PAYMENTS]), [LOAN_KEY], aggs
    )
    approved_df = (
        tables[PREVIOUS]
        .filter(category_equals_expr(previous.STATUS_COL, previous.APPROVED))
        .select(LOAN_KEY, APPLICANT_KEY)
    )
    return join_feature_blocks(approved_df, [loan_stats_df], LOAN_KEY)


def loan_repayment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per loan, then average per applicant, so that long loans do not outweigh short ones."""
    tables = read_tables(spark, data_dir, (PREVIOUS, PAYMENTS))
    aggs = {"size": "count(1)"} | build_aggs(
        {"dpd": ("max", "mean"), "amt_payment": ("mean",)}
    )
    loan_stats_df = aggregate(
        payments.with_measures(tables[PAYMENTS]), [LOAN_KEY], aggs
    )
    means_df = average_item_features(
        tables[PREVIOUS],
        loan_stats_df,
        APPLICANT_KEY,
        LOAN_KEY,
        {f"{name}_mean": name for name in aggs},
    )
    return means_df.withColumnsRenamed(
        {"n_items": "n_loans", "n_profiled": "n_paid_loans"}
    )


def _write_downcast_block(
    block_df: DataFrame,
    name: str,
    output_dir: str | None,
    ranges: list[ColumnRange] | None = None,
) -> None:
    block_dir = resolve_output_folder(
        block_df.sparkSession, f"{name}-block", output_dir
    )
    write_parquet(
        downcast_numeric_columns(block_df, ranges), f"{block_dir}/{name}.parquet"
    )
