"""Tests for the physical plan properties needed to scale on a large cluster."""

import re

import pyarrow as pa
import pytest

from riskframe.features.matrix import build_matrix
from riskframe.models.in_service import score_with_ensemble
from riskframe.models.nodes import ModelSet
from riskframe.operators.joins import prepare_semi_join_keys
from riskframe.plans import (
    audits,
    blocks,
    matrices,
    preparation,
    saved_models,
    signals,
    updates,
)
from riskframe.sources.schemas import (
    APPLICATION_TABLES,
    PAYMENTS,
    SAVED_MODELS,
    TEST,
    TRAIN,
)
from riskframe.sources.tables import load_sources, read_table
from tests.support import load_tables, measure_row_io, save_tables


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns the physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_matrix_plan_has_no_python_udfs_or_extra_shuffles(spark, small_dir, plan_of):
    operators = extract_operators(
        plan_of(build_matrix(load_sources(spark, small_dir))[0])
    )
    expected = {
        "Scan",
        "Filter",
        "Project",
        "Union",
        "HashAggregate",
        "Exchange",
        "Sort",
        "SortMergeJoin",
    }
    assert set(operators) - {"AdaptiveSparkPlan"} == expected
    # One shuffle each for applications, credits, balances and previous applications, two for the payments'
    # distinct count, and three with few columns to roll up balance aggregates from credit to applicant level.
    assert operators.count("Exchange") == 9


def test_scoring_avoids_shuffle_and_prunes_unused_columns(spark, small_dir, plan_of):
    models = ModelSet(read_table(spark, small_dir, SAVED_MODELS))
    plan = plan_of(score_with_ensemble(read_table(spark, small_dir, TEST), models))
    assert "Exchange" not in extract_operators(plan)
    assert "ext_source_2:double" in plan and "flag_mobil" not in plan


def test_row_level_jobs_only_scan_and_project(spark, small_dir, plan_of):
    for job in (
        preparation.clean_previous_applications,
        preparation.payment_coverage_and_delay,
    ):
        assert set(extract_operators(plan_of(job(spark, small_dir)))) == {
            "Scan",
            "ColumnarToRow",
            "Project",
        }


def test_status_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "EqualNullSafe(name_contract_status,Approved)" in plan_of(
        blocks.loan_repayment_summary(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        signals.application_feature_roc_auc,
        audits.history_coverage,
        blocks.loan_repayment_rollup,
    ],
)
def test_plan_has_no_single_partition_broadcast_or_cartesian_product(
    spark, small_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|Broadcast|CartesianProduct", plan_of(job(spark, small_dir))
    )


def test_duplicate_join_keys_do_not_count_towards_broadcast_limit(spark, plan_of):
    keys_df = prepare_semi_join_keys(
        spark.range(100).selectExpr("id % 2 AS id"), max_broadcast=10
    )
    assert "BroadcastHashJoin" in extract_operators(
        plan_of(spark.range(100).join(keys_df, "id", "left_semi"))
    )


def test_join_keys_are_broadcast_only_within_limit(spark, plan_of):
    for limit, expect_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            prepare_semi_join_keys(spark.range(10), limit), "id", "left_semi"
        )
        assert (
            "BroadcastHashJoin" in extract_operators(plan_of(joined_df))
        ) == expect_broadcast
        assert joined_df.count() == 10


@pytest.mark.parametrize(
    ("job", "tables", "scans"),
    [
        (blocks.application_features, APPLICATION_TABLES, 4),
        (updates.refresh_installment_features, [PAYMENTS], 1),
        (saved_models.score_decile_lift, [TRAIN], 1),
        (matrices.block_sizes, [PAYMENTS], 1),
    ],
)
def test_job_avoids_redundant_scans_of_largest_input(
    spark, small_dir, tmp_path, job, tables, scans
):
    baseline = {
        name: load_tables(small_dir)[name]
        for name in (*APPLICATION_TABLES, PAYMENTS, SAVED_MODELS)
    }
    doubled = baseline | {
        name: pa.concat_tables([baseline[name]] * 2) for name in tables
    }

    def count_rows_read(input_tables, subdir):
        return measure_row_io(
            spark,
            lambda: job(spark, save_tables(input_tables, tmp_path / subdir)).collect(),
        )[0]

    added_rows = sum(len(baseline[name]) for name in tables)
    assert (
        count_rows_read(doubled, "doubled") - count_rows_read(baseline, "plain")
        == scans * added_rows
    )
