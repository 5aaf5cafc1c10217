"""Tests for the full feature matrix: values, schema, input files and sampled runs."""

import logging
import math

import numpy as np
import pytest
from riskframe.features.matrix import build_matrix, encode
from riskframe.operators.columns import get_features
from riskframe.plans import matrices, preparation
from riskframe.sources.csv_files import write_csv
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    BALANCES,
    BUREAU,
    CREDIT_KEY,
    LABEL,
    LOAN_KEY,
    PAYMENTS,
    SOURCE_TABLES,
    TEST,
    TRAIN,
)
from riskframe.sources.tables import load_sources, read_raw_table
from riskframe.statements import render_statement
from tests.support import (
    assert_same_rows,
    load_tables,
    rows,
    run_sql,
    save_tables,
    replace_column,
)


def copy_selected_tables(data_dir, table_names, output_dir):
    tables = load_tables(data_dir)
    return save_tables({name: tables[name] for name in table_names}, output_dir)


def assert_matrix_matches_sql(matrix_df, data_dir):
    sql_cells = run_sql(render_statement("matrix_cells"), data_dir).to_pylist()
    expected = {
        (cell[APPLICANT_KEY], cell["feature"]): cell["value"] for cell in sql_cells
    }
    features = list(get_features(matrix_df))[2:]
    assert matrix_df.columns[:2] == [APPLICANT_KEY, LABEL]
    assert set(features) == {feature for _, feature in expected}
    actual = matrix_df.collect()
    assert (
        len(actual)
        == len({row[0] for row in actual})
        == run_sql(render_statement("applications"), data_dir).num_rows
    )
    for applicant_id, _, *values in actual:
        expected_values = [expected.get((applicant_id, name)) for name in features]
        assert [value is None for value in values] == [
            value is None for value in expected_values
        ]
        np.testing.assert_allclose(
            np.array(values, float),
            np.array(expected_values, float),
            rtol=1e-9,
            atol=1e-9,
        )


def test_matrix_from_csv_with_inferred_schema_matches_sql(spark, rough_dir, tmp_path):
    for name in SOURCE_TABLES:
        write_csv(read_raw_table(spark, rough_dir, name), str(tmp_path / f"{name}.csv"))
    assert_matrix_matches_sql(
        matrices.build_matrix_inferred_schema(spark, str(tmp_path)), rough_dir
    )


def test_balances_without_bureau_table_produce_no_bureau_columns(
    spark, small_dir, tmp_path
):
    matrix_df, _ = build_matrix(
        load_sources(
            spark,
            copy_selected_tables(small_dir, (*APPLICATION_TABLES, BALANCES), tmp_path),
        )
    )
    assert not [name for name in matrix_df.columns if name.startswith("bureau_")]


def test_capped_run_matches_full_run_on_truncated_tables(spark, rough_dir, tmp_path):
    sort_keys = {
        TRAIN: [APPLICANT_KEY],
        TEST: [APPLICANT_KEY],
        BUREAU: [CREDIT_KEY],
        BALANCES: [CREDIT_KEY],
    }
    tables = load_tables(rough_dir)
    truncated_tables = {
        name: tables[name]
        .sort_by(
            [
                (key, "ascending")
                for key in sort_keys.get(name, [LOAN_KEY, APPLICANT_KEY])
            ]
        )
        .slice(0, 60)
        for name in SOURCE_TABLES
    }
    reference_sql = f"""
        SELECT sk_id_curr, target, bureau_days_credit_mean, bureau_months_balance_size_mean, prev_amt_credit_mean,
            instal_count
        FROM ({render_statement("applications")})
        LEFT JOIN ({render_statement("bureau_features")}) USING (sk_id_curr)
        LEFT JOIN ({render_statement("previous_application_features")}) USING (sk_id_curr)
        LEFT JOIN ({render_statement("installment_features")}) USING (sk_id_curr)
    """
    capped_df = matrices.build_matrix_capped(spark, rough_dir, max_rows=60)
    assert_same_rows(
        capped_df, run_sql(reference_sql, save_tables(truncated_tables, tmp_path))
    )


def test_linked_sample_preserves_schemas_and_only_sampled_applicant_history(
    spark, rough_dir, tmp_path
):
    summary_df = preparation.linked_applicant_sample(
        spark, rough_dir, str(tmp_path), applicants_per_table=7
    )
    qualify_clause = (
        "QUALIFY row_number() OVER (PARTITION BY origin ORDER BY sk_id_curr) <= 7"
    )
    expected = run_sql(
        f"FROM ({render_statement('linked_applicant_sample')}) {qualify_clause}",
        rough_dir,
    )
    assert_same_rows(summary_df, expected)
    for name in SOURCE_TABLES:
        assert (
            read_raw_table(spark, str(tmp_path), name).schema
            == read_raw_table(spark, rough_dir, name).schema
        )
    for name, count_col in (
        (BUREAU, "bureau_rows"),
        (BALANCES, "balance_rows"),
        (PAYMENTS, "payment_rows"),
    ):
        assert read_raw_table(spark, str(tmp_path), name).count() == sum(
            expected[count_col].to_pylist()
        )


def test_split_warns_when_no_rows_are_labelled(spark, small_dir, tmp_path, caplog):
    tables = load_tables(small_dir)
    tables[TRAIN] = replace_column(tables[TRAIN], LABEL, [None] * len(tables[TRAIN]))
    with caplog.at_level(logging.WARNING):
        roles_df = preparation.stack_and_split_applications(
            spark, save_tables(tables, tmp_path)
        )
    assert "nothing to train on" in caplog.text
    assert rows(roles_df.select("role").distinct()) == [("score",)]
