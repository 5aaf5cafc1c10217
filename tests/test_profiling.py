"""Tests for approximate quantiles and distinct counts against exact values."""

import numpy as np
import pyarrow.compute as pc
import pytest

from riskframe.operators.profiling import estimate_distinct, estimate_quantiles
from riskframe.plans.audits import (
    PERCENTILES,
    approx_distinct_counts,
    approx_source_quantiles,
)
from tests.support import load_tables, rows


def test_approx_quantiles_are_source_values_within_rank_tolerance(spark, rough_dir):
    tables = load_tables(rough_dir)
    estimates = rows(approx_source_quantiles(spark, rough_dir))
    assert len(estimates) == 39 * len(PERCENTILES)
    for table, column, pct, n_values, estimate in estimates:
        values = tables[table][column].to_numpy().astype(float)
        values = values[~np.isnan(values)]
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values) and estimate in values
        assert (
            (values < estimate).sum() + 1 - tolerance
            <= len(values) * pct / 100
            <= (values <= estimate).sum() + tolerance
        )


def test_approx_distinct_counts_are_within_tolerance(spark, rough_dir):
    tables = load_tables(rough_dir)
    estimates = rows(approx_distinct_counts(spark, rough_dir))
    assert len(estimates) == 61
    for table, column, n_values, n_distinct in estimates:
        assert n_values == pc.count(tables[table][column]).as_py()
        assert n_distinct == pytest.approx(
            pc.count_distinct(tables[table][column]).as_py(), rel=0.05, abs=2
        )


def test_sketches_handle_multiple_partitions_and_all_null_columns(spark):
    df = spark.range(0, 300_000, 1, 6).selectExpr("id", "CAST(NULL AS DOUBLE) AS blank")
    assert rows(estimate_distinct(df, ["id", "blank"])) == [
        ("blank", 0, 0),
        ("id", 300_000, pytest.approx(300_000, rel=0.05)),
    ]
    assert rows(estimate_quantiles(df, {"id": "id", "blank": "blank"}, [25])) == [
        ("blank", 25, 0, None),
        ("id", 25, 300_000, pytest.approx(75_000, abs=300)),
    ]
