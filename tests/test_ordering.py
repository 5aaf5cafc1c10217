"""Tests for ranking, running totals and fold assignment across multiple partitions and bands."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from riskframe.operators import ordering
from riskframe.operators.folds import assign_folds, compute_fold_sizes
from tests.support import assert_same_rows, rows


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still cross partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_are_consecutive_in_sort_order(spark):
    ranked_df, row_count = ordering.with_position(
        spark.range(500).repartition(4), [desc("id")]
    )
    assert row_count == 500
    assert rows(ranked_df) == [(i, 499 - i) for i in range(500)]


def test_with_position_handles_empty_input(spark):
    ranked_df, row_count = ordering.with_position(spark.range(0), ["id"])
    assert (rows(ranked_df), row_count) == ([], 0)


def test_banded_running_totals_match_single_window_with_skewed_and_null_keys(spark):
    df = spark.range(400).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 7, 5)) AS part", "id * id % 11 AS x"
    )
    banded_df = ordering.running_totals(df, [desc("id")], ["x"], ["part"], band_rows=16)
    expected_df = ordering.small_running_totals(df, [desc("id")], ["x"], ["part"])
    assert_same_rows(banded_df.select(*expected_df.columns), expected_df)


def test_take_first_rows_preserves_duplicates_above_top_k_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_TOP_K", 3)
    df = spark.range(60).selectExpr("id % 10 AS x")
    assert rows(ordering.take_first_rows(df, ["x"], 8)) == [(0,)] * 6 + [(1,)] * 2


def test_folds_are_stratified_shuffled_and_independent_of_partitioning(spark):
    df = spark.range(110).selectExpr(
        "id", "CASE WHEN id < 13 THEN 1 WHEN id < 104 THEN 0 END AS y"
    )
    assignments = rows(assign_folds(df, "id", "y"))
    assert Counter(fold for *_, fold in assignments) == compute_fold_sizes(104)
    for label, expected_sizes in ((1, {2, 3}), (0, {18, 19})):
        assert (
            set(Counter(fold for _, y, fold in assignments if y == label).values())
            == expected_sizes
        )

    negative_class_folds = [fold for _, y, fold in assignments if y == 0]
    assert (
        negative_class_folds != sorted(negative_class_folds)
        and negative_class_folds[5:] != negative_class_folds[:-5]
    )
    assert (
        rows(assign_folds(df.orderBy(desc("id")).repartition(7), "id", "y"))
        == assignments
    )
    assert rows(assign_folds(df, "id", "y", seed=1)) != assignments
