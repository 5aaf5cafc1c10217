"""Tests for grouped aggregations against hand-calculated values."""

import math

import pytest

from riskframe.features.bureau import (
    aggregate_balances_by_credit,
    aggregate_balances_by_applicant,
)
from riskframe.features.payments import build_payment_features
from riskframe.operators.columns import aggregate, project
from riskframe.operators.encoding import Vocabulary, fit_vocabulary
from riskframe.operators.joins import join_feature_blocks
from riskframe.operators.moments import (
    build_moment_merge_aggs,
    build_moment_aggs,
    build_stats_from_moments,
)
from riskframe.operators.reshape import create_small_df, union_all
from riskframe.operators.rollups import build_segment_aggs, agg_expr, build_aggs
from tests.support import assert_same_rows, rows

SPEC = {"x": ("min", "max", "mean", "sum", "var")}


def test_aggregations_handle_nulls_single_values_and_infinities(spark):
    data = [(1, None), (2, 3.0), (3, math.inf), (3, 1.0), (4, math.inf), (4, -math.inf)]
    df = create_small_df(spark, data, "k INT, x DOUBLE")
    assert rows(
        aggregate(df, ["k"], build_aggs({"x": (*SPEC["x"], "nunique", "size")}))
    ) == [
        (1, None, None, None, 0.0, None, 0, 1),
        (2, 3.0, 3.0, 3.0, 3.0, None, 1, 1),
        (3, 1.0, math.inf, math.inf, math.inf, None, 2, 2),
        (4, -math.inf, math.inf, None, None, None, 2, 2),
    ]


def test_unknown_statistic_is_named_in_error():
    with pytest.raises(ValueError, match="median"):
        agg_expr("median", "x")


def test_empty_segment_differs_from_all_null_segment(spark):
    decisions = [
        (1, "Yes", 100.0),
        (1, "Yes", 300.0),
        (1, "No", 50.0),
        (2, "Yes", None),
        (3, "yes", 70.0),
    ]
    df = create_small_df(spark, decisions, "k INT, status STRING, x DOUBLE")
    segment_aggs = build_segment_aggs(
        "status", {"Yes": "yes_", "No": "no_"}, {"x": ("mean", "sum", "size")}
    )
    assert rows(aggregate(df, ["k"], segment_aggs)) == [
        (1, 200.0, 400.0, 2, 50.0, 50.0, 1),
        (2, None, 0.0, 1, None, None, None),
        (3, None, None, None, None, None, None),
    ]


def test_two_level_rollup_weights_credits_equally(spark):
    monthly_rows = [
        (1, -3, "C"),
        (1, -2, "C"),
        (1, -1, "C"),
        (1, 0, "0"),
        (2, 0, "0"),
        (99, 0, "C"),
    ]
    balances_df = create_small_df(
        spark, monthly_rows, "sk_id_bureau INT, months_balance INT, status STRING"
    )
    credits_df = create_small_df(
        spark, [(7, 1), (7, 2), (7, 3)], "sk_id_curr INT, sk_id_bureau INT"
    )
    (rollup,) = aggregate_balances_by_applicant(
        credits_df,
        aggregate_balances_by_credit(balances_df, fit_vocabulary(balances_df)),
    ).collect()
    assert (rollup.n_items, rollup.n_profiled) == (3, 2)
    assert rollup.bureau_status_C_mean_mean == 0.375
    assert rollup.bureau_months_balance_size_mean == 2.5


def test_unpaid_instalment_counts_as_on_time_and_categories_become_proportions(spark):
    schema = (
        "sk_id_curr INT, num_instalment_version DOUBLE, days_instalment DOUBLE, days_entry_payment DOUBLE, "
        "amt_instalment DOUBLE, amt_payment DOUBLE, channel STRING"
    )
    payments = [
        (1, 1, -30, -24, 100, 50, "app"),
        (1, 1, -60, -63, 100, 100, "app"),
        (1, 2, -90, None, 100, None, None),
    ]
    (features,) = build_payment_features(
        create_small_df(spark, payments, schema), Vocabulary({"channel": ["app"]})
    ).collect()
    assert (features.instal_count, features.instal_num_instalment_version_nunique) == (
        3,
        2,
    )
    assert (features.instal_dpd_mean, features.instal_dbd_mean) == (2.0, 1.0)
    assert (features.instal_payment_perc_mean, features.instal_payment_perc_var) == (
        0.75,
        0.125,
    )
    assert features.instal_payment_diff_var == 1250.0
    assert features.instal_channel_app_mean == 2 / 3


def test_applicant_without_history_has_null_features_including_counts(spark):
    block_df = aggregate(
        create_small_df(spark, [(1, 5.0)], "k INT, x DOUBLE"),
        ["k"],
        build_aggs({"x": ("sum", "size")}),
    )
    assert rows(
        join_feature_blocks(
            create_small_df(spark, [(1,), (2,)], "k INT"), [block_df], "k"
        )
    ) == [(1, 5.0, 1), (2, None, None)]


def test_merged_moments_match_single_pass_for_large_low_variance_values(spark):
    amounts = [(1, part, 1e8 + offset) for offset, part in enumerate([0, 0, 1, 1, 1])]
    amounts += [
        (2, 0, None),
        (2, 1, 4.0),
        (3, 1, None),
        (4, 0, math.inf),
        (4, 1, 2.0),
        (5, 0, 1.0),
        (5, 1, 2.0),
    ]
    df = create_small_df(spark, amounts, "k INT, part INT, x DOUBLE")
    partial_dfs = [
        aggregate(df.filter(f"part = {part}"), ["k"], build_moment_aggs(SPEC))
        for part in (0, 1)
    ]
    merged_df = aggregate(union_all(partial_dfs), ["k"], build_moment_merge_aggs(SPEC))
    stats_df = project(merged_df, {"k": "k"} | build_stats_from_moments(SPEC))
    assert_same_rows(stats_df, aggregate(df, ["k"], build_aggs(SPEC)))
