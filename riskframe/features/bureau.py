"""Credit bureau features: credits reported by other lenders and their monthly statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.operators.columns import aggregate, get_features, project
from riskframe.operators.encoding import Vocabulary
from riskframe.operators.rollups import (
    build_category_share_aggs,
    average_item_features,
    build_segment_aggs,
    build_aggs,
)
from riskframe.sources.schemas import APPLICANT_KEY, CREDIT_KEY

PREFIX = "bureau_"

# Aggregations per column, in feature matrix order.
MONTH_AGG_SPEC = {"months_balance": ("min", "max", "size")}
CREDIT_AGG_SPEC = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "days_enddate_fact": ("mean",),
}

CREDIT_STATISTICS = build_aggs(CREDIT_AGG_SPEC, PREFIX)
STATUS_STATISTICS = build_segment_aggs(
    "credit_active",
    {"Active": "bureau_active_", "Closed": "bureau_closed_"},
    {"days_credit": ("mean", "max")},
)


def aggregate_balances_by_credit(
    balances: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate monthly balances to one row per credit, with the months covered and the share of each status."""
    return aggregate(
        balances,
        [CREDIT_KEY],
        build_aggs(MONTH_AGG_SPEC) | build_category_share_aggs(vocabulary),
    )


def get_rollup_name(feature_name: str) -> str:
    """Return the column name for the applicant-level mean of a per-credit feature."""
    return f"{PREFIX}{feature_name}_mean"


def aggregate_balances_by_applicant(
    credits: DataFrame, balance_features: DataFrame
) -> DataFrame:
    """Average every feature from ``aggregate_balances_by_credit`` over each applicant's credits."""
    feature_exprs = {
        get_rollup_name(name): sql
        for name, sql in get_features(balance_features, without=[CREDIT_KEY]).items()
    }
    return average_item_features(
        credits, balance_features, APPLICANT_KEY, CREDIT_KEY, feature_exprs
    )


def build_bureau_features(
    credits: DataFrame,
    vocabulary: Vocabulary,
    balance_features: DataFrame | None = None,
) -> DataFrame:
    """Aggregate credits to one row per applicant. Balance columns are omitted if ``balance_features`` is None.

    The join on the credit key carries only the two ID columns from ``credits``. The credit and balance
    aggregates are both grouped by applicant, so joining them needs no additional shuffle.
    """
    categorical_aggs = build_category_share_aggs(vocabulary, PREFIX) | STATUS_STATISTICS
    credit_stats = aggregate(
        credits, [APPLICANT_KEY], CREDIT_STATISTICS | categorical_aggs
    )
    if balance_features is None:
        return credit_stats
    balance_means = aggregate_balances_by_applicant(credits, balance_features).drop(
        "n_items", "n_profiled"
    )
    joined = credit_stats.join(balance_means, APPLICANT_KEY, "left")
    columns = get_features(joined)
    column_order = [
        APPLICANT_KEY,
        *CREDIT_STATISTICS,
        *get_features(balance_means, without=[APPLICANT_KEY]),
        *categorical_aggs,
    ]
    return project(joined, {name: columns[name] for name in column_order})
