"""Previous application features: an applicant's past applications to this lender and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.arithmetic import difference
from riskframe.operators.cleaning import with_derived_columns, sentinel_to_null
from riskframe.operators.columns import aggregate
from riskframe.operators.encoding import Vocabulary
from riskframe.operators.rollups import (
    build_category_share_aggs,
    build_segment_aggs,
    build_aggs,
)
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    MISSING_DATE_SENTINEL,
    SCHEDULE_DAY_COLUMNS,
)

PREFIX = "prev_"
STATUS_COL = "name_contract_status"
APPROVED, REFUSED = "Approved", "Refused"
CREDIT_DIFF_COL = "application_credit_diff"

# Aggregations per column, in feature matrix order.
_MIN_MAX_MEAN = ("min", "max", "mean")
TERMS_AGG_SPEC = {
    "amt_annuity": _MIN_MAX_MEAN,
    "amt_application": _MIN_MAX_MEAN,
    "amt_credit": _MIN_MAX_MEAN,
    CREDIT_DIFF_COL: (*_MIN_MAX_MEAN, "var"),
    "amt_down_payment": _MIN_MAX_MEAN,
    "amt_goods_price": _MIN_MAX_MEAN,
    "hour_appr_process_start": _MIN_MAX_MEAN,
    "rate_down_payment": _MIN_MAX_MEAN,
    "days_decision": _MIN_MAX_MEAN,
    "cnt_payment": ("mean", "sum"),
}

TERMS_STATISTICS = build_aggs(TERMS_AGG_SPEC, PREFIX)
DECISION_STATISTICS = build_segment_aggs(
    STATUS_COL,
    {APPROVED: "approved_", REFUSED: "refused_"},
    {"amt_credit": ("mean", "sum")},
)


def clean_previous(previous_applications: DataFrame) -> DataFrame:
    """Replace the missing-date sentinel with NULL in the schedule columns and add requested minus offered credit."""
    cleaned = sentinel_to_null(
        previous_applications, SCHEDULE_DAY_COLUMNS, MISSING_DATE_SENTINEL
    )
    return with_derived_columns(
        cleaned, {CREDIT_DIFF_COL: difference("amt_application", "amt_credit")}
    )


def build_previous_application_features(
    previous_applications: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate previous applications to one row per applicant."""
    aggregates = (
        TERMS_STATISTICS
        | build_category_share_aggs(vocabulary, PREFIX)
        | DECISION_STATISTICS
    )
    return aggregate(clean_previous(previous_applications), [APPLICANT_KEY], aggregates)
