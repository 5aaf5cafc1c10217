"""Payment features: completeness and timeliness of an applicant's past instalment payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.arithmetic import difference, positive_difference, ratio
from riskframe.operators.cleaning import with_derived_columns
from riskframe.operators.columns import aggregate
from riskframe.operators.encoding import Vocabulary
from riskframe.operators.rollups import build_category_share_aggs, build_aggs
from riskframe.sources.schemas import APPLICANT_KEY

PREFIX = "instal_"
VERSION_COL = "num_instalment_version"
PAYMENT_COUNT_COL = "instal_count"

# dpd is days past due; dbd is days before due.
MEASURES = {
    "payment_perc": ratio("amt_payment", "amt_instalment"),
    "payment_diff": difference("amt_instalment", "amt_payment"),
    "dpd": positive_difference("days_entry_payment", "days_instalment"),
    "dbd": positive_difference("days_instalment", "days_entry_payment"),
}

# Aggregations per column, in feature matrix order.
VERSION_AGG_SPEC = {VERSION_COL: ("nunique",)}
PAYMENT_AGG_SPEC = {
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

(VERSION_COUNT,) = build_aggs(VERSION_AGG_SPEC, PREFIX)


def with_measures(payments: DataFrame) -> DataFrame:
    """Add columns for the payment-to-instalment ratio, shortfall, days past due and days before due."""
    return with_derived_columns(payments, MEASURES)


def build_payment_features(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate payments to one row per applicant. Duplicate rows and partial payments are counted individually."""
    aggregates = build_aggs(
        VERSION_AGG_SPEC | PAYMENT_AGG_SPEC, PREFIX
    ) | build_category_share_aggs(vocabulary, PREFIX)
    return aggregate(
        with_measures(payments),
        [APPLICANT_KEY],
        aggregates | {PAYMENT_COUNT_COL: "count(1)"},
    )
