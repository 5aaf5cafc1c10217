"""Build the feature matrix: one wide row per application, joined with its aggregated history features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskframe.features.applications import (
    build_application_features,
    compute_ext_sources_std_mean,
    union_applications,
)
from riskframe.features.bureau import (
    aggregate_balances_by_credit,
    build_bureau_features,
)
from riskframe.features.payments import build_payment_features
from riskframe.features.previous import build_previous_application_features
from riskframe.operators.encoding import Vocabulary, fit_vocabulary
from riskframe.operators.joins import join_feature_blocks
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION,
    BALANCES,
    BUREAU,
    HISTORY_TABLES,
    PAYMENTS,
    PREVIOUS,
)
from riskframe.sources.tables import Sources
from riskframe.workspace import map_concurrently, run_concurrently


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted preprocessing state, used to encode new rows with the same columns as the training data."""

    vocabularies: Mapping[str, Vocabulary]
    deviation_mean: float | None

    def to_document(self) -> dict[str, Any]:
        """Serialize the encoding to a JSON-compatible dict."""
        categories = {
            source: vocabulary.categories
            for source, vocabulary in self.vocabularies.items()
        }
        return {"vocabularies": categories, "deviation_mean": self.deviation_mean}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> FeatureEncoding:
        """Deserialize an encoding from the output of ``to_document``."""
        vocabularies = {
            source: Vocabulary(categories)
            for source, categories in document["vocabularies"].items()
        }
        return cls(vocabularies, document["deviation_mean"])


def fit_encoding(
    applications: DataFrame, history_tables: Sources | None = None
) -> FeatureEncoding:
    """Fit vocabularies for the applications and each available history table, and compute the imputation mean."""
    spark = applications.sparkSession
    tables = {APPLICATION: applications}
    tables |= {
        name: table
        for name, table in (history_tables or {}).items()
        if name in HISTORY_TABLES
    }
    vocabularies, deviation_mean = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, lambda name: fit_vocabulary(tables[name]), tables
        ),
        lambda: compute_ext_sources_std_mean(applications),
    )
    return FeatureEncoding(vocabularies, deviation_mean)


def build_history_features(
    history_tables: Sources, encoding: FeatureEncoding
) -> dict[str, DataFrame]:
    """Build a feature block for each available history table that has a fitted vocabulary.

    Balances join to applicants only through the credit key, so they are ignored if the bureau table is missing.
    """
    inputs = {
        name: (history_tables[name], vocabulary)
        for name, vocabulary in encoding.vocabularies.items()
        if name in history_tables
    }
    blocks = {}
    if BUREAU in inputs:
        balance_features = (
            aggregate_balances_by_credit(*inputs[BALANCES])
            if BALANCES in inputs
            else None
        )
        blocks["bureau"] = build_bureau_features(*inputs[BUREAU], balance_features)
    if PREVIOUS in inputs:
        blocks["previous"] = build_previous_application_features(*inputs[PREVIOUS])
    if PAYMENTS in inputs:
        blocks["installments"] = build_payment_features(*inputs[PAYMENTS])
    return blocks


def encode(
    applications: DataFrame,
    encoding: FeatureEncoding,
    history_tables: Sources | None = None,
) -> DataFrame:
    """Transform raw applications into feature matrix rows using a fitted encoding."""
    base_features = build_application_features(
        applications, encoding.vocabularies[APPLICATION], encoding.deviation_mean
    )
    return join_feature_blocks(
        base_features,
        build_history_features(history_tables or {}, encoding).values(),
        APPLICANT_KEY,
    )


def build_matrix(sources: Sources) -> tuple[DataFrame, FeatureEncoding]:
    """Fit an encoding on all applications, labelled or not, and return the feature matrix and the encoding."""
    applications = union_applications(sources)
    encoding = fit_encoding(applications, sources)
    return encode(applications, encoding, sources), encoding
