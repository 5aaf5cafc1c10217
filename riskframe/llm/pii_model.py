"""Gradient-boosted tree classifier for candidate spans, with calibrated probabilities and per-kind thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

from riskframe.errors import InvalidDataError
from riskframe.functions.literals import double
from riskframe.llm.documents import TEXT_OR_EMPTY
from riskframe.llm.pii_candidates import KINDS, find_candidate_spans
from riskframe.models.mllib_trees import SplitNode, parse_trees
from riskframe.operators.columns import aggregate
from riskframe.operators.ordering import take_first_rows
from riskframe.workspace import checkpoint

MAX_TRAINING_TEXTS = 20_000
TARGET_PRECISION = 0.97

_TREES = 12
_DEPTH = 6
_LEARNING_RATE = 0.3
_SEED = 42
# Hold out one in every N texts from training for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with probability ``sigmoid(slope * margin + intercept)``, where margin sums the tree outputs."""

    trees: Sequence[SplitNode | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, features: str) -> str:
        """Build SQL that computes the calibrated probability from a feature array."""
        return f"1 / (1 + exp(-({double(self.slope)} * {_build_margin_expr(self.trees, features)} + {double(self.intercept)})))"

    def threshold(self, kind: str) -> str:
        """Build SQL for the minimum probability at which a span of this kind is redacted."""
        cases = " ".join(
            f"WHEN '{name}' THEN {double(value)}"
            for name, value in self.thresholds.items()
        )
        return f"CASE {kind} {cases} END"


def fit_span_model(
    labelled_df: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    target_precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Fit a span classifier on up to ``max_texts`` rows of ``text`` and ``truth``, sampled by hash.

    ``truth`` lists the ``start``, ``end`` and ``kind`` of every PII span. A candidate is labelled positive if it
    matches one exactly. A quarter of the texts are held out to calibrate margins into probabilities with Platt
    scaling and to select, per kind, the lowest threshold of at least 0.5 that reaches ``target_precision``.
    """
    sample_df = take_first_rows(
        labelled_df.selectExpr(f"{TEXT_OR_EMPTY} AS text", "truth"),
        [xxhash64("text"), "text"],
        max_texts,
    )
    candidates_df = sample_df.selectExpr(
        f"pmod(hash(text), {_HOLDOUT_MODULUS}) = 0 AS held_out",
        "truth",
        f"inline({find_candidate_spans('text')})",
    )
    is_positive = "exists(truth, span -> span.start = start AND span.end = end AND span.kind = kind)"
    examples_df = checkpoint(
        candidates_df.selectExpr(
            "held_out", "kind", "features", f"if({is_positive}, 1, 0) AS label"
        )
    )
    if examples_df.select("held_out", "label").distinct().count() < 4:
        raise InvalidDataError(
            "The labelled texts give too few right and wrong candidates to fit and calibrate on."
        )

    classifier = GBTClassifier(
        maxIter=_TREES,
        maxDepth=_DEPTH,
        stepSize=_LEARNING_RATE,
        minInstancesPerNode=5,
        seed=_SEED,
    )
    trees = parse_trees(
        classifier.fit(
            examples_df.filter("NOT held_out").withColumn(
                "features", array_to_vector("features")
            )
        )
    )

    # Round the margins so that their range bounds the number of bins collected to the driver.
    holdout_df = examples_df.filter("held_out").selectExpr(
        "kind", "label", f"round({_build_margin_expr(trees, 'features')}, 2) AS margin"
    )
    margin_bins = sorted(
        aggregate(
            holdout_df, ["kind", "margin"], {"right": "sum(label)", "size": "count(1)"}
        ).collect()
    )
    slope, intercept = _fit_platt_scaling(margin_bins)
    thresholds = {
        kind: _select_threshold(
            [row for row in margin_bins if row.kind == kind],
            slope,
            intercept,
            target_precision,
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _build_margin_expr(trees: Sequence[SplitNode | float], features: str) -> str:
    def compile_node(node: SplitNode | float) -> str:
        if not isinstance(node, SplitNode):
            return f"{node!r}D"
        return f"if({features}[{node.slot}] <= {node.threshold!r}D, {compile_node(node.left)}, {compile_node(node.right)})"

    return f"aggregate(array({', '.join(map(compile_node, trees))}), 0D, (margin, leaf) -> margin + leaf)"


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(margin_bins: Sequence[Row]) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method.

    Label smoothing keeps the slope finite when the classes are separable (Platt, 1999).
    """
    margins, positives, counts = np.array(
        [(row.margin, row.right, row.size) for row in margin_bins], float
    ).T
    negatives = counts - positives
    target = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probability = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (counts * probability * (1 - probability)) @ inputs
        coefficients += np.linalg.lstsq(
            hessian, inputs.T @ (target - counts * probability)
        )[0]
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    margin_bins: Sequence[Row], slope: float, intercept: float, target_precision: float
) -> float:
    probabilities = [
        float(_sigmoid(slope * row.margin + intercept)) for row in margin_bins
    ]
    for threshold in sorted(
        {max(probability, 0.5) for probability in [0.5, *probabilities]}
    ):
        selected_bins = [
            row
            for row, probability in zip(margin_bins, probabilities)
            if probability >= threshold
        ]
        if sum(row.right for row in selected_bins) >= target_precision * sum(
            row.size for row in selected_bins
        ):
            return threshold
    return 1.0
