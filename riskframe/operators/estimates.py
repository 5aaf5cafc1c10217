"""Approximate ranking metrics with bounded error, computed in two scans without sorting the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.literals import numeric_array
from riskframe.operators.columns import Expressions, aggregate
from riskframe.operators.metrics import compute_auc_metrics, compute_pr_curve
from riskframe.operators.ordering import small_running_totals
from riskframe.operators.reshape import create_small_df, melt

# Accuracy of the quantile sketch, giving a relative rank error of about 1 / 20,000.
SKETCH_ACCURACY = 20_000
RECALL_STEPS = 2_000


def estimate_auc_metrics(
    df: DataFrame, label_col: str, scores: Expressions, name_col: str
) -> DataFrame:
    """Approximate ``compute_auc_metrics`` with one row per score, keyed by ``name_col``. Counts are exact.

    Scores are binned at quantiles of the positive class. Each edge gets its own bin, so ties stay exact and
    no other bin holds more than about 1 / 2,000 of the positives. Only the order within those bins is lost,
    which keeps the error below 0.0004 for ROC-AUC and 0.004 for PR-AUC for any distribution.
    """
    labelled_df = df.filter(f"{label_col} IS NOT NULL")
    quantile_exprs = [
        _approx_quantiles_expr(
            f"if({label_col} = 1, {score_expr}, NULL)", 0, RECALL_STEPS
        )
        for score_expr in scores.values()
    ]
    edges_per_score = labelled_df.selectExpr(*quantile_exprs).first()
    bin_exprs = {
        score_name: _bin_index_expr(score_expr, _with_predecessors(edges or []))
        for (score_name, score_expr), edges in zip(scores.items(), edges_per_score)
    }
    curve_df = compute_pr_curve(
        melt(labelled_df, bin_exprs, [label_col], name_col, "INT"),
        label_col,
        "value",
        [name_col],
        small_running_totals,
    )
    return compute_auc_metrics(curve_df, [name_col])


def downsample_pr_curve(
    df: DataFrame, label_col: str, value_expr: str, points: int = 100
) -> DataFrame:
    """Compute a precision-recall curve at evenly spaced quantiles, with one ``cutoff`` per ``step``.

    Rows at or below a cutoff are predicted positive. Only the cutoffs are approximate; ``tp``, ``fp``,
    ``precision`` and ``recall`` are exact at each one.
    """
    valid_df = df.filter(f"{label_col} IS NOT NULL AND {value_expr} IS NOT NULL")
    cutoffs = (
        valid_df.selectExpr(_approx_quantiles_expr(value_expr, 1, points)).first()[0]
        or []
    )
    count_aggs = {
        "positives": f"count_if({label_col} = 1)",
        "negatives": f"count_if({label_col} != 1)",
    }
    counts_df = aggregate(
        valid_df.selectExpr(
            label_col, f"1 + {_bin_index_expr(value_expr, cutoffs)} AS step"
        ),
        ["step"],
        count_aggs,
    )
    steps_df = create_small_df(
        df.sparkSession, enumerate(cutoffs, 1), "step INT, cutoff DOUBLE"
    )
    cumulative_df = small_running_totals(
        steps_df.join(counts_df, "step", "left").fillna(0, list(count_aggs)),
        ["step"],
        count_aggs,
    )
    return cumulative_df.selectExpr(
        "step",
        "cutoff",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision",
        "try_divide(positives_so_far, positives_total) AS recall",
    )


def _approx_quantiles_expr(value_expr: str, first_step: int, num_steps: int) -> str:
    probabilities = numeric_array(
        (step / num_steps for step in range(first_step, num_steps + 1)), "DOUBLE"
    )
    return f"percentile_approx({value_expr}, {probabilities}, {SKETCH_ACCURACY})"


def _with_predecessors(edges: Sequence[float]) -> list[float]:
    """Add the largest double below each edge, so each edge value gets its own bin."""
    return sorted({*edges, *(math.nextafter(edge, -math.inf) for edge in edges)})


def _bin_index_expr(value_expr: str, edges: Sequence[float]) -> str:
    """Build a SQL expression that counts the sorted ``edges`` below the value using binary search."""
    strides = numeric_array(
        [1 << bit for bit in reversed(range(len(edges).bit_length()))], "INT"
    )
    step_expr = f"if(get({numeric_array(edges, 'DOUBLE')}, passed + stride - 1) < {value_expr}, passed + stride, passed)"
    return f"if({value_expr} IS NULL, NULL, aggregate({strides}, 0, (passed, stride) -> {step_expr}))"
