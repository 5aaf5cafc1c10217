"""Exact ranking metrics, for any number of groups of any size.

A higher score means "more likely positive". Rows with a NULL score or label are excluded, and rows with tied
scores are aggregated before sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from riskframe.operators.cleaning import with_derived_columns
from riskframe.operators.columns import Expressions, aggregate
from riskframe.operators.ordering import (
    BAND_ROWS,
    sort_into_bands,
    running_totals,
    with_position,
)
from riskframe.operators.reshape import union_all
from riskframe.workspace import checkpoint

# The first point of every precision-recall curve, where no rows are predicted positive.
_ORIGIN = {"point": "0L", "tp": "0L", "fp": "0L", "precision": "1D", "recall": "0D"}


def count_labels_by_score(
    df: DataFrame, label_col: str, score_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct value of ``score_expr``."""
    scored_df = df.selectExpr(*by, f"{label_col} AS _label", f"{score_expr} AS score")
    count_aggs = {
        "positives": "count_if(_label = 1)",
        "negatives": "count_if(_label != 1)",
    }
    return aggregate(
        scored_df.filter("_label IS NOT NULL AND score IS NOT NULL"),
        [*by, "score"],
        count_aggs,
    )


def compute_pr_curve(
    df: DataFrame,
    label_col: str,
    score_expr: str,
    by: Sequence[str] = (),
    running_totals_fn: Callable[..., DataFrame] = running_totals,
) -> DataFrame:
    """Compute a precision-recall curve with one ``point`` per distinct score, numbered from 1 by descending score.

    Rows at or above a point's score are predicted positive. Besides ``tp``, ``fp``, ``precision`` and ``recall``,
    each point has its own ``positives`` and ``negatives`` and its group's ``positives_total`` and
    ``negatives_total``. For low-cardinality scores, ``running_totals_fn`` can be ``small_running_totals``.
    """
    counts_df = count_labels_by_score(df, label_col, score_expr, by).withColumn(
        "points", lit(1)
    )
    cumulative_df = running_totals_fn(
        counts_df, [desc("score")], ["positives", "negatives", "points"], by
    )
    return cumulative_df.selectExpr(
        *by,
        "points_so_far AS point",
        "score",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision",
        "try_divide(positives_so_far, positives_total) AS recall",
        "positives",
        "negatives",
        "positives_total",
        "negatives_total",
    )


def with_origin(curve_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add point 0, with precision 1 and recall 0, once for each row of ``groups_df``."""
    return union_all([curve_df, with_derived_columns(groups_df, _ORIGIN)])


def compute_auc_metrics(
    curve_df: DataFrame, by: Sequence[str] = (), extra_aggs: Expressions | None = None
) -> DataFrame:
    """Aggregate ``compute_pr_curve`` output into ``n_rows``, ``n_positive``, ``base_rate``, ``roc_auc`` and ``pr_auc``.

    ROC-AUC gives ties half weight and requires both classes. PR-AUC is the trapezoidal area starting at recall 0
    and precision 1, not average precision, and requires at least one positive.
    """
    previous_precision = (
        "coalesce(try_divide(tp - positives, tp - positives + fp - negatives), 1D)"
    )
    metric_aggs = {
        "n_rows": "sum(positives + negatives)",
        "n_positive": "sum(positives)",
        "base_rate": "sum(positives) / sum(positives + negatives)",
        "roc_auc": _pair_fraction_expr("sum(negatives * (tp - positives / 2D))"),
        "pr_auc": f"try_divide(sum(positives * (precision + {previous_precision}) / 2D), sum(positives))",
    }
    return aggregate(curve_df, by, metric_aggs | dict(extra_aggs or {}))


def roc_auc(
    df: DataFrame,
    label_col: str,
    score_expr: str,
    by: Sequence[str] = (),
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and ``roc_auc`` per group without the cost of building a full curve."""
    banded_df = sort_into_bands(
        count_labels_by_score(df, label_col, score_expr, by),
        [*by, desc("score")],
        band_rows,
    )
    cumulative_window = (
        Window.partitionBy(*by, "band")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    band_aggs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "ordered_pairs": "sum(negatives * (tp - positives / 2D))",
    }
    band_stats_df = aggregate(
        banded_df.withColumn("tp", F.sum("positives").over(cumulative_window)),
        [*by, "band"],
        band_aggs,
    )
    return compute_roc_auc_from_bands(band_stats_df, by)


def compute_roc_auc_from_bands(
    band_stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Combine statistics of disjoint score ranges into ``n_rows``, ``n_positive`` and ``roc_auc``.

    ``band`` increases as scores decrease. Each band has ``positives``, ``negatives`` and ``ordered_pairs``:
    its number of concordant pairs (a positive scored above a negative), with ties given half weight.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = band_stats_df.withColumn(
        "higher_positives", F.sum("positives").over(preceding_window)
    )
    concordant_pairs_expr = (
        "sum(ordered_pairs + CAST(negatives AS DOUBLE) * coalesce(higher_positives, 0))"
    )
    metric_aggs = {
        "n_rows": "sum(positives + negatives)",
        "n_positive": "sum(positives)",
        "roc_auc": _pair_fraction_expr(concordant_pairs_expr),
    }
    return aggregate(cumulative_df, by, metric_aggs)


def select_operating_points(
    curve_df: DataFrame, recall_goals_pct: Sequence[int]
) -> DataFrame:
    """Select the first ``compute_pr_curve`` point that reaches each ``recall_goal_pct``, adding ``fn`` and ``tn``."""
    goals_sql = ", ".join(map(str, recall_goals_pct))
    candidates_df = curve_df.filter("positives > 0").selectExpr(
        "*", f"explode(array({goals_sql})) AS recall_goal_pct"
    )
    target_expr = "recall_goal_pct * positives_total"
    operating_points_df = candidates_df.filter(
        f"100 * tp >= {target_expr} AND 100 * (tp - positives) < {target_expr}"
    )
    return with_derived_columns(
        operating_points_df,
        {"fn": "positives_total - tp", "tn": "negatives_total - fp"},
    )


def build_lift_table(
    df: DataFrame,
    key_col: str,
    label_col: str,
    order_by: str,
    score_col: str,
    num_bands: int = 10,
) -> DataFrame:
    """Build a lift table comparing the mean score with the positive rate in equal-sized bands.

    Band 1 has the highest ``order_by`` values; ties are broken by ascending ``key_col``. The input is
    checkpointed first because sorting reads it twice and scores are expensive to recompute.
    """
    columns = dict.fromkeys([key_col, label_col, order_by, score_col])
    ranked_df, num_rows = with_position(
        checkpoint(df.select(*columns)), [desc(order_by), key_col]
    )
    banded_df = with_derived_columns(
        ranked_df,
        {"band": f"CAST(1 + {num_bands} * position DIV {max(num_rows, 1)} AS INT)"},
    )
    band_aggs = {
        "n_rows": "count(1)",
        "n_positive": f"count_if({label_col} = 1)",
        "mean_score": f"avg({score_col})",
    }
    total_positives_expr = "sum(n_positive) OVER ()"
    return aggregate(banded_df, ["band"], band_aggs).selectExpr(
        "*",
        "n_positive / n_rows AS positive_rate",
        f"try_divide(n_positive / n_rows, {total_positives_expr} / {max(num_rows, 1)}) AS lift",
        f"try_divide(sum(n_positive) OVER (ORDER BY band), {total_positives_expr}) AS cumulative_recall",
    )


def _pair_fraction_expr(pair_count_expr: str) -> str:
    """Divide by the total positive-negative pairs, using DOUBLE because BIGINT overflows at a few billion rows."""
    return f"try_divide({pair_count_expr}, CAST(sum(positives) AS DOUBLE) * sum(negatives))"
