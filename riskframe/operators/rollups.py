"""Aggregates history rows by parent key: summary statistics, category shares and per-segment statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.arithmetic import null_if_nan
from riskframe.functions.literals import quote
from riskframe.operators.columns import Expressions, aggregate
from riskframe.operators.encoding import (
    INDICATOR_NAME_EXPR,
    Vocabulary,
    count_categories,
    category_equals_expr,
)

# Maps each column name to the statistics to compute for it.
AggSpec = Mapping[str, Sequence[str]]

# All except ``size`` ignore nulls. An empty sum is 0, and an undefined result is NULL.
_AGG_TEMPLATES = {
    "min": "CAST(min({value}) AS DOUBLE)",
    "max": "CAST(max({value}) AS DOUBLE)",
    "mean": null_if_nan("avg({value})"),
    "sum": null_if_nan("coalesce(sum(CAST({value} AS DOUBLE)), 0D)"),
    "var": null_if_nan("var_samp({value})"),
    "nunique": "count(DISTINCT {value})",
    "size": "count(1)",
}


def agg_expr(stat: str, expr: str) -> str:
    """Return the SQL for one aggregate of ``expr``: min, max, mean, sum, var, nunique or size."""
    if stat not in _AGG_TEMPLATES:
        raise ValueError(
            f"Unknown statistic {stat!r}; choose from {', '.join(_AGG_TEMPLATES)}."
        )
    return _AGG_TEMPLATES[stat].format(value=expr)


def build_aggs(spec: AggSpec, prefix: str = "") -> dict[str, str]:
    """Build the aggregate expressions for ``spec``, named ``<prefix><column>_<statistic>``."""
    return {
        f"{prefix}{column}_{stat}": agg_expr(stat, quote(column))
        for column, stats in spec.items()
        for stat in stats
    }


def share_expr(condition: str) -> str:
    """Return the SQL for the fraction of a group's rows that satisfy ``condition``."""
    return f"count_if({condition}) / count(1)"


def build_category_share_aggs(
    vocabulary: Vocabulary, prefix: str = ""
) -> dict[str, str]:
    """Build aggregates for each category's share of a group's rows, named ``<prefix><column>_<value>_mean``."""
    return {
        f"{prefix}{name}_mean": share_expr(condition)
        for name, condition in vocabulary.conditions().items()
    }


def compute_sparse_category_shares(df: DataFrame, key: str) -> DataFrame:
    """Return non-zero category shares in long format: ``key``, ``feature`` (the indicator name) and ``value``.

    Only observed categories are counted, so no vocabulary is needed and cardinality does not matter.
    """
    counts_df = count_categories(df, by=[key]).join(
        aggregate(df, [key], {"n_all": "count(1)"}), key
    )
    return counts_df.selectExpr(
        key, f"{INDICATOR_NAME_EXPR} AS feature", "n_rows / n_all AS value"
    )


def build_segment_aggs(
    status_col: str, prefixes: Mapping[str, str], spec: AggSpec
) -> dict[str, str]:
    """Build conditional aggregates over the rows matching each status in ``prefixes``.

    They run in the same group-by as the other aggregates, so a segment needs no extra scan or join. If a
    group has no rows in a segment, all of that segment's statistics are NULL, including sums.
    """
    aggs = {}
    for status, prefix in prefixes.items():
        in_segment = category_equals_expr(status_col, status)
        for column, stats in spec.items():
            for stat in stats:
                count_expr = f"count_if({in_segment})"
                stat_expr = (
                    count_expr
                    if stat == "size"
                    else agg_expr(stat, f"if({in_segment}, {quote(column)}, NULL)")
                )
                aggs[f"{prefix}{column}_{stat}"] = (
                    f"if({count_expr} > 0, {stat_expr}, NULL)"
                )
    return aggs


def count_links(links_df: DataFrame, parent_key: str, item_key: str) -> DataFrame:
    """Deduplicate ``links_df`` by item and parent key, keeping the row count as the weight ``n_links``.

    This avoids skew in a later join on ``item_key``, even if duplicates of one item dominate the table.
    """
    return aggregate(links_df, [item_key, parent_key], {"n_links": "count(1)"})


def weighted_mean_expr(expr: str) -> str:
    """Return the SQL for the mean of ``expr`` weighted by ``n_links`` from ``count_links``, ignoring nulls."""
    return null_if_nan(
        f"sum(CAST({expr} AS DOUBLE) * n_links) / sum(if({expr} IS NULL, NULL, n_links))"
    )


def average_item_features(
    links_df: DataFrame,
    item_stats_df: DataFrame,
    parent_key: str,
    item_key: str,
    exprs: Expressions,
) -> DataFrame:
    """Finish a two-level rollup by averaging per-item ``exprs`` over each parent's rows in ``links_df``.

    ``item_stats_df`` has one row per ``item_key``. Link rows are weighted equally, however many rows were aggregated
    per item. ``n_items`` counts the parent's link rows and ``n_profiled`` those with a match in ``item_stats_df``.
    """
    joined_df = count_links(links_df, parent_key, item_key).join(
        item_stats_df.selectExpr("*", "true AS _profiled"), item_key, "left"
    )
    counts = {"n_items": "sum(n_links)", "n_profiled": "sum(if(_profiled, n_links, 0))"}
    return aggregate(
        joined_df,
        [parent_key],
        counts | {name: weighted_mean_expr(sql) for name, sql in exprs.items()},
    )
