"""Column profiling and referential integrity checks, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.literals import array, quote, text
from riskframe.operators.columns import Expressions, aggregate
from riskframe.operators.reshape import (
    summarise_columns,
    union_all,
    fill_missing_groups,
)

# 2 ** 14 registers give a standard error of 0.8%, and small sets are counted exactly.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_000
_IS_INFINITE = "abs(value) = CAST('Infinity' AS DOUBLE)"


def profile_numeric_columns(
    df: DataFrame,
    numeric_exprs: Expressions,
    sentinel: int = 0,
    sentinel_cols: Collection[str] = (),
) -> DataFrame:
    """Return the row, null, zero, infinity and sentinel counts and the min, max and mean of each ``feature``.

    Min, max and mean exclude infinities and sentinels. ``sentinel`` applies only to ``sentinel_cols``.
    """
    positions = [
        str(position)
        for position, name in enumerate(numeric_exprs)
        if name in sentinel_cols
    ]
    is_sentinel = (
        f"(value = {sentinel} AND array_contains({array(positions, 'INT')}, _position))"
    )
    valid_value = f"if({is_sentinel} OR {_IS_INFINITE}, NULL, value)"
    counts = {
        "n_rows": "count(1)",
        "n_missing": "count(1) - count(value)",
        "n_zero": "count_if(value = 0)",
        "n_infinite": f"count_if({_IS_INFINITE})",
        "n_sentinel": f"count_if({is_sentinel})",
    }
    stats = {
        "min_value": f"min({valid_value})",
        "max_value": f"max({valid_value})",
        "mean_value": f"avg({valid_value})",
    }
    return fill_missing_groups(
        summarise_columns(df, numeric_exprs, counts | stats),
        "feature",
        numeric_exprs,
        list(counts),
    )


def estimate_quantiles(
    df: DataFrame, numeric_exprs: Expressions, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``n_values`` and a quantile ``estimate`` (an observed value) per ``feature`` and ``pct``."""
    ranks_expr = array([str(percentile / 100) for percentile in percentiles], "DOUBLE")
    quantiles_expr = f"kll_sketch_get_quantile_double(kll_sketch_agg_double(value, {_QUANTILE_SKETCH_SIZE}), {ranks_expr})"
    aggs = {
        "n_values": "count(value)",
        "estimates": f"if(count(value) > 0, {quantiles_expr}, NULL)",
    }
    summary_df = fill_missing_groups(
        summarise_columns(df, numeric_exprs, aggs),
        "feature",
        numeric_exprs,
        ["n_values"],
    )
    exploded_df = summary_df.selectExpr(
        "*", f"posexplode({array(map(str, percentiles), 'INT')}) AS (place, pct)"
    )
    return exploded_df.selectExpr(
        "feature", "pct", "n_values", "estimates[place] AS estimate"
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_values`` and a HyperLogLog estimate ``n_distinct`` per ``column_name``."""

    def build_stats_expr(column: str) -> str:
        hashed = f"if({quote(column)} IS NULL, NULL, xxhash64({quote(column)}))"
        estimate = (
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_DISTINCT_SKETCH_BITS}))"
        )
        n_values = f"count({quote(column)})"
        return f"struct({text(column)} AS column_name, {n_values} AS n_values, least({estimate}, {n_values}) AS n_distinct)"

    return df.selectExpr(
        f"array({', '.join(map(build_stats_expr, columns))}) AS columns"
    ).selectExpr("inline(columns)")


def count_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total rows (``n_rows``) and distinct rows (``n_different``), grouped by ``keys``."""
    row_counts_df = aggregate(df, df.columns, {"_copies": "count(1)"})
    return aggregate(
        row_counts_df, keys, {"n_rows": "sum(_copies)", "n_different": "count(1)"}
    )


def audit_foreign_key(
    child_counts_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return a one-row foreign key audit: duplicate rows, maximum rows per key, orphans and childless parents.

    ``child_counts_df`` comes from ``count_rows_by_key``. It is unioned with the parent and grouped instead
    of joined, so a skewed key on either side is partially aggregated before the shuffle.
    """
    tagged_dfs = [
        child_counts_df.selectExpr(key, "n_rows", "n_different", "false AS in_parent"),
        parent_df.selectExpr(
            key, "0L AS n_rows", "0L AS n_different", "true AS in_parent"
        ),
    ]
    key_aggs = {
        "n_rows": "sum(n_rows)",
        "n_different": "sum(n_different)",
        "in_parent": "bool_or(in_parent)",
    }
    audit_aggs = {
        "child_rows": "sum(n_rows)",
        "repeated_rows": "sum(n_rows - n_different)",
        "child_keys": "count_if(n_rows > 0)",
        "max_rows_per_key": "max(n_rows)",
        "orphan_rows": "sum(if(in_parent, 0, n_rows))",
        "orphan_keys": "count_if(NOT in_parent)",
        "childless_keys": "count_if(n_rows = 0)",
    }
    key_stats_df = aggregate(union_all(tagged_dfs), [key], key_aggs)
    return aggregate(
        key_stats_df,
        [],
        {name: f"coalesce({sql}, 0)" for name, sql in audit_aggs.items()},
    )
