"""Mergeable moments for updating statistics incrementally, without rescanning earlier rows.

Variances are stored as sums of squared deviations and merged with the pairwise algorithm of Chan, Golub and
LeVeque (1983). Raw sums of squares would suffer catastrophic cancellation on large values with low variance.
"""

from __future__ import annotations

from collections.abc import Iterator

from riskframe.functions.arithmetic import null_if_nan
from riskframe.operators.rollups import AggSpec

# SQL templates that compute each moment from input rows. All return DOUBLE.
_MOMENT_AGG_TEMPLATES = {
    "n": "CAST(count({column}) AS DOUBLE)",
    "min": "CAST(min({column}) AS DOUBLE)",
    "max": "CAST(max({column}) AS DOUBLE)",
    "sum": "sum(CAST({column} AS DOUBLE))",
    "squares": "var_pop({column}) * count({column})",
}

# SQL templates that merge at most two partial aggregates per key.
_MEAN = "try_divide({column}_sum, {column}_n)"
_PAIR_WEIGHT = "try_divide(min({column}_n) * max({column}_n), sum({column}_n))"
_MOMENT_MERGE_TEMPLATES = {
    "n": "sum({column}_n)",
    "min": "min({column}_min)",
    "max": "max({column}_max)",
    "sum": "sum({column}_sum)",
    "squares": f"sum({{column}}_squares) + {_PAIR_WEIGHT} * pow(max({_MEAN}) - min({_MEAN}), 2)",
}

# Maps each statistic to its required moments and the SQL template that derives it from them.
_STATISTICS = {
    "min": (("min",), "{column}_min"),
    "max": (("max",), "{column}_max"),
    "sum": (("sum",), null_if_nan("coalesce({column}_sum, 0D)")),
    "mean": (("n", "sum"), null_if_nan(_MEAN)),
    "var": (
        ("n", "sum", "squares"),
        null_if_nan("try_divide({column}_squares, {column}_n - 1)"),
    ),
}


def build_moment_aggs(spec: AggSpec) -> dict[str, str]:
    """Build aggregate expressions for the moments required by ``spec``."""
    return {
        f"{column}_{moment}": _MOMENT_AGG_TEMPLATES[moment].format(column=column)
        for column, moment in _iter_required_moments(spec)
    }


def build_moment_merge_aggs(spec: AggSpec) -> dict[str, str]:
    """Build aggregate expressions that merge a key's stored and new moments. Either may be absent."""
    return {
        f"{column}_{moment}": _MOMENT_MERGE_TEMPLATES[moment].format(column=column)
        for column, moment in _iter_required_moments(spec)
    }


def build_stats_from_moments(spec: AggSpec, prefix: str = "") -> dict[str, str]:
    """Build expressions that derive statistics from moments, matching ``rollups.build_aggs`` on the source rows."""
    return {
        f"{prefix}{column}_{stat}": _STATISTICS[stat][1].format(column=column)
        for column, stats in spec.items()
        for stat in stats
    }


def _iter_required_moments(spec: AggSpec) -> Iterator[tuple[str, str]]:
    for column, stats in spec.items():
        for stat in stats:
            for moment in _STATISTICS[stat][0]:
                yield column, moment
