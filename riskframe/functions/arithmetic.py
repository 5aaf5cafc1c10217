"""Null-safe arithmetic expressions that never raise and use NULL as the only missing value."""

from __future__ import annotations

from collections.abc import Sequence


def null_if_nan(value: str) -> str:
    """Replace NaN with NULL in a floating-point expression."""
    return f"nanvl({value}, NULL)"


def null_if_sentinel(value: str, sentinel: int) -> str:
    """Replace a missing-value sentinel with NULL."""
    return f"if({value} = {sentinel}, NULL, {value})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values. Nonzero / 0 yields infinity with the numerator's sign, and 0 / 0 yields NULL."""
    dividend = f"CAST({numerator} AS DOUBLE)"
    return null_if_nan(
        f"if({denominator} = 0, {dividend} * CAST('Infinity' AS DOUBLE), {dividend} / {denominator})"
    )


def difference(minuend: str, subtrahend: str) -> str:
    """Subtract in double precision, returning NULL if either operand is NULL."""
    return null_if_nan(f"CAST({minuend} AS DOUBLE) - {subtrahend}")


def positive_difference(value: str, threshold: str) -> str:
    """Return ``max(value - threshold, 0)``, or 0 if either operand is missing."""
    return f"greatest({difference(value, threshold)}, 0D)"


def count_true(conditions: Sequence[str]) -> str:
    """Count the conditions that are true for each row."""
    return _balanced_sum([f"if({condition}, 1, 0)" for condition in conditions])


def row_product(values: Sequence[str]) -> str:
    """Return the row-wise product of the non-null values, or 1 if there are none."""
    return null_if_nan(" * ".join(f"coalesce({value}, 1D)" for value in values))


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise mean of the non-null values, or NULL if there are none."""
    total = _balanced_sum([f"coalesce({value}, 0D)" for value in values])
    return null_if_nan(f"try_divide({total}, {_count_non_null(values)})")


def row_stddev(values: Sequence[str]) -> str:
    """Return the row-wise sample standard deviation of the non-null values, or NULL if there are fewer than two."""
    mean = row_mean(values)
    count = _count_non_null(values)
    sum_squares = _balanced_sum(
        [f"coalesce(({value} - {mean}) * ({value} - {mean}), 0D)" for value in values]
    )
    return null_if_nan(f"if({count} > 1, sqrt({sum_squares} / ({count} - 1)), NULL)")


def probability(margin: str) -> str:
    """Convert a log-odds margin to a probability with the sigmoid function."""
    return f"(1D / (1D + exp(-({margin}))))"


def _count_non_null(values: Sequence[str]) -> str:
    return count_true([f"{value} IS NOT NULL" for value in values])


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum terms as a balanced expression tree, because Spark is slow to analyse long chains of additions."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = (len(terms) + 1) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
