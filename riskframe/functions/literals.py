"""Safely format names and values from input data as SQL identifiers and literals."""

from __future__ import annotations

import re
from collections.abc import Iterable

_PLAIN_TEXT_PATTERN = re.compile(r"[\w /:.,()-]*", re.ASCII)


def quote(column: str) -> str:
    """Quote a column name as a SQL identifier, handling embedded dots and backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build a string literal. Strings with special characters are hex-encoded to bypass escaping and substitution."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if _PLAIN_TEXT_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float | None) -> str:
    """Build a DOUBLE literal without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array(exprs: Iterable[str], element_type: str) -> str:
    """Build an array of expressions, each cast to ``element_type``. The array may be empty."""
    elements = ", ".join(f"CAST({expr} AS {element_type})" for expr in exprs)
    return (
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def numeric_array(values: Iterable[float], element_type: str) -> str:
    """Build a large constant array from a single string literal, avoiding Spark's per-element analysis cost."""
    serialized = ",".join(map(repr, values))
    return (
        f"CAST(split('{serialized}', ',') AS ARRAY<{element_type}>)"
        if serialized
        else array([], element_type)
    )
