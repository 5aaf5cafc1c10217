"""SQL expression builders for row-level text processing, which needs no shuffle."""

from __future__ import annotations

from riskframe.functions import literals

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = literals.text(r"\S+")


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, then ``body``. Bindings may reference earlier ones.

    Spark inlines a repeated expression into every lambda that references it, so a text would otherwise be split
    again for each of its words. Bindings are lambda variables, so they also shadow columns of the same name.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def struct(**fields: str) -> str:
    """Build SQL for a struct of named expressions."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )


def split_words(text: str) -> str:
    """Build SQL that splits a text into an array of words, in order."""
    return f"regexp_extract_all({text}, {WORD_PATTERN}, 0)"


def matches(text: str, pattern: str) -> str:
    """Build SQL that checks whether a text contains a match for a regular expression."""
    return f"({text} RLIKE {literals.text(pattern)})"


def prefix_scan(array_expr: str, combine: str) -> str:
    """Build SQL for the prefix scan of a non-empty array. ``combine``, e.g. ``"{} + {}"``, must be associative with identity 0.

    Each step doubles the range that every running total covers. Appending totals one by one would copy the array each time.
    """
    combine_expr = combine.format(
        "total", "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    )
    steps = "sequence(0, CAST(log2(size(terms)) AS INT))"
    merge_lambda = (
        f"(totals, step) -> transform(totals, (total, place) -> {combine_expr})"
    )
    return let(f"aggregate({steps}, terms, {merge_lambda})", terms=array_expr)
