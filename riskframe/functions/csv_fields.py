"""SQL expressions for parsing CSV fields, detecting missing values and inferring column types."""

from __future__ import annotations

from collections.abc import Iterable

from riskframe.functions.literals import text

# Strings treated as NULL, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_INTEGER_PATTERN = text(r"\A-?[0-9]+\z")
_NUMBER_PATTERN = text(
    r"\A-?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|inf)\z"
)
_FIELD_AND_COMMA_PATTERN = text(r'("(?:[^"]++|"")*+"|[^,]*+),')
_QUOTED_FIELD_PATTERN = text(r'(?<![^,])"(?:[^"]++|"")*+"')
_OPENING_QUOTE_PATTERN = text(r'(?<![^,])"')
_NON_BLANK_PATTERN = text(r"[^\x00-\x20]")

# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
INFERRED_TYPES = ("BIGINT", "DOUBLE", "STRING")
# Patterns for common field formats that fit each type without widening.
_FAST_PATH_PATTERNS = {
    "BIGINT": r"-?+[0-9]{1,18}+",
    "DOUBLE": rf"(?>-?+[0-9]++\.?+[0-9]*+(?:[eE][-+]?+[0-9]++)?+|{'|'.join(filter(None, NULL_MARKERS))}|)",
    "STRING": r'(?>"(?:[^"]++|"")*+"|[^",]*+)',
}


def split_fields(line: str) -> str:
    """Split a CSV line into an array of fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA_PATTERN}, 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def strip_quoted_fields(line: str) -> str:
    """Replace each quoted field with an empty string, so all remaining commas are delimiters."""
    return f"""if(contains({line}, '"'), regexp_replace({line}, {_QUOTED_FIELD_PATTERN}, ''), {line})"""


def has_unclosed_quote(stripped_line: str) -> str:
    """Check the output of ``strip_quoted_fields`` for an unclosed quote, which indicates a multiline field."""
    return f"""contains({stripped_line}, '"') AND {stripped_line} RLIKE {_OPENING_QUOTE_PATTERN}"""


def is_record(line: str) -> str:
    """Check whether Spark reads a line as a record. It skips lines with only spaces and control characters."""
    return f"{line} RLIKE {_NON_BLANK_PATTERN}"


def count_occurrences(line: str, char: str) -> str:
    """Count the occurrences of an ASCII character in a line."""
    return f"(octet_length({line}) - octet_length(replace({line}, {text(char)})))"


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    is_quoted = f"""startswith({field}, '"') AND endswith({field}, '"') AND length({field}) > 1"""
    return f"""if({is_quoted}, replace({inner}, '""', '"'), {field})"""


def null_if_missing(value: str) -> str:
    """Replace any string in ``NULL_MARKERS`` with NULL."""
    return f"if({value} IN ({', '.join(map(text, NULL_MARKERS))}), NULL, {value})"


def cast_field(value: str, sql_type: str) -> str:
    """Cast a string to ``sql_type``. Integers may end in ``.0``, which many tools write for columns with nulls."""
    if sql_type.endswith("INT"):
        value = (
            f"if(endswith({value}, '.0'), left({value}, length({value}) - 2), {value})"
        )
    return f"CAST({value} AS {sql_type})"


def cast_field_strict(value: str, sql_type: str) -> str:
    """Cast a string to ``sql_type``, returning NULL if it is malformed or out of range."""
    if sql_type == "STRING":
        return value
    pattern = _NUMBER_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN
    return f"if({value} RLIKE {pattern}, try_cast({value} AS {sql_type}), NULL)"


def matches_types_fast(line: str, sql_types: Iterable[str]) -> str:
    """Check by regex that each field fits its type in ``sql_types``. Non-matching lines may still fit once parsed."""
    pattern = (
        r"\A"
        + ",".join(_FAST_PATH_PATTERNS[sql_type] for sql_type in sql_types)
        + r"\z"
    )
    return f"{line} RLIKE {text(pattern)}"


def infer_column_type(value: str) -> str:
    """Build an aggregate expression that infers the SQL type of a string column.

    Integer columns containing NULLs and columns with no values are inferred as DOUBLE.
    """
    type_rank = (
        f"CASE WHEN NOT contains({value}, '.') AND {cast_field_strict(value, 'BIGINT')} IS NOT NULL THEN 1 "
        f"WHEN {value} IS NULL OR {value} RLIKE {_NUMBER_PATTERN} THEN 2 ELSE 3 END"
    )
    return f"elt(coalesce(max({type_rank}), 2), {', '.join(map(text, INFERRED_TYPES))})"
