"""SQL expressions to find, format and redact text spans. Offsets are zero-based code points, end-exclusive.

Spark locates a code point by scanning from the start of the string. These expressions avoid one scan per span,
so they stay efficient on long texts with many spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from riskframe.functions import literals
from riskframe.llm.expressions import let, prefix_scan, struct

CONTEXT_CHARS = 40

_BYTE_ORDER_MARK = "X'0000FEFF'"


def find_match_spans(text: str, pattern: str, prefilter: str = "true") -> str:
    """Build SQL for the leftmost non-overlapping matches: ``start``, ``end``, ``value``, ``before`` and ``after``.

    The ``before`` and ``after`` context stops at adjacent matches. ``prefilter`` is a cheap predicate that must
    hold for any text with a match; texts that fail it are not searched.
    """
    regex = literals.text(pattern)
    match = struct(
        start="ends[place] - length(value)",
        end="ends[place]",
        value="value",
        before=f"substring(gaps[place], -{CONTEXT_CHARS})",
        after=f"substring(gaps[place + 1], 1, {CONTEXT_CHARS})",
    )
    with_offsets = let(
        f"transform(found, (value, place) -> {match})",
        gaps=f"split({text}, {regex})",
        ends=prefix_scan(
            "transform(found, (value, place) -> length(gaps[place]) + length(value))",
            "{} + {}",
        ),
    )
    matches = f"if({prefilter}, regexp_extract_all({text}, {regex}, 0), array())"
    return let(f"if(size(found) = 0, array(), {with_offsets})", found=matches)


def format_spans(spans: str, kinds: Sequence[str]) -> str:
    """Build SQL that lists distinct spans as comma-separated ``kind:start:end``, by start and then ``kinds`` order."""
    sort_key = struct(
        start="span.start",
        rank=f"array_position({literals.array(map(literals.text, kinds), 'STRING')}, span.kind)",
        end="span.end",
        label="concat_ws(':', span.kind, span.start, span.end)",
    )
    return f"array_join(array_distinct(sort_array(transform({spans}, span -> {sort_key})).label), ',')"


def redact_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``[KIND]``. Spans must be sorted by start; overlapping ones are merged."""

    def slice_text(start: str, end: str) -> str:
        return f"decode(concat({_BYTE_ORDER_MARK}, substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    previous_end = "coalesce(get(reach, place - 1), 0)"
    segment = f"if(span.start < {previous_end}, '', concat({slice_text(previous_end, 'span.start')}, '[', upper(span.kind), ']'))"
    suffix = slice_text("element_at(reach, -1)", f"length({text})")
    redacted = let(
        f"concat(array_join(transform({spans}, (span, place) -> {segment}), ''), {suffix})",
        wide=f"encode({text}, 'UTF-32')",
        reach=prefix_scan(f"{spans}.end", "greatest({}, {})"),
    )
    return f"if(size({spans}) = 0, {text}, {redacted})"
