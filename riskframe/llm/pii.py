"""PII detection and redaction: regex generators extract candidate spans and gradient-boosted trees classify them.

The trees are compiled into the SQL that extracts the spans, so a corpus is redacted in a single scan with no
shuffle and no Python on the executors.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskframe.llm.documents import TEXT_OR_EMPTY, drop_null_ids, with_struct_fields
from riskframe.llm.expressions import let, struct
from riskframe.llm.pii_candidates import find_candidate_spans
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.pii_model import SpanModel, fit_span_model
from riskframe.llm.spans import redact_spans


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> SpanModel:
    """Fit a baseline on synthetic data, cached per session. ``fit_span_model`` on real labels is more accurate."""
    return fit_span_model(generate_synthetic_examples(spark))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and add the detected ``spans``.

    Each span has ``start``, ``end``, ``kind``, ``certain`` and ``probability``. Well-formed email addresses, IPv4
    addresses, card numbers and international phone numbers are ``certain`` and always redacted. Other spans are
    redacted if their probability is at least the threshold for their kind. Spans are sorted by start, and
    overlapping spans share one placeholder.

    NULL and empty texts are unchanged and have no spans. Duplicate rows get the same result, and rows with a NULL
    id are dropped. Other columns are preserved unless an output column has the same name. Empty input returns
    an empty result.
    """
    fields = {name: f"span.{name}" for name in ("start", "end", "kind", "certain")}
    fields["probability"] = model.probability("span.features")
    scored_spans = (
        f"transform({find_candidate_spans(TEXT_OR_EMPTY)}, span -> {struct(**fields)})"
    )
    accepted_spans = f"filter({scored_spans}, span -> span.certain OR span.probability >= {model.threshold('span.kind')})"
    # Deduplicate spans found by multiple generators. Sorting puts the highest-confidence duplicate last.
    is_duplicate = " AND ".join(
        f"span.{name} <=> get(taken, place + 1).{name}"
        for name in ("start", "end", "kind")
    )
    result_expr = let(
        struct(text=redact_spans("text", "spans"), spans="spans"),
        taken=f"sort_array({accepted_spans})",
        spans=f"filter(taken, (span, place) -> NOT ({is_duplicate}))",
    )
    return with_struct_fields(drop_null_ids(docs), expr(result_expr))
