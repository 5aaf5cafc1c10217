"""High-recall generators for candidate PII spans, and the features used to classify them.

Patterns use possessive quantifiers and lookbehinds. They match the same text as their plain equivalents, but
run in linear time and without recursion on arbitrarily long runs of letters or digits.
"""

from __future__ import annotations

from typing import NamedTuple

from riskframe.functions import literals
from riskframe.llm.expressions import let, matches, struct
from riskframe.llm.spans import find_match_spans

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv[46]|host|client|login|logged|connect\\w*",
    "card": "card|visa|mastercard|amex|\\w*karte|carte|tarjeta",
    "phone": "\\w*phone|tel|call|mobile|cell|fax|telefon|handy|portable|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birthdate": "born|birth\\w*|dob|geboren|geburtsdatum|naissance|nacimiento",
    "address": "lives?|address|home|resides|ship|deliver",
}
KINDS = tuple(CONTEXT_PATTERNS)

# Leading keywords and trailing units that suggest a number is not PII.
_NON_PII_CONTEXT_PATTERN = "order|invoice|version|release\\w*|build|serial|sku|isbn|part|ticket|tracking|ref|total|published|section"
_UNITS_PATTERN = "usd|eur|gbp|kg|km|ms|bytes|units|items|people|views"

_HAS_DIGIT = "has_digit"
_DIGIT_VALUES = "transform(split(reverse(digits), ''), digit -> CAST(digit AS INT))"
_LUHN_TERMS = f"transform({_DIGIT_VALUES}, (digit, place) -> if(place % 2 = 0, digit, 2 * digit % 10 + digit DIV 5))"
_CARD_CHECK = f"length(digits) BETWEEN 12 AND 19 AND aggregate({_LUHN_TERMS}, 0L, (sum, term) -> sum + term) % 10 = 0"
_IBAN_CHARS = (
    "split(replace(concat(substring(value, 5), substring(value, 1, 4)), ' '), '')"
)
_IBAN_TERMS = f"transform({_IBAN_CHARS}, sign -> CAST(conv(sign, 36, 10) AS INT))"
_IBAN_CHECK = f"aggregate({_IBAN_TERMS}, 0, (rest, term) -> (rest * if(term < 10, 10, 100) + term) % 97) = 1"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_YEAR = "(?:19|20)[0-9]{2}"


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. ``check`` is a SQL predicate that validates ``value`` and its ``digits``.

    If ``certain`` is set, any match that passes validation is treated as PII regardless of context.
    """

    kind: str
    pattern: str
    check: str
    worthwhile: str = _HAS_DIGIT
    certain: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "contains(body, '@')",
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> CAST(part AS DOUBLE) <= 255)",
        certain=True,
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _CARD_CHECK, certain=True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) BETWEEN 9 AND 15",
        certain=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
        matches(
            "value", r"(?i)[\[(](?:at|dot)[\])]| dot (?:com|org|net|edu|[a-z]{2})$"
        ),
        matches("body", r"(?i)[\[( ](?:at[\])]|dot[\]) ])"),
    ),
    CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        "size(split(value, '::')) = 2 OR size(split(value, ':')) = 8",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        _CARD_CHECK,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}(?![0-9])",
        matches(
            "value",
            r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
        ),
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        matches("value", r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _IBAN_CHECK,
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9])",
        matches("value", f"^(?:{_DAY}.{_DAY}.{_YEAR}|{_YEAR}.{_DAY}.{_DAY})$"),
    ),
    CandidateGenerator(
        "address",
        r"(?<![0-9])[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b",
        matches(
            "value",
            r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court)$",
        ),
    ),
)

# Maps feature names to SQL over a candidate's ``kind``, ``hit``, ``value``, ``digits``, ``valid`` and ``announced``.
FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "passes_check": "valid",
    "length": "length(value)",
    "digits": "length(digits)",
    "digit_groups": "regexp_count(value, '[0-9]+')",
    "dialling_prefix": matches("value", "^[+(0]"),
    "continues_before": matches("hit.before", r"(?:[\w+#$]|\w[./-]|[0-9)] )\z"),
    "continues_after": matches("hit.after", r"^(?:\w|[./:-][0-9]| [0-9])"),
    "announced": "announced",
    "announced_as_thing": matches(
        "lower(hit.before)", rf"\b(?:{_NON_PII_CONTEXT_PATTERN})\b\W*(?:\w+\W+)?\z"
    ),
    "unit_follows": matches("lower(hit.after)", rf"^ ?(?:%|(?:{_UNITS_PATTERN})\b)"),
}


def find_candidate_spans(text: str) -> str:
    """Build SQL for all candidate spans in a text: ``start``, ``end``, ``kind``, ``certain`` and ``features``."""
    generator_exprs = ", ".join(
        _generate_candidates(generator) for generator in CANDIDATE_GENERATORS
    )
    bindings = {
        name: f"proposal.{name}"
        for name in ("kind", "hit", "digits", "valid", "announced")
    }
    features = let(
        literals.array(FEATURES.values(), "DOUBLE"), **bindings, value="hit.value"
    )
    candidate = struct(
        start="proposal.hit.start",
        end="proposal.hit.end",
        kind="proposal.kind",
        certain="proposal.certain",
        features=features,
    )
    candidates = f"transform(concat({generator_exprs}), proposal -> {candidate})"
    return let(candidates, body=text, **{_HAS_DIGIT: matches("body", "[0-9]")})


def _generate_candidates(generator: CandidateGenerator) -> str:
    candidate = struct(
        kind=literals.text(generator.kind),
        hit="hit",
        digits="digits",
        valid="valid",
        certain=f"valid AND {generator.certain}",
        announced=matches(
            "lower(hit.before)",
            rf"\b(?:{CONTEXT_PATTERNS[generator.kind]})\b\W*(?:\w+\W+){{0,3}}\z",
        ),
    )
    candidate_expr = let(
        candidate,
        value="hit.value",
        digits="regexp_replace(value, '[^0-9]+', '')",
        valid=generator.check,
    )
    return f"transform({find_match_spans('body', generator.pattern, generator.worthwhile)}, hit -> {candidate_expr})"
