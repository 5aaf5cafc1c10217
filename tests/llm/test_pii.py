"""Test rule-based PII spans against reference regexes, and the span model on held-out sentences.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from riskframe.errors import InvalidDataError
from riskframe.llm import jobs
from riskframe.llm.pii import redact_pii, starter_model
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.pii_model import fit_span_model
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    write_corpus,
    format_spans,
    make_documents_df,
    drop_null_ids,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def redact_texts(spark, texts):
    result = redact_pii(
        make_documents_df(spark, list(enumerate(texts))), starter_model(spark)
    )
    return [text for _, text in sorted(result.select("doc_id", "text").collect())]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "1",
        "0255",
        "256",
        "10.0.0.1",
        "😀",
        "\n",
        "(0)",
    ]
    parts += ["4111 1111 1111 1111", "+1 (202) 555-0143", "+000000000000"]
    docs = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(300)]
    docs += [
        (300, "a@b.c_d@e.f+g@h.i"),
        (301, "1.2.3.4.5.6.7.8 999.1.1.1.1"),
        *EDGE_CASE_DOCS,
    ]
    texts = dict(docs)

    report = jobs.personal_data(spark, write_corpus(spark, tmp_path, docs)).collect()
    assert sorted(row.doc_id for row in report) == sorted(
        doc_id for doc_id, _ in drop_null_ids(docs)
    )
    for row in report:
        expected = reference_spans(texts[row.doc_id])
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in expected) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(format_spans(expected).encode()).hexdigest()
        )
        assert not expected or set(format_spans(expected).split(",")) <= set(
            row.spans.split(",")
        )


def test_model_redacts_based_on_format_and_context(spark):
    cases = {
        "Please call me on 2025550143 tonight.": "Please call me on [PHONE] tonight.",
        "Your order 2025550143 has left.": "Your order 2025550143 has left.",
        "Ask for Kim (202) 555-0143 first.": "Ask for Kim [PHONE] first.",
        "They were born on 14/03/1987 abroad.": "They were born on [BIRTHDATE] abroad.",
        "It was published 14/03/1987 abroad.": "It was published 14/03/1987 abroad.",
        "Try kim [at] mail [dot] org instead.": "Try [EMAIL] instead.",
        "Send it to DE89 3704 0044 0532 0130 00 soon.": "Send it to [IBAN] soon.",
        "My card number 4111111111111112 failed.": "My card number [CARD] failed.",
        "We counted 4111111111111112 of them.": "We counted 4111111111111112 of them.",
        "See 4111111111111112 4111111111111111 here.": "See 4111111111111112 [CARD] here.",
        "Version 2.0 of 1999 sold 120 000 units.": "Version 2.0 of 1999 sold 120 000 units.",
        "\ufeff😀 kim@10.0.0.1 é\ufeff 10.0.0.2\ufeff": "\ufeff😀 [EMAIL] é\ufeff [IP]\ufeff",
        "": "",
        None: None,
    }
    assert redact_texts(spark, cases) == list(cases.values())


def test_precision_and_recall_on_held_out_sentences(spark):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=7).withColumn(
        "doc_id", lit(1)
    )
    result = (
        redact_pii(held_out_df, starter_model(spark)).select("truth", "spans").collect()
    )
    recall_hits = [
        {span[:3] for span in row.spans} >= {tuple(row.truth[0])}
        for row in result
        if row.truth
    ]
    precision_hits = [
        bool(row.truth) for row in result if any(not span.certain for span in row.spans)
    ]
    assert (
        sum(recall_hits) / len(recall_hits) > 0.95
        and sum(precision_hits) / len(precision_hits) > 0.97
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "x@" + "y." * 50_000 + "z",
        "é 10.0.0.1; " * 5000,
    ]
    assert redact_texts(spark, texts) == [*texts[:2], "[EMAIL]", "é [IP]; " * 5000]


def test_empty_input(spark):
    assert redact_texts(spark, []) == []
    with pytest.raises(InvalidDataError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))
