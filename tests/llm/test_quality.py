"""Test quality metrics against a pure-Python reference, and likelihood-ratio scoring on held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from riskframe.llm import jobs, quality
from riskframe.llm.quality import fit_ngram_weights, score_quality
from riskframe.operators.reshape import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_random_text,
    make_documents_df,
    drop_null_ids,
    split_words,
)
from tests.support import rows


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_and_verdicts_without_trusted_docs(spark, tmp_path):
    repeated_phrase = make_random_text(1, 9)
    docs = [
        (1, f"{repeated_phrase} {make_random_text(2, 42)} {repeated_phrase}"),
        (2, f"{repeated_phrase} {make_random_text(2, 41)} {repeated_phrase}"),
        (3, "a " * 8),
        (4, "a " * 9),
        (5, "line\nline\n\n \n \nline\r\nline\n<b> #1 $%&|*"),
        (6, make_random_text(6, 19)),
        (7, make_random_text(7, 20)),
        *EDGE_CASE_DOCS,
    ]
    metrics = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in drop_null_ids(docs)
    ]
    assert [row[-1] for row in metrics[:2]] == [False, True]
    expected = sorted((*row, not row[-1], 0.0) for row in metrics)
    assert (
        rows(jobs.quality_verdicts(spark, write_corpus(spark, tmp_path, docs)))
        == expected
    )


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_repeated_word_count_is_unaffected_by_hash_collisions(
    spark, monkeypatch, all_hashes_collide
):
    if all_hashes_collide:
        monkeypatch.setattr(
            quality,
            "_window_hashes",
            lambda words, width: f"array_repeat(0L, size({words}) - 7)",
        )
    rng = random.Random(0)
    # The last two characters look like whitespace but are treated as part of a word.
    separators = " \t\n\x0b\x0c\r" * 8 + "\x1c\xa0"
    docs = [
        (size, "".join(rng.choice("ab") + rng.choice(separators) for _ in range(size)))
        for size in range(120)
    ]
    metrics_df = score_quality(make_documents_df(spark, docs), [0.0]).select(
        "doc_id", "n_words", "n_repeat_words"
    )
    assert rows(metrics_df) == [
        (doc_id, len(split_words(text)), reference_quality_metrics(text)[4])
        for doc_id, text in docs
    ]


def test_scores_match_hand_computed_values(spark):
    docs = make_documents_df(
        spark, [(1, "good good"), (2, "bad"), (3, "good bad"), (4, " ")]
    )
    trusted_df = create_small_df(spark, [(1,), (1,), (None,), (77,)], "doc_id BIGINT")
    scores = score_quality(
        docs, fit_ngram_weights(docs, trusted_df, pseudo_count=1)
    ).select("doc_id", "score")

    def compute_weight(trusted_count, total_count):
        return math.log((trusted_count + 1) / (total_count * 3 / 7 + 1))

    good = compute_weight(2, 3)
    bad = compute_weight(0, 2)
    expected = {
        1: (2 * good + compute_weight(1, 1)) / 3,
        2: bad,
        3: (good + bad + compute_weight(0, 1)) / 3,
        4: 0,
    }
    assert dict(scores.collect()) == pytest.approx(expected, abs=1e-4)


def test_min_score_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, [(1, make_random_text(1, 30))])
    assert [
        score_quality(docs, [weight], min_score=-0.25).first().kept
        for weight in (-0.25, -0.2501)
    ] == [True, False]


def test_classifies_held_out_docs(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    weights = fit_ngram_weights(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out = (
        score_quality(docs, weights)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    pass_rates = held_out[~held_out.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] == 1 and pass_rates[0] < 0.1


def test_empty_input(spark, tmp_path):
    assert (
        jobs.quality_verdicts(spark, write_corpus(spark, tmp_path, [])).collect() == []
    )
