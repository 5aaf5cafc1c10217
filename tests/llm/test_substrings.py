"""Test substring deduplication against a reference that tracks every n-gram in memory."""

import pytest

from riskframe.llm import jobs
from riskframe.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_random_text,
    make_documents_df,
    drop_null_ids,
    split_words,
)
from tests.support import assert_same_rows, run_sql


def reference_removed_words(docs, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(dict(drop_null_ids(docs)).items()):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "relayed"),
    [(20, 2**20, False), (3, 4000, False), (1, 2**20, False), (3, 9000, True)],
)
def test_removes_only_later_occurrences_of_duplicate_ngrams(
    spark, monkeypatch, window, bucket_bytes, relayed
):
    if relayed:
        monkeypatch.setattr("riskframe.llm.window_parcels.MAX_DIRECT_BUCKETS", 4)
    passage = make_random_text(0, 60)
    docs = [
        (
            doc_id,
            f"{make_random_text(doc_id, 30)} {passage}\n{make_random_text(-doc_id - 99, doc_id)}",
        )
        for doc_id in range(50, 0, -1)
    ]
    docs += [
        (60, "la " * 5000),
        (61, " ".join(passage.split()[:19])),
        (62, " ".join(passage.split()[5:25])),
        *EDGE_CASE_DOCS,
    ]
    expected = reference_removed_words(docs, window)
    texts = dict(docs)

    result = remove_repeated_passages(
        make_documents_df(spark, docs), window, bucket_bytes
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted(
        doc_id for doc_id, _ in drop_null_ids(docs)
    )
    for row in result:
        words, removed_indices = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert split_words(row.text) == [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        assert (row.n_words, row.n_removed, row["a.b"], row["_work"]) == (
            len(words),
            len(removed_indices),
            "extra",
            "extra",
        )
        assert {
            index for span in row.removed for index in range(*span)
        } == removed_indices
        assert all(
            left.end < right.start for left, right in zip(row.removed, row.removed[1:])
        )
        assert removed_indices or row.text == texts[row.doc_id]


def test_preserves_whitespace_between_remaining_words(spark):
    docs = [(1, "a b c"), (2, " x\t\ty\n\na  b\nc z\r\nw ")]
    result = remove_repeated_passages(make_documents_df(spark, docs), window=3)
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: " x\t\ty\n\nz\r\nw ",
    }


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(jobs.SUBSTRING_DEDUP_SQL, small_dir, ["documents"])
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(jobs.substring_dedup(spark, small_dir), expected)
