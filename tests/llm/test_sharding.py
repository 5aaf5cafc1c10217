"""Test rendezvous sharding: key distribution, rebalancing and slot assignment."""

from zlib import crc32

import pytest
from pyspark.sql.functions import col

from riskframe.llm import jobs
from riskframe.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    drop_null_ids,
)


def collect_shard_assignments(spark, **layouts):
    columns = [
        rendezvous_shard(col("id"), weights).alias(name)
        for name, weights in layouts.items()
    ]
    return spark.range(40_000).select(*columns).toPandas()


def test_shard_distribution_matches_weights(spark):
    distribution = (
        collect_shard_assignments(spark, shard=[1, 3, 0, 4])
        .shard.value_counts(normalize=True)
        .to_dict()
    )
    assert distribution == pytest.approx({0: 1 / 8, 1: 3 / 8, 3: 4 / 8}, abs=0.01)


def test_rebalancing_moves_only_affected_keys(spark):
    assigned = collect_shard_assignments(
        spark,
        before=[1, 2, 1],
        grown=[1, 2, 1, 1],
        retired=[1, 0, 1],
        heavier=[2, 2, 1],
    )
    assert set(assigned.grown[assigned.grown != assigned.before]) == {3}
    assert (assigned.grown != assigned.before).mean() == pytest.approx(1 / 5, abs=0.01)
    assert set(assigned.before[assigned.retired != assigned.before]) == {1}
    assert set(assigned.heavier[assigned.heavier != assigned.before]) == {0}


def test_slots_are_contiguous_for_duplicate_texts_and_edge_case_docs(spark, tmp_path):
    docs = [*((doc_id, "the same text") for doc_id in range(800)), *EDGE_CASE_DOCS]
    assigned = jobs.rendezvous_shards(
        spark, write_corpus(spark, tmp_path, docs)
    ).toPandas()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in drop_null_ids(docs)]
    expected = sorted((doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded)
    assert (
        sorted(zip(assigned.doc_id, assigned["size"], assigned.text_crc32)) == expected
    )
    assert set(assigned.shard) == set(range(24)) and set(
        assigned.grown_shard[assigned.grown_shard != assigned.shard]
    ) == {24}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned.groupby("shard").slot
    )
    assert assigned[assigned.doc_id == 906].shard.nunique() == 1


def test_assignment_depends_only_on_key_and_preserves_other_columns(spark):
    docs = make_documents_df(spark, [(doc_id, None) for doc_id in range(60)])
    all_rows = assign_shards(docs, [1, 1, 1], lanes=4).collect()
    subset_rows = assign_shards(
        docs.selectExpr("CAST(doc_id AS INT) AS doc_id").filter("doc_id < 20"),
        [1, 1, 1],
    ).collect()
    assert {(row.doc_id, row.shard) for row in subset_rows} < {
        (row.doc_id, row.shard) for row in all_rows
    }
    assert {(row["count"], row["_work"], row["a.b"]) for row in all_rows} == {
        ("extra",) * 3
    }


def test_empty_input_and_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, []), [1, 1]).collect() == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            rendezvous_shard(col("doc_id"), weights)
