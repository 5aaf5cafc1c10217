"""Test cross-polytope LSH search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskframe.llm import jobs
from riskframe.llm.cross_polytope import (
    CrossPolytopeHash,
    HashTables,
    hadamard_transform,
)
from riskframe.llm.neighbours import (
    VectorIndex,
    find_nearest_neighbours,
    get_valid_vectors,
)
from riskframe.operators.reshape import create_small_df
from tests.support import rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall_at_k(results, vectors, k):
    recalls = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            neighbours.score, scores[neighbours.vec_id], rtol=1e-12
        )
        scores[query_id] = -np.inf
        recalls.append(np.isin(neighbours.vec_id, np.argsort(-scores)[:k]).mean())
    return np.mean(recalls)


def make_clustered_vectors(size, dimension):
    rng = np.random.default_rng(9)
    return rng.normal(size=(size // 25, dimension)).repeat(
        25, axis=0
    ) + 0.4 * rng.normal(size=(size, dimension))


def test_hadamard_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


def test_multiprobe_finds_cluster_with_small_candidate_set():
    vectors = make_clustered_vectors(2500, 100)
    hasher = CrossPolytopeHash(100, tables=16, seed=1)
    cells = hasher.cells(vectors)
    (preference,) = hasher.preferences(vectors[:1])
    candidate_mask = HashTables(cells).probe(preference, hasher.probe_plan(100))
    assert candidate_mask[:25].all() and candidate_mask.mean() < 0.04
    assert (candidate_mask == (hasher.probes_to_reach(preference, cells) <= 100)).all()
    assert (hasher.cells(vectors[7:9] * 2.0**900) == cells[7:9]).all()


def test_recall_on_held_out_queries_across_multiple_tasks(spark):
    vectors = make_clustered_vectors(1500, 24) * np.random.default_rng(1).lognormal(
        0, 0.4, (1500, 1)
    )
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = VectorIndex.build(vectors_df)
    probes, tuning_recall = index.tune(
        get_valid_vectors(vectors_df.filter("vec_id % 5 = 0")),
        k=10,
        recall=0.96,
        sample=150,
    )
    results = index.search(
        get_valid_vectors(vectors_df.filter("vec_id % 5 = 1")),
        10,
        probes,
        task_values=64 * 200,
    ).toPandas()
    assert (
        tuning_recall >= 0.96
        and results.query_id.nunique() == 300
        and compute_recall_at_k(results, vectors, 10) >= 0.9
    )


def test_embedding_neighbours_job_recall(spark, small_dir):
    embeddings = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    results = jobs.embedding_neighbours(spark, small_dir).toPandas()
    assert set(results.query_id) == set(embeddings.vec_id[::20])
    assert (
        compute_recall_at_k(results, np.stack(embeddings.embedding).astype(float), 20)
        >= 0.9
    )


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [-1.0, -2.0, 5.0]),
    ]
    vectors_df = create_small_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("rank", "score", "shard", "cells"), lit("extra"))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=20
    )
    assert rows(neighbours_df) == [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -5.0)]


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vectors_df = create_small_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(400)], VECTOR_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), k=4
    )
    assert rows(neighbours_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 0)])
def test_empty_input(spark, n_vectors, n_queries):
    single_row_df = create_small_df(spark, [(1, [1.0, 2.0])], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(
            single_row_df.limit(n_vectors), single_row_df.limit(n_queries), k=3
        ).collect()
        == []
    )
