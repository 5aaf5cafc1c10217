"""Approximate nearest neighbour search by inner product, using cross-polytope LSH and exact reranking.

Rows are hash-partitioned by id into shards, and queries into blocks. Each task probes one shard's tables for one
block, which avoids skew even if a third of the vectors share a cell. Only each query's top k results per shard
are shuffled, never its full candidate set.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from riskframe.llm.batches import to_binary_array, flatten_binary, flatten_lists
from riskframe.llm.cross_polytope import CrossPolytopeHash, HashTables
from riskframe.workspace import checkpoint

logger = logging.getLogger(__name__)

NUM_HASH_TABLES = 32
TARGET_RECALL = 0.96
NUM_TUNING_QUERIES = 256
# Approximate number of vector components per shard or query block (32 MB).
VALUES_PER_TASK = 1 << 22

_MIN_SHARDS = 4
_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches the row
    with its own id. ``score`` is the exact inner product in double precision; ties go to the smaller id.

    Rows with a NULL id are dropped, as are vectors that are NULL, empty or all zero or have a NULL or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest embedding.
    A query gets fewer than ``k`` rows only if no more exist, and an empty input gives an empty result.
    """
    index = VectorIndex.build(vectors)
    valid_queries = checkpoint(get_valid_vectors(queries))
    num_probes, measured_recall = index.tune(valid_queries, k, recall)
    logger.info(
        "%d probes per query reach a recall of %.3f on the tuning sample.",
        num_probes,
        measured_recall,
    )
    return index.search(valid_queries, k, num_probes)


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one ``vec_id`` and ``embedding`` row for each non-NULL id that has a finite, non-zero vector."""
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    )
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors and their ``cells``, checkpointed for reuse. Queries must come from ``get_valid_vectors``."""

    rows: DataFrame
    size: int
    hashes: CrossPolytopeHash

    @classmethod
    def build(
        cls, vectors: DataFrame, tables: int = NUM_HASH_TABLES, seed: int = 42
    ) -> VectorIndex:
        """Build the index by hashing every valid vector into every table."""
        dimension = vectors.agg(F.max(array_size("embedding"))).first()[0] or 1
        hashes = CrossPolytopeHash(dimension, tables, seed)

        @arrow_udf("binary")
        def compute_cells(embeddings: pa.Array) -> pa.Array:
            cells = hashes.cells(_to_matrix(embeddings, dimension))
            return to_binary_array(cells.ravel(), np.arange(len(cells) + 1) * tables)

        rows = checkpoint(
            get_valid_vectors(vectors).withColumn("cells", compute_cells("embedding"))
        )
        return cls(rows, rows.count(), hashes)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample: int = NUM_TUNING_QUERIES,
    ) -> tuple[int, float]:
        """Return the minimum probe count that reaches ``recall`` on ``sample`` queries, and the measured recall.

        One brute-force pass over all rows finds the sample's true neighbours, whose cells determine which probe
        would retrieve each. Tightly clustered data needs a few probes, while data without structure needs thousands.
        """
        hashes = self.hashes
        sampled_queries = (
            queries.orderBy(xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepared_queries = list(_prepare_queries(sampled_queries, hashes))
            for batch in batches:
                shard = _IndexShard(pa.table(batch), hashes)
                results = []
                for query_id, query_vector, vertex_order in prepared_queries:
                    row_indices, top_k = shard.rerank(
                        query_id, query_vector, np.flatnonzero(shard.ids != query_id), k
                    )
                    results.append(
                        top_k.append_column(
                            "probes",
                            [
                                hashes.probes_to_reach(
                                    vertex_order, shard.cells[row_indices]
                                )
                            ],
                        )
                    )
                yield from (
                    pa.concat_tables(results).combine_chunks().to_batches()
                    if results
                    else ()
                )

        true_neighbours = _select_top_k(
            self.rows.mapInArrow(
                brute_force_search, f"{_RESULT_SCHEMA}, probes BIGINT"
            ),
            k,
        )
        required_probes = np.array(
            [row.probes for row in true_neighbours.select("probes").collect()] or [1]
        )
        num_probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
        return num_probes, float(np.mean(required_probes <= num_probes))

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        task_values: int = VALUES_PER_TASK,
    ) -> DataFrame:
        """Rerank the candidates from ``num_probes`` probes, retrying with more if a shard yields fewer than ``k``."""
        hashes = self.hashes
        rows_per_task = max(task_values // max(hashes.dimension, 2 * hashes.tables), 1)
        num_shards = max(math.ceil(self.size / rows_per_task), _MIN_SHARDS)
        num_blocks = max(math.ceil(queries.count() / rows_per_task), 1)

        def search_shard(shard_rows: pa.Table, query_block: pa.Table) -> pa.Table:
            shard = _IndexShard(shard_rows, hashes)
            hash_tables = HashTables(shard.cells)
            plan = hashes.probe_plan(num_probes)
            results = [_RESULT_ARROW_SCHEMA.empty_table()]
            for query_id, query_vector, vertex_order in _prepare_queries(
                query_block, hashes
            ):
                non_self_mask = shard.ids != query_id
                probe_budget = num_probes
                candidates = np.flatnonzero(
                    hash_tables.probe(vertex_order, plan) & non_self_mask
                )
                while len(candidates) < k and len(candidates) < np.count_nonzero(
                    non_self_mask
                ):
                    probe_budget = 4 * probe_budget + hashes.tables
                    candidates = np.flatnonzero(
                        hash_tables.probe(vertex_order, hashes.probe_plan(probe_budget))
                        & non_self_mask
                    )
                results.append(shard.rerank(query_id, query_vector, candidates, k)[1])
            return pa.concat_tables(results).combine_chunks()

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
            return df.withColumn(partition_col, partition_id).withColumn(
                replica_col, expr(f"explode(sequence(0, {num_replicas - 1}))")
            )

        # This stage is compute-heavy for its data size, so set the partition count explicitly.
        left, right = (
            side.repartition(2 * num_shards * num_blocks, "shard", "block").groupBy(
                "shard", "block"
            )
            for side in (
                partition_and_replicate(
                    self.rows, "shard", num_shards, "block", num_blocks
                ),
                partition_and_replicate(
                    queries, "block", num_blocks, "shard", num_shards
                ),
            )
        )
        return _select_top_k(
            left.cogroup(right).applyInArrow(search_shard, _RESULT_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


class _IndexShard:
    def __init__(self, rows: pa.Table, hashes: CrossPolytopeHash) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"].combine_chunks(), hashes.dimension)
        self.cells = (
            flatten_binary(rows["cells"].combine_chunks())[0]
            .view(np.int16)
            .reshape(-1, hashes.tables)
        )

    def rerank(
        self, query_id: int, query_vector: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, pa.Table]:
        """Return the top ``k`` candidates. Unlike matmul, einsum sums every row the same way, so equal vectors tie."""
        scores = np.einsum(
            "ij,j->i", self.vectors.take(candidates, axis=0), query_vector
        )
        if len(candidates) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        columns = [
            np.full(len(top_k), query_id),
            self.ids[candidates[top_k]],
            scores[top_k],
        ]
        return candidates[top_k], pa.table(columns, schema=_RESULT_ARROW_SCHEMA)


def _prepare_queries(
    queries: pa.Table, hashes: CrossPolytopeHash
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    vectors = _to_matrix(queries["embedding"].combine_chunks(), hashes.dimension)
    return zip(queries["vec_id"].to_pylist(), vectors, hashes.preferences(vectors))


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Stack vectors as rows of ``dimension`` doubles. Truncation is safe: extra components would only multiply zeros."""
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
