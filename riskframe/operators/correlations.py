"""Pearson correlations of all column pairs in a single scan, with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframe.functions.literals import array, text
from riskframe.operators.columns import Expressions
from riskframe.operators.comoments import merged, of_rows

# A column is treated as constant if stddev <= CONSTANT_TOLERANCE * (1 + abs(mean)).
CONSTANT_TOLERANCE = 1e-6

_COMOMENT_FIELDS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def compute_correlations(df: DataFrame, features: Expressions) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``n_rows`` and ``correlation`` for each pair with ``feature_a < feature_b``.

    Each pair uses the rows where both values are finite. The correlation is NULL if there are fewer than two such
    rows or either feature is constant over them. Each task shuffles only one partial aggregate per column,
    regardless of its row count.
    """
    names = sorted(features)
    num_features = len(names)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[0]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, num_features)
            .T.copy()
            for batch in batches
        )
        comoments = reduce(
            merged,
            map(of_rows, blocks),
            np.zeros((len(_COMOMENT_FIELDS), num_features, num_features)),
        )
        yield pa.record_batch(
            {
                "a": np.arange(num_features),
                "later": [
                    comoments[:, a, a + 1 :].tobytes() for a in range(num_features)
                ],
            }
        )

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        b_indices = np.arange(key[0].as_py() + 1, num_features)
        initial = np.zeros((len(_COMOMENT_FIELDS), len(b_indices)))
        partials = (
            np.frombuffer(buffer.as_py())
            for batch in batches
            for buffer in batch["later"].drop_null()
        )
        comoments = reduce(
            merged, (partial.reshape(initial.shape) for partial in partials), initial
        )
        yield pa.record_batch(
            {
                "a": np.full(len(b_indices), key[0].as_py()),
                "b": b_indices,
                **dict(zip(_COMOMENT_FIELDS, comoments)),
            }
        )

    packed_df = df.selectExpr(
        f"{array((features[name] for name in names), 'DOUBLE')} AS values"
    )
    # One NULL placeholder per column ensures every pair gets an output row, even if the input has no partitions.
    placeholder_df = df.sparkSession.range(num_features).select(
        col("id").alias("a"), lit(None).cast("binary").alias("later")
    )
    grouped_partials = (
        packed_df.mapInArrow(aggregate_partition, "a BIGINT, later BINARY")
        .unionByName(placeholder_df)
        .groupBy("a")
    )
    pairs_df = grouped_partials.applyInArrow(
        merge_partials,
        ", ".join(
            ["a BIGINT, b BIGINT", *(f"{name} DOUBLE" for name in _COMOMENT_FIELDS)]
        ),
    )

    names_expr = array(map(text, names), "STRING")
    non_constant_expr = " AND ".join(
        f"sqrt(squares_{side} / (n - 1)) > {CONSTANT_TOLERANCE}D * (1 + abs(mean_{side}))"
        for side in "ab"
    )
    pearson_expr = (
        "least(greatest(products / (sqrt(squares_a) * sqrt(squares_b)), -1D), 1D)"
    )
    return pairs_df.selectExpr(
        f"{names_expr}[CAST(a AS INT)] AS feature_a",
        f"{names_expr}[CAST(b AS INT)] AS feature_b",
        "CAST(n AS BIGINT) AS n_rows",
        f"CASE WHEN n < 2 THEN NULL WHEN {non_constant_expr} THEN {pearson_expr} END AS correlation",
    )
