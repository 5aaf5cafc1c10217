"""Stratified cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from riskframe.operators.ordering import with_position

NUM_FOLDS = 5
SEED = 42


def assign_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the key, label and a 1-based ``fold`` for every labelled row.

    Rows are ordered by class, then by a seeded hash of the key, and assigned to folds round-robin.
    Fold sizes therefore differ by at most 1, both overall and within each class, and the assignment is
    independent of input order and partitioning.
    """
    labelled_df = df.select(key_col, label_col).filter(col(label_col).isNotNull())
    hashed_df = labelled_df.withColumn(
        "_draw", xxhash64(lit(seed), col(key_col).cast("string"))
    )
    ranked_df, _ = with_position(hashed_df, [label_col, "_draw", key_col])
    return ranked_df.select(
        key_col, label_col, expr(f"CAST(position % {num_folds} + 1 AS INT) AS fold")
    )


def compute_fold_sizes(num_rows: int, num_folds: int = NUM_FOLDS) -> dict[int, int]:
    """Return the size of each fold that ``assign_folds`` produces for ``num_rows`` labelled rows."""
    return {
        fold: num_rows // num_folds + (fold <= num_rows % num_folds)
        for fold in range(1, num_folds + 1)
    }
