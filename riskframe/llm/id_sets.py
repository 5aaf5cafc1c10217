"""Flags documents that belong to a set of ids, without shuffling their text where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct

from riskframe.llm.documents import drop_null_ids, get_unused_column_name
from riskframe.operators.joins import MAX_BROADCAST_KEYS
from riskframe.workspace import checkpoint

_BLOCK_INDEX = "shiftright(CAST(doc_id AS BIGINT), 6)"
_BIT_MASK = "shiftleft(1L, CAST(CAST(doc_id AS BIGINT) & 63 AS INT))"


def with_membership_flag(
    docs: DataFrame,
    ids: DataFrame,
    flag_col: str,
    max_broadcast_blocks: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether a row's ``doc_id`` is in ``ids``. NULL ids are flagged false.

    The ids are packed into one bitmap per block of 64 consecutive ids. Up to ``max_broadcast_blocks`` bitmaps are
    broadcast, by default enough for any subset of 64 million densely numbered documents. Larger sets use a shuffle join.
    """
    temp_col = get_unused_column_name(docs.withColumn(flag_col, lit(False)))
    bitmaps = (
        drop_null_ids(ids)
        .groupBy(expr(_BLOCK_INDEX).alias("block"))
        .agg(expr(f"bit_or({_BIT_MASK})").alias("bits"))
    )
    blocks = checkpoint(bitmaps.select(struct("block", "bits").alias(temp_col)))
    if blocks.count() <= max_broadcast_blocks:
        blocks = broadcast(blocks)
    joined = docs.join(blocks, expr(f"{_BLOCK_INDEX} = {temp_col}.block"), "left")
    return joined.withColumn(
        flag_col, expr(f"coalesce(({temp_col}.bits & {_BIT_MASK}) != 0, false)")
    ).drop(temp_col)
