"""Join helpers that avoid row fan-out."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskframe.operators.reshape import create_small_df
from riskframe.workspace import checkpoint

# A million fixed-width keys make a hash table of a few dozen megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def join_feature_blocks(
    base_df: DataFrame, blocks: Iterable[DataFrame], join_key: str
) -> DataFrame:
    """Left-join feature blocks that have one row per key. Unmatched rows get NULL in all of the block's columns.

    Block size grows with the data, so no broadcast hint is used. A block that was just grouped by ``join_key``
    is already partitioned for the join.
    """
    for block_df in blocks:
        base_df = base_df.join(block_df, join_key, "left")
    return base_df


def join_group_stats(
    df: DataFrame, group_stats: Collection[Sequence], schema: str
) -> DataFrame:
    """Left-join per-group statistics from a small collection whose first column is the join key.

    A shuffle join on so few keys would send each whole group to one task, so the statistics are broadcast
    unless they exceed ``MAX_BROADCAST_KEYS``.
    """
    stats_df = create_small_df(df.sparkSession, group_stats, schema)
    return df.join(
        broadcast(stats_df) if len(group_stats) <= MAX_BROADCAST_KEYS else stats_df,
        stats_df.columns[0],
        "left",
    )


def prepare_semi_join_keys(
    keys_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prepare ``keys_df`` for semi-joins that filter large tables.

    The keys are counted eagerly. Small key sets are broadcast to avoid shuffling the large table. Larger ones
    are deduplicated and checkpointed. If still too large to broadcast, they fall back to a shuffle join, where
    Spark can split skewed partitions of the large table.
    """
    if keys_df.count() <= max_broadcast:
        return broadcast(keys_df)
    distinct_df = checkpoint(keys_df.distinct())
    return (
        broadcast(distinct_df) if distinct_df.count() <= max_broadcast else distinct_df
    )
