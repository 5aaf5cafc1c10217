"""Document sharding with weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard. Scores are
independent across shards, so adding a shard only moves keys to that shard, and removing one only reassigns its keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    lit,
    ln,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskframe.llm.documents import drop_null_ids, get_unused_column_name
from riskframe.operators.joins import MAX_BROADCAST_KEYS

NUM_SALTS = 1024

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard. Keys are distributed in proportion to the weights; 0 disables a shard.

    For uniform u, -ln(u) / weight is exponentially distributed with rate ``weight``, which yields exactly those
    proportions (Schindelhauer and Schomaker, 2005). Ties go to the higher shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def score_shard(shard: int, weight: float) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key, lit(shard)), 64 - _FRACTION_BITS)
        uniform = (hash_bits + 0.5) / float(2**_FRACTION_BITS)
        return struct(
            (-float(weight) / ln(uniform)).alias("bid"), lit(shard).alias("shard")
        )

    return array_max(
        array(
            *(
                score_shard(shard, weight)
                for shard, weight in enumerate(weights)
                if weight
            )
        )
    )["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], lanes: int = NUM_SALTS
) -> DataFrame:
    """Add ``shard``, based only on ``doc_id`` and the weights, and ``slot``, a contiguous zero-based index within it.

    To avoid numbering a whole shard in one task, each shard is salted into ``lanes`` buckets that are numbered
    independently and offset by the row count of the preceding buckets. This also puts each shard's rows in a
    deterministic pseudorandom order.

    Text is ignored, so NULL, empty, long and duplicate texts need no special handling. Duplicate rows get
    adjacent slots in the same shard, and rows with a NULL id are dropped. Other columns are preserved unless an
    output column has the same name. Empty input returns an empty result.
    """
    key = col("doc_id").cast("bigint")
    bucket_col = get_unused_column_name(docs)
    salt = pmod(F.hash(key), lit(lanes))
    salted_df = drop_null_ids(docs).withColumn(
        bucket_col, rendezvous_shard(key, weights).cast("bigint") * lanes + salt
    )
    shard = expr(f"CAST({bucket_col} DIV {lanes} AS INT)")
    offset_col = get_unused_column_name(salted_df)

    running_count = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket_col))
    offsets_df = (
        salted_df.groupBy(bucket_col)
        .count()
        .select(bucket_col, (running_count - col("count")).alias(offset_col))
    )
    if len(weights) * lanes <= MAX_BROADCAST_KEYS:
        offsets_df = broadcast(offsets_df)
    slot = (
        col(offset_col)
        + row_number().over(Window.partitionBy(bucket_col).orderBy("doc_id"))
        - 1
    )
    return (
        salted_df.join(offsets_df, bucket_col)
        .withColumns({"shard": shard, "slot": slot})
        .drop(bucket_col, offset_col)
    )
