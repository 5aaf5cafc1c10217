"""Salted join for data with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which must have one row per ``join_key``. ``df`` is read twice.

    Rows are salted by a hash of ``salt_by``, with as many salt values as shuffle partitions. Each lookup row
    is replicated only for the salts in use, so a rare key needs one copy and a hot key is spread across
    all tasks.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")
