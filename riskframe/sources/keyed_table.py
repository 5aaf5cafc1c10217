"""Upserts and key lookups on plain Parquet, for jobs whose cost must scale with batch size, not table size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.errors import InvalidDataError
from riskframe.operators.joins import prepare_semi_join_keys
from riskframe.operators.reshape import create_small_df
from riskframe.sources.folders import (
    new_attempt_path,
    list_completed_attempts,
    has_glob_match,
)
from riskframe.workspace import checkpoint

BUCKET_ROWS = 250_000
# Parquet skips pages using min/max statistics, so a single-key lookup reads about this many rows.
PAGE_ROWS = 500
# Up to this many keys are pushed down to the scan as an IN filter; larger sets use a semi join.
MAX_LISTED_KEYS = 1_000

_STEP = "version"
_VERSION = "_version"
_BUCKET = "_bucket"


class _Layer(NamedTuple):
    """A folder holding the latest row per key for versions ``since`` through ``version``."""

    path: str
    version: int
    since: int
    n_rows: int
    buckets: int


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table with one row per ``key``. The first key column must be an integer.

    Each version writes its changed rows to a new layer, bucketed and sorted by that column. Earlier layers are
    compacted into it, newest first, while each is at most twice the accumulated row count. A table of n rows thus
    has at most log n active layers, and a large layer is rewritten only once later changes reach half its size.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType
    bucket_rows: int = BUCKET_ROWS

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(self._layers())

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Writing an already committed version is a no-op."""
        layers = self._layers()
        if version in layers:
            return
        if version < max(layers, default=version):
            raise InvalidDataError(
                f"{self.folder} already has a version later than {version}."
            )
        df = checkpoint(
            df.to(self.schema.toNullable()).withColumn(
                _VERSION, lit(version).cast("bigint")
            )
        )
        n_rows = df.count()
        min_version = version
        layers_to_compact = []
        for layer in _get_active_layers(layers.values()):
            if layer.n_rows > 2 * n_rows:
                break
            n_rows = n_rows + layer.n_rows
            min_version = layer.since
            layers_to_compact.append(layer)
        if layers_to_compact:
            df = checkpoint(self._newest(df.unionByName(self._scan(layers_to_compact))))
            n_rows = df.count()

        n_buckets = 1 << (n_rows // self.bucket_rows).bit_length()
        # Rebalancing lets Spark split a skewed bucket across several tasks.
        bucketed_df = df.withColumn(_BUCKET, self._bucket(n_buckets)).hint(
            "rebalance", _BUCKET
        )
        writer = bucketed_df.sortWithinPartitions(_BUCKET, *self.key).write.partitionBy(
            _BUCKET
        )
        options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        writer.options(**options).parquet(
            f"{new_attempt_path(self.folder, _STEP, version)}.{min_version}.{n_rows}.{n_buckets}"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``keys`` on the first key column."""
        layers = _get_active_layers(self._layers().values())
        df = (
            self._scan(layers)
            if keys is None or not layers
            else self._look_up(layers, keys)
        )
        return (self._newest(df) if len(layers) > 1 else df).drop(_VERSION)

    def changed_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by ``version``."""
        return (
            self._scan([self._layers()[version]])
            .filter(col(_VERSION) == version)
            .drop(_VERSION)
        )

    def superseded(self) -> list[str]:
        """List the folders that ``read`` no longer needs. Deleting them is left to an external retention job."""
        layers = self._layers().values()
        return sorted(
            layer.path for layer in set(layers).difference(_get_active_layers(layers))
        )

    def _layers(self) -> dict[int, _Layer]:
        completed = list_completed_attempts(self.spark, self.folder, _STEP).items()
        return {
            version: _Layer(path, version, *map(int, path.split(".")[-3:]))
            for version, path in completed
        }

    def _look_up(self, layers: Sequence[_Layer], keys: DataFrame) -> DataFrame:
        """Look up ``keys`` with bucket pruning. Bucket counts are powers of two, so the largest layer's IDs map to all."""
        key_col = self.key[0]
        keys = keys.select(key_col).dropna()
        bucket_expr = self._bucket(max(layer.buckets for layer in layers))
        bucket_by_key = dict(
            keys.distinct()
            .select(key_col, bucket_expr)
            .limit(MAX_LISTED_KEYS + 1)
            .collect()
        )
        if len(bucket_by_key) <= MAX_LISTED_KEYS:
            return self._scan(layers, bucket_by_key.values()).filter(
                f"{key_col} IN ({', '.join(map(str, bucket_by_key)) or 'NULL'})"
            )
        bucket_ids = [
            bucket_id for (bucket_id,) in keys.select(bucket_expr).distinct().collect()
        ]
        return (
            self._scan(layers, bucket_ids)
            .join(prepare_semi_join_keys(keys), key_col, "left_semi")
            .to(self._stored_schema())
        )

    def _scan(
        self, layers: Sequence[_Layer], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        def build_bucket_glob(layer: _Layer) -> str:
            return (
                "*"
                if bucket_ids is None
                else ",".join(
                    sorted({str(bucket_id % layer.buckets) for bucket_id in bucket_ids})
                )
            )

        patterns = [
            f"{layer.path}/{_BUCKET}={{{build_bucket_glob(layer)}}}" for layer in layers
        ]
        matched_patterns = [
            pattern for pattern in patterns if has_glob_match(self.spark, pattern)
        ]
        schema = self._stored_schema()
        if not matched_patterns:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*matched_patterns)
        )

    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema.toNullable(), StructField(_VERSION, LongType())]
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("bigint")), lit(n_buckets))

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def get_or_create_table(
    initial_df: DataFrame, folder: str, key: Sequence[str]
) -> KeyedTable:
    """Return the table in ``folder``, writing ``initial_df`` as version 0 if it does not exist yet."""
    table = KeyedTable(initial_df.sparkSession, folder, key, initial_df.schema)
    if not table.versions():
        table.upsert(initial_df, 0)
    return table


def _get_active_layers(layers: Collection[_Layer]) -> list[_Layer]:
    """Return the layers that have not been compacted into a later one, newest first."""
    active_layers: list[_Layer] = []
    for layer in sorted(layers, key=lambda layer: -layer.version):
        if not active_layers or layer.version < active_layers[-1].since:
            active_layers.append(layer)
    return active_layers
