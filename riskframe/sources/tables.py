"""Locate and read the source tables in a data folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError
from riskframe.operators.cleaning import nan_to_null, split_by_label
from riskframe.sources.csv_files import read_csv
from riskframe.sources.folders import exists, require_path_exists
from riskframe.sources.schemas import (
    APPLICATION_TABLES,
    DECLARED_TYPES,
    HISTORY_TABLES,
    LABEL,
    TRAIN,
)
from riskframe.workspace import map_concurrently

logger = logging.getLogger(__name__)

# Maps each source table name to its DataFrame.
Sources = dict[str, DataFrame]


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a folder."""
    candidates = (
        f"{data_dir.rstrip('/')}/{name}.{suffix}" for suffix in ("parquet", "csv")
    )
    return next((path for path in candidates if exists(spark, path)), None)


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, infer_schema: bool = False
) -> DataFrame:
    """Read a table without cleaning it. For CSV tables, ``infer_schema`` ignores the declared types."""
    path = find_table_path(spark, data_dir, name)
    if path is None:
        raise MissingInputError(f"No {name}.parquet or {name}.csv in {data_dir}.")
    if path.endswith(".csv"):
        return read_csv(spark, path, None if infer_schema else DECLARED_TYPES.get(name))
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, infer_schema: bool = False
) -> DataFrame:
    """Read a table and convert NaN values to NULL."""
    return nan_to_null(read_raw_table(spark, data_dir, name, infer_schema))


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training applications that have a label."""
    labelled_df, _ = split_by_label(read_table(spark, data_dir, TRAIN), LABEL)
    return labelled_df


def read_tables(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str],
    optional: Iterable[str] = (),
    infer_schema: bool = False,
) -> Sources:
    """Read several tables concurrently. Missing ``optional`` tables are skipped with a warning."""
    require_path_exists(
        spark,
        data_dir,
        "data folder",
        "Put the source tables there, or name another folder.",
    )
    names = list(required)
    for name in optional:
        if find_table_path(spark, data_dir, name):
            names.append(name)
        else:
            logger.warning(
                "Skipping %s: it is not in %s, so its features are left out.",
                name,
                data_dir,
            )
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, infer_schema), names
    )


def load_sources(
    spark: SparkSession, data_dir: str, infer_schema: bool = False
) -> Sources:
    """Read both application tables and any history tables present in ``data_dir``."""
    return read_tables(
        spark, data_dir, APPLICATION_TABLES, HISTORY_TABLES, infer_schema
    )
