"""Reshapes DataFrames between wide and long formats, and unions them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.literals import array, text
from riskframe.operators.columns import Expressions, aggregate, get_categorical_columns


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as a job's feature names."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect and recreate a small summary DataFrame so that it is not recomputed and Spark knows its size."""
    return create_small_df(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )


def melt(
    df: DataFrame,
    exprs: Expressions,
    id_cols: Sequence[str] = (),
    name: str = "feature",
    value_type: str = "DOUBLE",
) -> DataFrame:
    """Unpivot each row into one row per expression, with columns ``id_cols``, ``name`` and ``value``."""
    return _explode_values(df, exprs, id_cols, value_type).selectExpr(
        *id_cols, f"{_name_lookup_expr(exprs)} AS {name}", "value"
    )


def summarise_columns(
    df: DataFrame,
    exprs: Expressions,
    aggs: Expressions,
    id_cols: Sequence[str] = (),
    by: Sequence[str] = (),
    name: str = "feature",
    value_type: str = "DOUBLE",
) -> DataFrame:
    """Apply the same aggregates to many columns in a single scan, returning one row per column and ``by`` group.

    ``aggs`` and ``by`` may reference ``value`` and ``id_cols``. Unlike with thousands of separate
    aggregates, the query plan stays the same size however wide the table is.
    """
    summary_df = aggregate(
        _explode_values(df, exprs, id_cols, value_type), ["_position", *by], aggs
    )
    return summary_df.selectExpr(f"{_name_lookup_expr(exprs)} AS {name}", *by, *aggs)


def fill_missing_groups(
    df: DataFrame, name: str, expected: Iterable[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a summary row for each expected value of column ``name``, filling nulls in ``count_cols`` with 0."""
    expected_df = create_small_df(
        df.sparkSession, [(group,) for group in expected], f"{name} STRING"
    )
    joined_df = expected_df.join(df, name, "left")
    return joined_df.fillna(0, list(count_cols)) if count_cols else joined_df


def densify_features(
    sparse_df: DataFrame, key: str, features_df: DataFrame
) -> DataFrame:
    """Return a row for every combination of ``key`` and ``feature``, filling a missing ``value`` with 0.

    Other columns of ``sparse_df`` must be determined by the key. Keys are hashed into buckets and the features are
    replicated per bucket, so no task has to fit them all in memory. Zeros are generated after the last shuffle.
    """
    n_buckets = int(sparse_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_cols = sparse_df.drop("feature", "value").columns
    value_maps_df = aggregate(
        sparse_df,
        id_cols,
        {"_values": "map_from_entries(collect_list(struct(feature, value)))"},
    )
    replicated_df = features_df.selectExpr(
        "feature", f"explode(sequence(0, {n_buckets - 1})) AS _lane"
    )
    joined_df = value_maps_df.withColumn(
        "_lane", pmod(F.hash(key), lit(n_buckets))
    ).join(replicated_df, "_lane")
    return joined_df.selectExpr(
        *id_cols, "feature", "coalesce(try_element_at(_values, feature), 0D) AS value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Like ``union_all``, but prepend ``source_col`` to identify each row's source table.

    A column that is a string in any input is a string in the result. This matters for inferred schemas,
    where a string column that is empty in one file is inferred as numeric for that file.
    """
    string_cols = {
        column for df in dfs.values() for column in get_categorical_columns(df)
    }

    def cast_and_tag(source: str | int, df: DataFrame) -> DataFrame:
        cols_to_cast = string_cols.intersection(df.columns).difference(
            get_categorical_columns(df)
        )
        if cols_to_cast:
            df = df.withColumns(
                {column: df[column].cast("string") for column in cols_to_cast}
            )
        return df.select(lit(source).alias(source_col), "*")

    return union_all(cast_and_tag(source, df) for source, df in dfs.items())


def _explode_values(
    df: DataFrame, exprs: Expressions, id_cols: Sequence[str], value_type: str
) -> DataFrame:
    """Explode ``exprs`` into rows. Projecting the array first keeps the input narrow enough for Spark's codegen.

    ``posexplode_outer`` stops Spark from building the array a second time just to check that it is not empty.
    """
    array_df = df.selectExpr(*id_cols, f"{array(exprs.values(), value_type)} AS _cells")
    return array_df.selectExpr(
        *id_cols, "posexplode_outer(_cells) AS (_position, value)"
    ).filter("_position IS NOT NULL")


def _name_lookup_expr(exprs: Expressions) -> str:
    return f"{array(map(text, exprs), 'STRING')}[_position]"
