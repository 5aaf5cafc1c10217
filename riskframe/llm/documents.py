"""Helpers for preparing document DataFrames for operators and attaching their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# SQL expression for a document's text, treating NULL as an empty string.
TEXT_OR_EMPTY = "coalesce(text, '')"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a NULL ``doc_id``."""
    return docs.filter("doc_id IS NOT NULL")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping NULL ids and replacing NULL text with an empty string."""
    return drop_null_ids(docs).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_OR_EMPTY} AS text"
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.casefold() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any of the same name."""
    temp_col = get_unused_column_name(docs)
    struct_df = docs.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def set_aside(docs: DataFrame) -> DataFrame:
    """Give all columns except ``doc_id`` and ``text`` temporary names so that operators cannot overwrite them."""
    return docs.toDF(*_get_temp_column_names(docs))


def restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from a result built on ``set_aside(docs)``, restoring their names and order."""
    return result.select(*_get_temp_column_names(docs)).toDF(*docs.columns)


def _get_temp_column_names(docs: DataFrame) -> list[str]:
    columns = enumerate(docs.columns)
    return [
        name if name.lower() in ("doc_id", "text") else f"_aside_{index}"
        for index, name in columns
    ]
