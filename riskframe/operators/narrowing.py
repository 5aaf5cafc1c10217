"""Downcasts each numeric column to the smallest type that fits its range, for storage only.

Arithmetic on small types can overflow, so jobs compute in BIGINT and DOUBLE and downcast just before writing.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ByteType, IntegralType

from riskframe.functions.arithmetic import null_if_nan
from riskframe.operators.columns import (
    get_feature_name,
    get_features,
    get_numeric_features,
    project,
)
from riskframe.operators.reshape import summarise_columns

_INTEGER_BITS = {"TINYINT": 8, "SMALLINT": 16, "INT": 32}
_FLOAT32_MAX = (2 - 2**-23) * 2**127
_BYTES_BY_TYPE = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}


class ColumnRange(NamedTuple):
    """A column's minimum and maximum (None if it has no values) and the smallest type that fits them.

    The mean and the table's row count are computed in the same scan.
    """

    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str
    mean_value: float | None = None
    n_rows: int = 0


def find_narrowest_type(
    min_value: float | None, max_value: float | None, is_integral: bool
) -> str:
    """Return the smallest SQL type whose range strictly contains both values. Floats may lose precision."""
    if min_value is None:
        return "BIGINT" if is_integral else "DOUBLE"
    if not is_integral:
        return "FLOAT" if max(-min_value, max_value) < _FLOAT32_MAX else "DOUBLE"
    for sql_type, bits in _INTEGER_BITS.items():
        if -(2 ** (bits - 1)) < min_value and max_value < 2 ** (bits - 1) - 1:
            return sql_type
    return "BIGINT"


def compute_column_ranges(
    df: DataFrame, without: Collection[str] = ()
) -> list[ColumnRange]:
    """Compute the range of every numeric column not in ``without``, in a single scan."""
    numeric_exprs = get_numeric_features(df, without)
    integral_cols = {
        get_feature_name(field)
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    }
    aggs = {
        "least": "min(value)",
        "greatest": "max(value)",
        "mean": null_if_nan("avg(value)"),
        "n_rows": "count(1)",
    }
    stats_by_column = {
        row[0]: row[1:] for row in summarise_columns(df, numeric_exprs, aggs).collect()
    }
    return [
        ColumnRange(
            name,
            min_value,
            max_value,
            find_narrowest_type(min_value, max_value, name in integral_cols),
            *rest,
        )
        for name, (min_value, max_value, *rest) in (
            dict.fromkeys(numeric_exprs, (None, None)) | stats_by_column
        ).items()
    ]


def compute_downcast_ranges(df: DataFrame) -> list[ColumnRange]:
    """Like ``compute_column_ranges``, but skip TINYINT columns, which cannot be downcast further."""
    return compute_column_ranges(
        df, without=[field.name for field in df.schema if field.dataType == ByteType()]
    )


def downcast_numeric_columns(
    df: DataFrame, ranges: Iterable[ColumnRange] | None = None
) -> DataFrame:
    """Cast every numeric column to the smallest type that fits. Scans ``df`` once if ``ranges`` is omitted."""
    columns = get_features(df)
    for col_range in compute_downcast_ranges(df) if ranges is None else ranges:
        columns[col_range.column_name] = (
            f"CAST({columns[col_range.column_name]} AS {col_range.narrow_type})"
        )
    return project(df, columns)


def get_numeric_row_bytes(df: DataFrame) -> int:
    """Return the uncompressed bytes per row of the integer and floating-point columns."""
    return sum(_BYTES_BY_TYPE.get(sql_type, 0) for _, sql_type in df.dtypes)
