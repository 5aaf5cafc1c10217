"""Tests for numeric downcasting and the feature blocks stored with downcast types."""

import math

import pyarrow.parquet as pq
import pytest

from riskframe.operators.columns import get_features
from riskframe.operators.narrowing import downcast_numeric_columns, find_narrowest_type
from riskframe.operators.reshape import create_small_df
from riskframe.plans.blocks import application_features, installment_features
from riskframe.plans.matrices import block_sizes
from tests.support import rows


@pytest.mark.parametrize(
    ("least", "greatest", "integral", "expected"),
    [
        (-127, 126, True, "TINYINT"),
        (0, 127, True, "SMALLINT"),
        (-128, 0, True, "SMALLINT"),
        (0, 32767, True, "INT"),
        (0, 2**31 - 1, True, "BIGINT"),
        (None, None, True, "BIGINT"),
        (-1e38, 1e38, False, "FLOAT"),
        (-1e39, 0.0, False, "DOUBLE"),
        (0.0, math.inf, False, "DOUBLE"),
        (None, None, False, "DOUBLE"),
    ],
)
def test_type_bounds_are_exclusive(least, greatest, integral, expected):
    assert find_narrowest_type(least, greatest, integral) == expected


def test_downcast_preserves_rows_nulls_and_strings(spark):
    data = [(1, 0.5, math.inf, " a"), (300, None, 1.0, None)]
    df = downcast_numeric_columns(
        create_small_df(spark, data, "n BIGINT, x DOUBLE, y DOUBLE, t STRING")
    )
    assert df.dtypes == [
        ("n", "smallint"),
        ("x", "float"),
        ("y", "double"),
        ("t", "string"),
    ]
    assert rows(df) == data


def test_stored_application_block_is_downcast_and_has_expected_indicators(
    spark, rough_dir, tmp_path
):
    expected = dict(
        application_features(spark, rough_dir, str(tmp_path))
        .select("sk_id_curr", "indicators")
        .collect()
    )
    stored_df = spark.read.parquet(str(tmp_path / "application.parquet"))
    dtypes = dict(stored_df.dtypes)
    assert (dtypes["cnt_children"], dtypes["ext_source_2"], dtypes["payment_rate"]) == (
        "tinyint",
        "float",
        "double",
    )
    assert "string" not in dtypes.values()

    indicator_start = stored_df.columns.index("ext_sources_std") + 1
    names = list(get_features(stored_df))[indicator_start:]
    actual = {
        row[0]: [name for name, value in zip(names, row[indicator_start:]) if value]
        for row in stored_df.collect()
    }
    assert actual == expected


def test_block_sizes_match_data_before_and_after_downcast(spark, rough_dir, tmp_path):
    sizes = {row.block: row for row in block_sizes(spark, rough_dir).collect()}
    assert list(sizes) == ["application", "bureau", "previous", "installments"]
    original = installment_features(spark, rough_dir, str(tmp_path)).toArrow()
    stored = pq.read_table(tmp_path / "installments.parquet")
    original_bytes, stored_bytes = (
        len(table) * sum(field.type.byte_width for field in table.schema)
        for table in (original, stored)
    )
    assert sizes["installments"][1:] == pytest.approx(
        (
            *original.shape,
            original_bytes,
            stored_bytes,
            1 - stored_bytes / original_bytes,
        )
    )
