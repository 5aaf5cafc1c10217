"""Tests for category vocabularies, one-hot encoding and encoded column names."""

import pytest

from riskframe.errors import InvalidDataError
from riskframe.operators.columns import column_names, get_features
from riskframe.operators.encoding import (
    Vocabulary,
    collect_vocabulary,
    fit_vocabulary,
    one_hot_encode,
)
from riskframe.operators.reshape import create_small_df, union_with_source
from riskframe.plans.preparation import category_vocabulary
from riskframe.sources.schemas import BUREAU
from riskframe.sources.tables import read_table
from tests.rough_data import EDGE_CASE_CATEGORIES
from tests.support import rows


def make_categories_df(spark, *values):
    return create_small_df(spark, enumerate(values), "id INT, c STRING")


def test_indicators_are_sorted_with_missing_indicator_last(spark):
    df = make_categories_df(spark, "b", "a", None)
    encoded_df = one_hot_encode(df, fit_vocabulary(df))
    assert encoded_df.columns == ["id", "c_a", "c_b", "c_nan"]
    assert rows(encoded_df) == [(0, 0, 1, 0), (1, 1, 0, 0), (2, 0, 0, 1)]


def test_missing_indicator_is_added_without_nulls_unless_disabled(spark):
    df = make_categories_df(spark, "a", "a")
    vocabulary = fit_vocabulary(df)
    assert one_hot_encode(df, vocabulary).columns == ["id", "c_a", "c_nan"]
    assert one_hot_encode(df, vocabulary, with_missing=False).columns == ["id", "c_a"]


def test_unseen_category_sets_no_indicator_and_is_counted(spark):
    vocabulary = Vocabulary({"c": ["a"]})
    df = make_categories_df(spark, "a", "A", None)
    assert rows(one_hot_encode(df, vocabulary)) == [(0, 1, 0), (1, 0, 0), (2, 0, 1)]
    assert rows(df.selectExpr("id", vocabulary.unseen_count())) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_edge_case_category_names_survive_parquet_round_trip(spark, tmp_path):
    df = make_categories_df(spark, *EDGE_CASE_CATEGORIES)
    one_hot_encode(df, fit_vocabulary(df)).write.parquet(str(tmp_path / "encoded"))
    stored_df = spark.read.parquet(str(tmp_path / "encoded"))
    names = list(get_features(stored_df))
    assert names == [
        "id",
        *(f"c_{category}" for category in sorted(EDGE_CASE_CATEGORIES)),
        "c_nan",
    ]
    for row in stored_df.collect():
        assert [name for name, value in zip(names[1:], row[1:]) if value] == [
            f"c_{EDGE_CASE_CATEGORIES[row.id]}"
        ]


def test_column_names_are_sanitised_and_deduplicated_ignoring_case():
    assert column_names(["a b", "A.b", "a_b__2", "c"]) == [
        "a_b",
        "A_b__2",
        "a_b__2__2",
        "c",
    ]


def test_exceeding_max_categories_raises_instead_of_truncating(spark):
    with pytest.raises(InvalidDataError, match="c alone has 4"):
        fit_vocabulary(make_categories_df(spark, *"wxyz"), max_categories=3)


def test_category_colliding_with_missing_indicator_raises():
    with pytest.raises(InvalidDataError, match="c_nan"):
        Vocabulary({"c": ["nan"]}).indicators()


def test_saved_vocabulary_matches_fitted_vocabulary(spark, rough_dir, tmp_path):
    category_vocabulary(spark, rough_dir, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "vocabulary.parquet")).filter(
        f"source = '{BUREAU}'"
    )
    fitted_vocabulary = fit_vocabulary(read_table(spark, rough_dir, BUREAU))
    assert (
        collect_vocabulary(saved_df, fitted_vocabulary.categories) == fitted_vocabulary
    )


def test_union_preserves_strings_when_one_input_column_is_numeric(spark):
    union_df = union_with_source(
        {
            "full": make_categories_df(spark, "a"),
            "blank": create_small_df(spark, [(None,)], "c DOUBLE"),
        },
        "origin",
    )
    assert rows(union_df) == [("blank", None, None), ("full", 0, "a")]
