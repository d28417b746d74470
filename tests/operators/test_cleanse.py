"""Test that renames and computed columns are applied sequentially, in config order."""

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows
from tierworks import ConfigError, SilverSpec
from tierworks.operators.cleanse import cleanse, compute_columns


@pytest.fixture
def cleansed(frame):
    df = frame("ID int, a string, b string", (1, " x ", "y"))
    return lambda **spec_kwargs: cleanse(
        df, SilverSpec("log", "target", ["id"], **spec_kwargs)
    )


def test_renames_ignore_case_skip_missing_columns_and_chain(cleansed):
    renamed_df = cleansed(renames={"id": "id", "absent": "z", "A": "c", "c": "d"})
    assert renamed_df.columns == ["id", "d", "b", "silver_processed_timestamp"]


def test_rejects_renames_that_produce_duplicate_columns(cleansed):
    with pytest.raises(ConfigError, match="more than one output column is named c"):
        cleansed(renames={"a": "b", "b": "c"})


def test_transformations_resolve_columns_after_renames(cleansed):
    assert_rows(
        cleansed(renames={"a": "c"}, transformations={"c": "trim(c)"}).select("c"),
        ("x",),
    )
    with pytest.raises(AnalysisException):
        cleansed(renames={"a": "c"}, transformations={"d": "trim(a)"})


def test_columns_are_dropped_after_transformations(cleansed):
    df = cleansed(
        transformations={"c": "upper(b)"},
        drop_columns=["B"],
        processed_column="seen_at",
    )
    assert df.columns == ["ID", "a", "c", "seen_at"]


def test_expressions_are_evaluated_in_order(frame):
    expressions = {
        "old": "n",
        "N": "n + 1",
        "doubled": "n * 2",
        "m": "m + doubled",
        "total": "`m` + old",
    }
    assert_rows(
        compute_columns(frame("n int, m int", (1, 10)), expressions), (2, 14, 1, 4, 15)
    )


def test_expression_can_be_unquoted_column_name_with_special_characters(frame):
    df = frame("`unit price` int, `a.b` int", (1, 2))
    assert_rows(
        compute_columns(df, {"price": "unit price", "c.d": "a.b"}), (1, 2, 1, 2)
    )


def test_expressions_can_call_registered_functions(spark, frame):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION with_tax(net INT) RETURNS INT RETURN net * 2"
    )
    assert_rows(
        compute_columns(frame("net int", (4,)), {"gross": "with_tax(net)"}), (4, 8)
    )
