"""Column helpers on small tables built here (values are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from sparktab.operators import columns


def test_resolve_columns_ignores_case_and_spaces(spark):
    df = spark.createDataFrame([(1, 2.0)], "` survived ` bigint, `a.b` double")
    out = columns.resolve_columns(df, ["Survived", "a.b"])
    assert out.columns == ["Survived", "a.b"] and out.first()["Survived"] == 1
    with pytest.raises(KeyError):
        columns.find_column(df, "missing")


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("1.0",), (" 1.5 ",), ("x",)], "v string")
    got = [r["v"] for r in columns.coerce_numeric(df, ["v"]).collect()]
    assert got == [1.0, 1.5, None]
    ints = [r["v"] for r in columns.coerce_numeric(df, ["v"], integer=["v"]).collect()]
    assert ints == [1, 1, None]


def test_drop_missing_and_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "k bigint, v double")
    assert [r["k"] for r in columns.drop_missing(df, ["v"]).collect()] == [1]
    assert {r["v"] for r in columns.fill_constant(df, {"v": 0.0}).collect()} == {1.0, 0.0}


def test_filter_null_compares_false(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None)], "k bigint, v double")
    assert columns.filter_rows(df, "NOT (v > 3)").count() == 0
    assert columns.filter_rows(df, F.col("v") > 3).count() == 1


def test_sort_top_k_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0), (3, 3.0), (4, 1.0)], "k bigint, v double")
    assert [r["k"] for r in columns.sort_top_k(df, "v", "k", k=3).collect()] == [2, 3, 4]
    assert [r["k"] for r in columns.head(df, "k", 2).collect()] == [1, 2]


def test_rename_and_drop_ignore_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    assert columns.rename_columns(df, {"a": "x", "zz": "y"}).columns == ["x", "b"]
    assert columns.drop_columns(df, ["b", "zz"]).columns == ["a"]
