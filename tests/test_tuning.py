import numpy as np
import pytest
from pyspark.sql import functions as F
from sparktab.operators.preprocess import OneHotIndicators


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(300).select(
        "id",
        (F.col("id") % 3).cast("int").alias("fold"), (F.col("id") * 37 % 101).cast("double").alias("x"),
        (F.col("id") * 53 % 89).cast("double").alias("y"),
        ((F.col("id") * 37 % 101 + F.col("id") * 53 % 89 > 90) != (F.col("id") % 7 == 0)).cast("double").alias("label")
    ).coalesce(1).cache()


def test_categories_that_differ_only_in_case(spark):
    df = spark.createDataFrame([("Mr",), ("mr",), ("MR",), ("Dr",)], "title string")
    model = OneHotIndicators(inputCols=["title"]).fit(df)
    assert model.output_names() == ["title_Dr", "title_MR", "title_Mr_2", "title_mr_3"]
    assert [tuple(r) for r in model.transform(df).collect()] == [(0, 0, 1, 0), (0, 0, 0, 1), (0, 1, 0, 0), (1, 0, 0, 0)]
