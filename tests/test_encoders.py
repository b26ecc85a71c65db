"""Encoders with wide vocabularies; the values are made up here."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from sparktab.operators import preprocess
from sparktab.plans import survival_models


def test_ordinal_codes_of_more_than_100_000_values(spark):
    n = 100_001
    df = spark.range(n).select("id", F.format_string("v%06d", "id").alias("c"))
    model = preprocess.OrdinalCodes(inputCols=["c"]).fit(df)
    assert model.transform(df).filter(F.col("c") != F.col("id")).count() == 0
    unseen = spark.createDataFrame([("v",), (None,), ("V000001",)], "c string")
    assert [r["c"] for r in model.transform(unseen).collect()] == [-1.0, -1.0, -1.0]


def test_sparse_indicators_keep_case_apart_and_ignore_unseen_values(spark):
    df = spark.createDataFrame([("Mr",), ("mr",), ("",), ("Mr",)], "t string")
    model = Pipeline(stages=preprocess.sparse_indicators(["t"])).fit(df)
    rows = model.transform(spark.createDataFrame([("Mr",), ("mr",), ("",), ("MR",)], "t string")).collect()
    vectors = [r["t_values"].toArray().tolist() for r in rows]
    assert sorted(vectors[:3]) == [[0, 0, 1], [0, 1, 0], [1, 0, 0]] and vectors[3] == [0, 0, 0]


def test_mode_ties_go_to_the_smallest_value_of_the_columns_type(spark):
    df = spark.createDataFrame([(10, "b"), (9, "a"), (10, "a"), (9, "b"), (None, None), (None, None), (None, None)],
                               "n int, t string")
    last = preprocess.ModeImputer(inputCols=["n", "t"]).fit(df).transform(df).filter("t = 'a' AND n = 9").count()
    assert last == 4


def test_every_train_value_is_a_feature(spark, sf_tiny):
    row = survival_models.all_columns_classifier(spark, sf_tiny).first()
    split = survival_models.split_passengers(spark, sf_tiny)
    train = split.filter("split = 'train'")
    values = train.agg(*[F.count_distinct(c) for c in ("Name", "Sex", "Ticket", "Cabin", "Embarked")]).first()
    assert row["n_features"] == 6 + sum(values)
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"] == split.count() - train.count()
