"""Splits, folds and samples (exact sizes, reproducible under repartitioning) and model invariants."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sparktab.operators import models, split
from sparktab.plans import listings, passengers, rent_models, survival_models


def _labelled(spark, zeros, ones):
    rows = [(i, 0) for i in range(zeros)] + [(zeros + i, 1) for i in range(ones)]
    return spark.createDataFrame(rows, "id bigint, y bigint")


def test_stratified_split_sizes(spark):
    df = _labelled(spark, 549, 342)
    out = split.stratified_split(df, "id", "y", 0.2, seed=123)
    counts = {(r["y"], r["split"]): r["count"] for r in out.groupBy("y", "split").count().collect()}
    assert counts == {(0, "test"): 110, (1, "test"): 69, (0, "train"): 439, (1, "train"): 273}


def test_split_does_not_depend_on_partitioning(spark):
    df = _labelled(spark, 549, 342)
    a = {r["id"]: r["split"] for r in split.stratified_split(df.repartition(1), "id", "y").collect()}
    b = {r["id"]: r["split"] for r in split.stratified_split(df.repartition(13), "id", "y").collect()}
    assert a == b


def test_three_way_split_sizes(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    out = {r["split"]: r["count"] for r in split.train_val_test_split(df, "k").groupBy("split").count().collect()}
    assert out == {"train": 80, "validation": 10, "test": 11}


def test_stratified_folds_balanced(spark):
    df = _labelled(spark, 439, 273)
    out = split.stratified_kfold(df, "id", "y", k=5)
    per = out.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in per if r["y"] == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    overall = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert max(overall) - min(overall) <= 1 and sum(overall) == 712


def test_kfold_contiguous(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    rows = sorted((r["k"], r["fold"]) for r in split.kfold(df, "k", 5).collect())
    folds = [f for _, f in rows]
    assert folds == sorted(folds)
    assert [folds.count(f) for f in range(5)] == [5, 5, 5, 4, 4]


def test_bootstrap_exact_and_reproducible(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r["draw"]: r["k"] for r in split.bootstrap_sample(df.repartition(3), "k", 0.2, seed=42).collect()}
    b = {r["draw"]: r["k"] for r in split.bootstrap_sample(df.repartition(11), "k", 0.2, seed=42).collect()}
    assert a == b and len(a) == 200 and sorted(a) == list(range(1, 201))
    assert len(set(a.values())) < 200


def test_real_split_laws(spark, sf_small):
    out = passengers.stratified_split(spark, sf_small)
    n = out.count()
    test = out.filter(F.col("split") == "test").count()
    assert test == math.ceil(0.2 * n) or test == math.ceil(n / 5)


def _newton_logistic(x, y, c=1.0):
    x1 = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(x1.shape[1])
    pen = np.eye(x1.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x1 @ w))
        grad = x1.T @ (p - y) + pen @ w
        hess = x1.T @ (x1 * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def test_logistic_coefficients_match_newton_solve(spark, sf_small):
    frame, names = passengers.processed_frame(passengers.clean_manifest(spark, sf_small))
    rows = passengers.labelled(frame).select(*names, "Survived").collect()
    x = np.array([[r[n] for n in names] for r in rows])
    y = np.array([r["Survived"] for r in rows], dtype=float)
    expected = _newton_logistic(x, y)
    got = {r["term"]: r["coefficient"] for r in survival_models.logistic_regression(spark, sf_small).collect()}
    for term, value in zip(["intercept"] + names, expected):
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6)


def test_least_squares_match_numpy(spark, sf_small):
    frame = listings.model_frame(spark, sf_small)
    pre = listings.fitted_rent_preprocessor(frame)
    rows = listings.rent_features(pre, frame).filter(F.col("log_rent").isNotNull()).collect()
    feats = listings.RENT_FEATURES
    x = np.hstack([np.ones((len(rows), 1)), np.array([[r[f] for f in feats] for r in rows])])
    y = np.array([r["log_rent"] for r in rows])
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in rent_models.linear_regression(spark, sf_small).collect()}
    for term, value in zip(["intercept"] + feats, expected):
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-8)


@pytest.mark.parametrize("n,ties", [(40, True), (4, False), (40, False)])
def test_least_squares_of_smallest_norm(spark, n, ties):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 6))
    if ties:
        x[:, 3], x[:, 4] = 3 * x[:, 0], 1.0
    y = x @ np.arange(6) + 5 + rng.normal(size=n)
    expected = np.linalg.lstsq(np.hstack([np.ones((n, 1)), x]), y, rcond=1e-9)[0]
    table = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])
    model = models.linear_regressor().fit(table)
    assert [model.intercept, *model.coefficients] == pytest.approx(expected, abs=1e-7)
    predicted = [r.prediction for r in model.transform(table).collect()]
    assert predicted == pytest.approx(expected[0] + x @ expected[1:], abs=1e-7)


def test_baseline_beats_majority(spark, sf_small):
    m = survival_models.baseline_classifier(spark, sf_small).first()
    assert m["tp"] + m["fp"] + m["fn"] + m["tn"] == m["n_test"]
    majority = max(m["tn"] + m["fp"], m["tp"] + m["fn"]) / m["n_test"]
    assert m["accuracy"] > majority


def test_forest_regressor_beats_train_mean(spark, sf_small):
    preds = rent_models.random_forest_regressor(spark, sf_small)
    val = preds.filter(F.col("split") == "validation").collect()
    actual = np.array([r["actual"] for r in val])
    pred = np.array([r["predicted"] for r in val])
    r2 = 1 - np.sum((actual - pred) ** 2) / np.sum((actual - actual.mean()) ** 2)
    assert r2 > 0


def test_min_split_maps_to_child_size():
    assert models.min_instances(2, 1) == 1
    assert models.min_instances(5, 1) == 3
    assert models.min_instances(2, 2) == 2
    assert models.tree_depth(None) == 30


def test_saved_preprocessing_gives_same_output(spark, sf_small, tmp_path):
    from pyspark.ml import PipelineModel
    frame = listings.model_frame(spark, sf_small)
    model = listings.fitted_rent_preprocessor(frame)
    model.save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = sorted(tuple(r) for r in listings.rent_features(model, frame).collect())
    b = sorted(tuple(r) for r in listings.rent_features(again, frame).collect())
    assert a == b
