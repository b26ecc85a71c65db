"""Learners and the stages around them.

The learners are MLlib's, configured to the documented objectives:

* logistic regression minimises the summed log-loss plus ||w||^2 / (2C); MLlib
  minimises the mean loss plus regParam ||w||^2 / 2, so regParam = 1 / (C n)
  with n the number of fitting rows, which is only known at fit time;
* trees take an explicit depth (an unlimited depth maps to MLlib's maximum of
  30) and a minimum split size becomes a minimum child size of ceil(split / 2).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

MAX_TREE_DEPTH = 30
DEFAULT_MAX_BINS = 32


def spread_for_training(df: DataFrame, key: str) -> DataFrame:
    """Lay rows out by ``key`` in ``spark.sql.shuffle.partitions`` sorted partitions.

    Bagging draws rows by partition and place.  With this layout a forest
    depends neither on the number of cores nor on rows that are filtered out
    before fitting.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key)


def _memory_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(float(text) / (1024 * 1024))


def tree_memory_mb() -> int:
    """Histogram memory per tree-building task, sized to the heap each task thread can use.

    MLlib's default of 256 MB per task suits large executors; a small local heap
    shared by many task threads gets a proportionally smaller budget.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        return 256
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap, slots = conf.get("spark.driver.memory", "1g"), spark.sparkContext.defaultParallelism
    else:
        heap, slots = conf.get("spark.executor.memory", "1g"), int(conf.get("spark.executor.cores", "1"))
    return int(max(64, min(256, _memory_mb(heap) / max(1, slots) / 4)))


def tree_depth(depth: int | None) -> int:
    """An unlimited depth becomes MLlib's deepest tree."""
    return MAX_TREE_DEPTH if depth is None else min(int(depth), MAX_TREE_DEPTH)


def min_instances(min_split: int = 2, min_leaf: int = 1) -> int:
    """Smallest child size that enforces both a minimum split size and a minimum leaf size."""
    return max(int(min_leaf), math.ceil(int(min_split) / 2))


class FeatureAssembler(Transformer, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Packs every numeric column except ``excludeCols`` into the feature vector.

    The columns are taken in table order at transform time, so the stage works
    after encoders whose output columns are only known once they are fitted.
    """

    excludeCols = Param(Params._dummy(), "excludeCols", "columns that are never features",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, excludeCols=None, featuresCol="features"):
        super().__init__()
        self._setDefault(excludeCols=[], featuresCol="features")
        self._set(**self._input_kwargs)

    def feature_names(self, df: DataFrame) -> list[str]:
        skip = set(self.getOrDefault(self.excludeCols)) | {self.getFeaturesCol()}
        names = []
        for f in df.schema.fields:
            if f.name in skip:
                continue
            if not isinstance(f.dataType, NumericType):
                raise TypeError(f"column {f.name!r} is not numeric; encode it before assembling")
            names.append(f.name)
        return names

    def _transform(self, df: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=self.feature_names(df), outputCol=self.getFeaturesCol(),
                               handleInvalid="error").transform(df)


class PenalizedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                                  DefaultParamsReadable, DefaultParamsWritable):
    """Binary logistic regression with summed log-loss and an L2 penalty ||w||^2 / (2C).

    The intercept is not penalised.  Fitting counts the rows to set MLlib's
    mean-loss penalty, then runs MLlib's L-BFGS solver to a tight tolerance.
    """

    C = Param(Params._dummy(), "C", "inverse penalty strength", typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "most solver iterations", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "solver tolerance", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", C=1.0,
                 maxIter=1000, tol=1e-10):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", C=1.0,
                         maxIter=1000, tol=1e-10)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        n = df.count()
        c = self.getOrDefault(self.C)
        lr = LogisticRegression(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                                predictionCol=self.getPredictionCol(), regParam=1.0 / (c * max(n, 1)),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                maxIter=self.getOrDefault(self.maxIter), tol=self.getOrDefault(self.tol),
                                family="binomial")
        return lr.fit(df)


def forest_classifier(n_trees: int = 100, max_depth: int | None = None, min_split: int = 2, min_leaf: int = 1,
                      seed: int = 123, label: str = "label", max_bins: int = DEFAULT_MAX_BINS) -> RandomForestClassifier:
    """Bagged Gini trees trying the square root of the feature count at each split."""
    return RandomForestClassifier(labelCol=label, numTrees=n_trees, maxDepth=tree_depth(max_depth),
                                  minInstancesPerNode=min_instances(min_split, min_leaf), impurity="gini",
                                  featureSubsetStrategy="sqrt", bootstrap=True, seed=seed, maxBins=max_bins,
                                  cacheNodeIds=True, maxMemoryInMB=tree_memory_mb())


def boosting_classifier(n_trees: int = 100, max_depth: int = 3, learning_rate: float = 0.1,
                        subsample: float = 1.0, min_split: int = 2, seed: int = 123, label: str = "label",
                        max_bins: int = DEFAULT_MAX_BINS) -> GBTClassifier:
    """Log-loss gradient boosting."""
    return GBTClassifier(labelCol=label, maxIter=n_trees, maxDepth=tree_depth(max_depth), stepSize=learning_rate,
                         subsamplingRate=subsample, minInstancesPerNode=min_instances(min_split, 1),
                         lossType="logistic", seed=seed, maxBins=max_bins, maxMemoryInMB=tree_memory_mb())


class LeastSquaresModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the prediction of a linear model to rows."""

    intercept_ = Param(Params._dummy(), "intercept_", "constant term", typeConverter=TypeConverters.toFloat)
    weights = Param(Params._dummy(), "weights", "one coefficient per feature", typeConverter=TypeConverters.toListFloat)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.intercept_)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights))

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = F.zip_with(vector_to_array(self.getFeaturesCol()), F.array(*map(F.lit, self.getOrDefault(self.weights))),
                           lambda x, w: x * w)
        return df.withColumn(self.getPredictionCol(), F.aggregate(terms, F.lit(self.intercept), lambda a, t: a + t))


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Ordinary least squares with an intercept; the smallest coefficients if several fit equally well.

    One aggregation collects the products of every two columns, a small matrix
    for any number of rows.  Its pseudo-inverse gives the solution of minimum
    norm, also for collinear columns or fewer rows than features.  Meant for
    up to some hundred features.
    """

    #: Directions with less than this share of the largest squared length count as collinear.
    CUT = 1e-12

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> LeastSquaresModel:
        first = df.select(self.getFeaturesCol()).first()
        if first is None:
            raise ValueError("no rows to fit")
        size = len(first[0]) + 1
        rows = df.select(F.concat(F.array(F.lit(1.0)), vector_to_array(self.getFeaturesCol())).alias("x"),
                         F.col(self.getLabelCol()).cast("double").alias("y"))
        upper = [(i, j) for i in range(size) for j in range(i, size)]
        sums = rows.agg(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in upper),
                        *(F.sum(F.col("x")[i] * F.col("y")) for i in range(size))).first()
        products = np.zeros((size, size))
        for (i, j), total in zip(upper, sums):
            products[i, j] = products[j, i] = total
        solved = np.linalg.pinv(products, rcond=self.CUT, hermitian=True) @ np.array(sums[len(upper):], float)
        model = LeastSquaresModel()._resetUid(self.uid)
        return self._copyValues(model)._set(intercept_=float(solved[0]), weights=solved[1:].tolist())


def linear_regressor(label: str = "label") -> LeastSquares:
    """Ordinary least squares with an intercept and no penalty."""
    return LeastSquares(labelCol=label)


def forest_regressor(n_trees: int = 100, max_depth: int | None = None, min_split: int = 2, seed: int = 42,
                     label: str = "label", max_bins: int = DEFAULT_MAX_BINS) -> RandomForestRegressor:
    """Bagged variance-reduction trees considering every feature at each split."""
    return RandomForestRegressor(labelCol=label, numTrees=n_trees, maxDepth=tree_depth(max_depth),
                                 minInstancesPerNode=min_instances(min_split, 1), featureSubsetStrategy="all",
                                 bootstrap=True, seed=seed, maxBins=max_bins, cacheNodeIds=True,
                                 maxMemoryInMB=tree_memory_mb())


def boosted_regressor(n_trees: int = 100, learning_rate: float = 0.1, max_depth: int = 5, seed: int = 42,
                      label: str = "label", max_bins: int = DEFAULT_MAX_BINS) -> GBTRegressor:
    """Squared-error gradient boosting."""
    return GBTRegressor(labelCol=label, maxIter=n_trees, stepSize=learning_rate, maxDepth=tree_depth(max_depth),
                        lossType="squared", seed=seed, maxBins=max_bins, maxMemoryInMB=tree_memory_mb())


def coefficient_rows(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted linear model, intercept first."""
    coefs = model.coefficients.toArray().tolist()
    return [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
