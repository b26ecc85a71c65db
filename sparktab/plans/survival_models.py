"""Survival classifiers: baselines, tree ensembles, tuning, the comparison study and scoring.

Every model is one ``Pipeline`` (optional feature engineering, preprocessing,
assembly, learner) fitted on training rows only, so no statistic ever sees a
test row.  Splits and folds come from seeded hashes of PassengerId.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators import clean as cleaning
from sparktab.operators import evaluate, models, preprocess
from sparktab.operators import split as splitting
from sparktab.operators.tuning import fit_boosted, grid_search, positive_f1
from sparktab.plans import passengers as P
from sparktab.plans import uploads
from sparktab.session import job_dir
from sparktab.sources.csv_io import csv_sink
from sparktab.sources.report import write_table

ID, TARGET = P.ID, P.TARGET
RAW_FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
DERIVED_NUMERIC = P.NUMERIC + ["FamilySize", "IsAlone"]
DERIVED_CATEGORICAL = P.CATEGORICAL + ["Title"]
NOT_FEATURES = [ID, TARGET, "split", "fold"]
SEED = P.SPLIT_SEED
FOREST_GRID = [{"n_trees": t, "max_depth": d, "min_split": s, "min_leaf": leaf}
               for t in (100, 200) for d in (None, 5, 10) for s in (2, 5) for leaf in (1, 2)]
BOOSTING_GRID = [{"n_trees": t, "max_depth": d, "learning_rate": r, "subsample": s}
                 for t in (100, 200) for d in (2, 3) for r in (0.05, 0.1) for s in (0.8, 1.0)]


def _preprocessing(numeric, categorical, drop_first: bool) -> list:
    return P.passenger_preprocessor(numeric, categorical, drop_first=drop_first).getStages()


def survival_pipeline(learner, derived: bool = False, drop_first: bool = False,
                      numeric_only: bool = False) -> Pipeline:
    """Feature engineering (optional), preprocessing, assembly and ``learner`` as one pipeline."""
    stages = []
    if derived:
        stages.append(preprocess.PassengerFeatures())
        numeric, categorical = DERIVED_NUMERIC, DERIVED_CATEGORICAL
    else:
        numeric, categorical = P.NUMERIC, P.CATEGORICAL
    if numeric_only:
        categorical = []
    stages += _preprocessing(numeric, categorical, drop_first)
    stages += [models.FeatureAssembler(excludeCols=NOT_FEATURES), learner]
    return Pipeline(stages=stages)


def model_input(df: DataFrame, derived: bool, numeric_only: bool = False) -> DataFrame:
    """The columns a survival pipeline reads: raw features, plus the name for titles."""
    features = P.NUMERIC if numeric_only else RAW_FEATURES
    cols = [ID, TARGET] + features + (["Name"] if derived else [])
    extra = [c for c in ("split", "fold") if c in df.columns]
    return df.select(*cols, *extra)


def split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, cleaned passengers with their stratified train/test assignment."""
    labelled = P.labelled(P.clean_manifest(spark, data_dir))
    assignment = splitting.stratified_split(labelled.select(ID, TARGET), ID, TARGET, 0.2, seed=SEED)
    return labelled.join(assignment.select(ID, "split"), ID)


def _predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(ID, TARGET, F.col("prediction").cast("int").alias("prediction"))


def _test_metrics(predictions: DataFrame) -> DataFrame:
    rows = predictions.select(F.col(TARGET).alias("actual"), F.col("prediction").cast("bigint").alias("predicted"))
    m = evaluate.classification_metrics(rows, [])
    return m.select(F.col("n").alias("n_test"), "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def _fit_and_score(spark, data_dir, pipeline: Pipeline, derived: bool, job: str, numeric_only: bool = False,
                   fit: Callable[[Pipeline, DataFrame], PipelineModel] = Pipeline.fit):
    data = models.spread_for_training(model_input(split_passengers(spark, data_dir), derived, numeric_only), ID).cache()
    model = fit(pipeline, data.filter(F.col("split") == "train"))
    preds = _predict(model, data.filter(F.col("split") == "test"))
    out = write_table(preds, f"{job_dir(spark, job)}/test_predictions")
    return model, out


def baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw features, preprocessing fitted on train, penalised logistic regression, test metrics."""
    pipe = survival_pipeline(models.PenalizedLogisticRegression(labelCol=TARGET, C=1.0, maxIter=1000))
    _, preds = _fit_and_score(spark, data_dir, pipe, False, "baseline_classifier")
    return _test_metrics(preds)


def derived_baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline with title group, family size and alone flag added, fitted on train, measured on test."""
    pipe = survival_pipeline(models.PenalizedLogisticRegression(labelCol=TARGET), derived=True)
    _, preds = _fit_and_score(spark, data_dir, pipe, True, "derived_baseline_classifier")
    return _test_metrics(preds)


def numeric_baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features only: train-fitted median imputation and scaling, logistic regression."""
    pipe = survival_pipeline(models.PenalizedLogisticRegression(labelCol=TARGET), numeric_only=True)
    _, preds = _fit_and_score(spark, data_dir, pipe, False, "numeric_baseline_classifier", numeric_only=True)
    return _test_metrics(preds)


def all_columns_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline on every column: each name, ticket and cabin of the train rows is a feature of its own."""
    numbers = ["PassengerNumber", *P.NUMERIC]
    texts = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
    data = split_passengers(spark, data_dir).withColumn("PassengerNumber", F.col(ID))
    data = models.spread_for_training(data.select(ID, TARGET, "split", *numbers, *texts), ID).cache()
    pipe = Pipeline(stages=[
        preprocess.MedianImputer(inputCols=numbers), preprocess.PopulationScaler(inputCols=numbers),
        preprocess.ModeImputer(inputCols=texts), *preprocess.sparse_indicators(texts),
        VectorAssembler(inputCols=[*numbers, *(f"{c}_values" for c in texts)], outputCol="features"),
        models.PenalizedLogisticRegression(labelCol=TARGET)])
    model = pipe.fit(data.filter(F.col("split") == "train"))
    preds = write_table(_predict(model, data.filter(F.col("split") == "test")),
                        f"{job_dir(spark, 'all_columns_classifier')}/test_predictions")
    data.unpersist()
    return _test_metrics(preds).withColumn("n_features", F.lit(model.stages[-1].numFeatures).cast("bigint"))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the penalised logistic model on the eight processed features."""
    frame, names = P.processed_frame(P.clean_manifest(spark, data_dir))
    rows = P.labelled(frame)
    assembled = models.FeatureAssembler(excludeCols=[ID, TARGET]).transform(rows)
    fitted = models.PenalizedLogisticRegression(labelCol=TARGET, C=1.0, maxIter=1000).fit(assembled)
    return spark.createDataFrame(models.coefficient_rows(fitted, names), "term string, coefficient double")


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    forest = models.forest_classifier(100, 10, 5, 1, seed=SEED, label=TARGET)
    pipe = survival_pipeline(forest, derived=True, drop_first=True)
    return _fit_and_score(spark, data_dir, pipe, True, "random_forest_classifier")[1]


def gradient_boosting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    boost = models.boosting_classifier(100, 3, 0.1, 1.0, seed=SEED, label=TARGET)
    pipe = survival_pipeline(boost, derived=True, drop_first=True)
    return _fit_and_score(spark, data_dir, pipe, True, "gradient_boosting_classifier",
                          fit=lambda pipeline, rows: fit_boosted(pipeline, rows, ID))[1]


def _train_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    data = split_passengers(spark, data_dir)
    train = data.filter(F.col("split") == "train")
    folds = splitting.stratified_kfold(train.select(ID, TARGET), ID, TARGET, k=5, seed=SEED)
    return model_input(train.join(folds.select(ID, "fold"), ID), derived=True)


def _forest_search(train: DataFrame):
    learner = models.forest_classifier(label=TARGET, seed=SEED)
    pipe = survival_pipeline(learner, derived=True, drop_first=True)

    def to_params(p):
        return {learner.numTrees: p["n_trees"], learner.maxDepth: models.tree_depth(p["max_depth"]),
                learner.minInstancesPerNode: models.min_instances(p["min_split"], p["min_leaf"])}

    return grid_search(pipe, FOREST_GRID, to_params, train, ID, "fold", 5, positive_f1(TARGET))


def _boosting_search(train: DataFrame):
    learner = models.boosting_classifier(label=TARGET, seed=SEED)
    pipe = survival_pipeline(learner, derived=True, drop_first=True)

    def to_params(p):
        return {learner.maxIter: p["n_trees"], learner.maxDepth: p["max_depth"],
                learner.stepSize: p["learning_rate"], learner.subsamplingRate: p["subsample"]}

    return grid_search(pipe, BOOSTING_GRID, to_params, train, ID, "fold", 5, positive_f1(TARGET))


def grid_search_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold F1 of every forest grid point; the best is refitted on all train rows and saved."""
    result = _forest_search(_train_with_folds(spark, data_dir))
    result.best_model.save(f"{job_dir(spark, 'grid_search_classifier')}/best_model")
    rows = [(p["n_trees"], p["max_depth"], p["min_split"], p["min_leaf"], float(s), i == result.best_index)
            for i, (p, s) in enumerate(zip(result.points, result.scores))]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, min_split int, min_leaf int, "
                                       "mean_f1 double, is_best boolean")


def tuned_boosting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold F1 of every boosting grid point; the best is refitted, saved and measured on test rows."""
    result = _boosting_search(_train_with_folds(spark, data_dir))
    result.best_model.save(f"{job_dir(spark, 'tuned_boosting_grid')}/best_model")
    test = split_passengers(spark, data_dir).filter(F.col("split") == "test")
    measured = _test_metrics(_predict(result.best_model, model_input(test, derived=True))).first()
    rows = [(p["n_trees"], p["max_depth"], p["learning_rate"], p["subsample"], float(score), i == result.best_index,
             *((measured["accuracy"], measured["f1"]) if i == result.best_index else (None, None)))
            for i, (p, score) in enumerate(zip(result.points, result.scores))]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, learning_rate double, subsample double, "
                                       "mean_f1 double, is_best boolean, test_accuracy double, test_f1 double")


def classifier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, derived-feature logistic, tuned forest and tuned boosting on the same test rows."""
    data = models.spread_for_training(split_passengers(spark, data_dir), ID).cache()
    test = data.filter(F.col("split") == "test")
    train = data.filter(F.col("split") == "train")
    folds = _train_with_folds(spark, data_dir).cache()

    def logistic(derived: bool):
        pipe = survival_pipeline(models.PenalizedLogisticRegression(labelCol=TARGET), derived=derived)
        return pipe.fit(model_input(train, derived)), derived, None

    def tuned(search):
        found = search(folds)
        return found.best_model, True, found.points[found.best_index]

    fits = {"baseline": lambda: logistic(False), "derived": lambda: logistic(True),
            "forest": lambda: tuned(_forest_search), "boosting": lambda: tuned(_boosting_search)}
    # Boosting is a long chain of small jobs; the other models are fitted in its shadow.
    with ThreadPool(len(fits)) as pool:
        fitted = dict(zip(fits, pool.map(lambda fit: fit(), fits.values(), chunksize=1)))
    folds.unpersist()
    frames = []
    for name, (model, derived, params) in fitted.items():
        m = _test_metrics(_predict(model, model_input(test, derived)))
        frames.append(m.select(F.lit(name).alias("model"), "accuracy", "f1",
                               F.lit(json.dumps(params) if params else None).cast("string").alias("best_params")))
    table = frames[0]
    for f in frames[1:]:
        table = table.unionByName(f)
    base = table.filter(F.col("model") == "baseline")
    out = evaluate.deltas(table, base, ["accuracy", "f1"]).select(
        "model", "accuracy", "f1", "accuracy_delta", "f1_delta", "best_params")
    folder = job_dir(spark, "classifier_study")
    result = write_table(out, f"{folder}/comparison")
    csv_sink(result, f"{folder}/comparison_csv")
    summary = result.filter(F.col("model") != "baseline").select(
        "model", "best_params", "accuracy_delta", "f1_delta")
    csv_sink(summary, f"{folder}/improvement_summary_csv")
    return result


def survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the derived-feature logistic pipeline on labelled rows; predict every unlabelled passenger."""
    return _predict_unlabelled(spark, P.clean_manifest(spark, data_dir), job_dir(spark, "survival_scoring"))


def survival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploads into the manifest, refit, and predict whoever has no label, beside the earlier prediction."""
    folder = job_dir(spark, "survival_refresh")
    typed_rows, rejected = uploads.parse_lines(uploads.raw_lines(spark, data_dir))
    write_table(rejected, f"{folder}/quarantine")
    merged = write_table(uploads.merge_uploads(P.raw_manifest(spark, data_dir), typed_rows), f"{folder}/manifest")
    current = _predict_unlabelled(spark, cleaning.manifest_clean(merged), f"{folder}/current")
    previous = _predict_unlabelled(spark, P.clean_manifest(spark, data_dir), f"{folder}/previous")
    out = (current.join(merged.select(ID, "source"), ID)
           .join(previous.select(ID, F.col("prediction").alias("previous")), ID, "left")
           .select(ID, "source", "prediction", "previous"))
    return write_table(out, f"{folder}/predictions")


def _predict_unlabelled(spark: SparkSession, clean: DataFrame, folder: str) -> DataFrame:
    """Fit on labelled passengers, save and reload the model, and write a prediction for each of the others."""
    pipe = survival_pipeline(models.PenalizedLogisticRegression(labelCol=TARGET), derived=True, drop_first=True)
    model = pipe.fit(model_input(P.labelled(clean), derived=True))
    model.save(f"{folder}/model")
    reloaded = PipelineModel.load(f"{folder}/model")
    unlabelled = model_input(clean.filter(F.col(TARGET).isNull()), derived=True)
    preds = reloaded.transform(unlabelled).select(ID, F.col("prediction").cast("int").alias("prediction"))
    return write_table(preds, f"{folder}/predictions")
