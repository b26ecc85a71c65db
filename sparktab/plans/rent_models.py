"""Rent regressors: least squares, forests and boosting in ln(1 + rent) units,
tuning on a bootstrap sample, importances, scoring and the whole study.

Preprocessing is fitted on training rows only (or on all homes with a rent,
for the jobs that say so) and applied to every other row unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.functions.scalar import seeded_hash, utc_day
from sparktab.operators import clean as cleaning
from sparktab.operators import evaluate, models, profile
from sparktab.operators import split as splitting
from sparktab.operators.clean import RENT_FEATURES
from sparktab.operators.ranking import exact_rank
from sparktab.operators.tuning import fit_forest, grid_search, r_squared
from sparktab.plans import listings as L
from sparktab.session import job_dir
from sparktab.sources.report import write_table

KEY = L.KEY
LABEL = "log_rent"
SEED = L.SPLIT_SEED
FOREST_GRID = [{"n_trees": t, "max_depth": d, "min_split": s} for t in (100, 200) for d in (10, 20) for s in (2, 5)]
NOT_FEATURES = [KEY, LABEL, "split", "fold", "draw", "rentEstimate_currentPrice"]
# The untuned forest grows its trees as deep as the learner allows.
FOREST_DEPTH = None


def rent_pipeline(learner) -> Pipeline:
    stages = L.rent_preprocessor().getStages()
    return Pipeline(stages=[*stages, models.FeatureAssembler(excludeCols=NOT_FEATURES), learner])


def _model_rows(frame: DataFrame) -> DataFrame:
    return L.with_log_target(frame).select(KEY, *RENT_FEATURES, LABEL)


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes with a rent, their features, log rent and 80/10/10 split."""
    frame = L.model_frame(spark, data_dir)
    splits = splitting.train_val_test_split(frame.select(KEY), KEY, seed=SEED)
    return _model_rows(frame).join(splits, KEY)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS coefficients of log rent on the ten preprocessed features."""
    frame = L.model_frame(spark, data_dir).cache()
    pre = L.fitted_rent_preprocessor(frame)
    rows = L.rent_features(pre, frame).filter(F.col(LABEL).isNotNull())
    assembled = models.FeatureAssembler(excludeCols=NOT_FEATURES).transform(rows)
    fitted = models.linear_regressor(label=LABEL).fit(assembled)
    return spark.createDataFrame(models.coefficient_rows(fitted, RENT_FEATURES), "term string, coefficient double")


def _utc_quarter(time: str) -> F.Column:
    """First day of the UTC calendar quarter, whatever the session's time zone."""
    return F.trunc(utc_day(time), "quarter")


def backtest_by_quarter(feed: DataFrame) -> DataFrame:
    """Fit the linear rent model on the feed before each quarter; measure it on homes first seen in that quarter.

    Quarters without a home to fit on or to predict have no row.  The quarters
    are walked one after another; each one's fit and measures run on the cluster.
    """
    rows = feed.select(KEY, L.VERSION, *RENT_FEATURES, L.RENT_TARGET, _utc_quarter("received_at").alias("_quarter"))
    rows = rows.filter(F.col("_quarter").isNotNull()).cache()
    firsts = rows.groupBy(KEY).agg(F.min("_quarter").alias("_first"))
    quarters = sorted(r["_quarter"] for r in rows.select("_quarter").distinct().collect())
    assembler = models.FeatureAssembler(excludeCols=NOT_FEATURES)
    report = []
    for quarter in quarters:
        known = _rented(rows.filter(F.col("_quarter") < F.lit(quarter))).cache()
        new = _rented(rows.filter(F.col("_quarter") == F.lit(quarter))
                      .join(firsts.filter(F.col("_first") == F.lit(quarter)), KEY, "left_semi"))
        n_train = known.count()
        if n_train:
            pre = L.fitted_rent_preprocessor(known)
            train = assembler.transform(L.rent_features(pre, known)).cache()
            model = models.linear_regressor(label=LABEL).fit(train)
            mean = train.agg(F.avg(LABEL)).first()[0]
            scored = model.transform(assembler.transform(L.rent_features(pre, new))).select(
                F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"), F.lit(mean).alias("mean"))
            both = scored.select(F.inline(F.array(
                F.struct(F.lit("model").alias("by"), "actual", "predicted"),
                F.struct(F.lit("mean").alias("by"), "actual", F.col("mean").alias("predicted")))))
            measured = {r["by"]: r for r in evaluate.regression_metrics(both, ["by"]).collect()}
            if measured:
                m = measured["model"]
                report.append((quarter, n_train, m["n"], m["rmse"], m["r2"], m["mae"], measured["mean"]["rmse"]))
            train.unpersist()
        known.unpersist()
    rows.unpersist()
    return feed.sparkSession.createDataFrame(report, "quarter_start date, n_train bigint, n_test bigint, rmse double, "
                                                     "r2 double, mae double, baseline_rmse double")


def _rented(rows: DataFrame) -> DataFrame:
    """Current homes of these rows whose log rent is known."""
    return L.with_log_target(cleaning.rent_model_frame(rows)).filter(F.col(LABEL).isNotNull()).drop(LABEL)


def rent_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the linear rent model would have predicted each quarter's new homes."""
    return backtest_by_quarter(L.raw_listings(spark, data_dir))


def _fit_candidate(data: DataFrame, learner, fit: Callable[[Pipeline, DataFrame], PipelineModel] = Pipeline.fit) -> PipelineModel:
    return fit(rent_pipeline(learner), data.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()))


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(KEY, "split", F.col(LABEL).alias("actual"),
                                        F.col("prediction").alias("predicted"))


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    data = models.spread_for_training(split_frame(spark, data_dir), KEY).cache()
    model = _fit_candidate(data, models.forest_regressor(100, FOREST_DEPTH, seed=SEED, label=LABEL), fit_forest)
    return _scored(model, data.filter(F.col("split").isin("validation", "test")))


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    data = models.spread_for_training(split_frame(spark, data_dir), KEY).cache()
    model = _fit_candidate(data, models.boosted_regressor(100, 0.1, 5, seed=SEED, label=LABEL))
    return _scored(model, data.filter(F.col("split").isin("validation", "test")))


def tuning_sample(feats: DataFrame) -> DataFrame:
    """Bootstrap draws of preprocessed homes with log rent and a fold per home.

    Folds are assigned to distinct homes (by a seeded hash rank), so copies of
    one home drawn several times always share a fold.
    """
    draws = splitting.bootstrap_sample(feats.select(KEY), KEY, 0.2, seed=SEED)
    homes = draws.select(KEY).distinct().withColumn("_h", seeded_hash(f"{SEED}:fold", KEY))
    ranked = exact_rank(homes, ["_h", KEY], rank_col="_r", hashed=True)
    folds = ranked.select(KEY, F.pmod(F.col("_r") - 1, F.lit(5)).cast("int").alias("fold"))
    return draws.join(folds, KEY).join(feats, KEY).filter(F.col(LABEL).isNotNull())


def _forest_search(sample: DataFrame, points: Sequence[dict] = FOREST_GRID):
    learner = models.forest_regressor(seed=SEED, label=LABEL)
    pipe = Pipeline(stages=[models.FeatureAssembler(excludeCols=NOT_FEATURES), learner])

    def to_params(p):
        return {learner.numTrees: p["n_trees"], learner.maxDepth: models.tree_depth(p["max_depth"]),
                learner.minInstancesPerNode: models.min_instances(p["min_split"], 1)}

    return grid_search(pipe, points, to_params, sample, KEY, "fold", 5, r_squared(LABEL))


def grid_search_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold R² of every forest grid point on the bootstrap sample; the best is refitted."""
    result = tuned_forest(spark, data_dir)
    result.best_model.save(f"{job_dir(spark, 'grid_search_regressor')}/best_model")
    rows = [(p["n_trees"], p["max_depth"], p["min_split"], float(s), i == result.best_index)
            for i, (p, s) in enumerate(zip(result.points, result.scores))]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, min_split int, mean_r2 double, is_best boolean")


def _importances(spark: SparkSession, model: PipelineModel, k: int = 15) -> DataFrame:
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = spark.createDataFrame(list(zip(RENT_FEATURES, [float(v) for v in values])),
                                 "feature string, importance double")
    # One row per feature: a bounded window.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return rows.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("rank", "feature", "importance")


def tuned_forest(spark: SparkSession, data_dir: str):
    """The forest search on a bootstrap sample of all homes with a rent."""
    frame = L.model_frame(spark, data_dir).cache()
    feats = L.rent_features(L.fitted_rent_preprocessor(frame), frame)
    result = _forest_search(tuning_sample(feats))
    frame.unpersist()
    return result


def train_forest_search(prepared: DataFrame, points: Sequence[dict] = FOREST_GRID):
    """The forest search on a sample of the train homes alone, so that the other splits measure it fairly."""
    train = prepared.filter(F.col("split") == "train").drop("split")
    return _forest_search(tuning_sample(train), points)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the tuned forest, ranked."""
    result = tuned_forest(spark, data_dir)
    return _importances(spark, result.best_model)


def rent_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log rent for every current home with the tuned forest; homes without a rent included."""
    frame = L.model_frame(spark, data_dir)
    result = tuned_forest(spark, data_dir)
    pre = L.fitted_rent_preprocessor(frame)
    homes = L.rent_features(pre, L.current_homes(spark, data_dir))
    preds = result.best_model.transform(homes).select(
        KEY, F.col("prediction").alias("predicted"), F.col(LABEL).isNotNull().alias("has_actual"))
    return write_table(preds, f"{job_dir(spark, 'rent_scoring')}/predictions")


def regression_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three candidates compared on validation rows, the tuned forest on all splits, diagnostics written."""
    folder = job_dir(spark, "regression_study")
    data = models.spread_for_training(split_frame(spark, data_dir), KEY).cache()
    train_rows = data.filter(F.col("split") == "train")
    pre = L.rent_preprocessor().fit(train_rows)
    prepared = pre.transform(data).select(KEY, "split", *[F.col(c).cast("double") for c in RENT_FEATURES], LABEL)
    checks = profile.validate_processed(prepared, data, KEY, LABEL, RENT_FEATURES).collect()
    failed = [r["check_name"] for r in checks if not r["passed"]]
    if failed:
        raise RuntimeError(f"preprocessing checks failed: {failed}")
    assembler = models.FeatureAssembler(excludeCols=NOT_FEATURES)
    learners = {"linear": models.linear_regressor(label=LABEL),
                "forest": models.forest_regressor(100, FOREST_DEPTH, seed=SEED, label=LABEL),
                "boosted": models.boosted_regressor(100, 0.1, 5, seed=SEED, label=LABEL)}
    fit_rows = prepared.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()).cache()
    scored = []
    for name, learner in learners.items():
        model = (fit_forest if name == "forest" else Pipeline.fit)(Pipeline(stages=[assembler, learner]), fit_rows)
        val = model.transform(prepared.filter(F.col("split") == "validation"))
        scored.append(val.select(F.lit(name).alias("model"), KEY, "split", F.col(LABEL).alias("actual"),
                                 F.col("prediction").alias("predicted")))
    tuned = train_forest_search(prepared)
    tuned_scores = tuned.best_model.transform(prepared).select(
        F.lit("forest_tuned").alias("model"), KEY, "split", F.col(LABEL).alias("actual"),
        F.col("prediction").alias("predicted"))
    scored.append(tuned_scores)
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    allp = allp.filter(F.col("actual").isNotNull())
    metrics = evaluate.regression_metrics(allp, ["model", "split"]).cache()
    best = evaluate.pick_best(metrics.filter((F.col("split") == "validation") & (F.col("model") != "forest_tuned")),
                              "r2", "model").select(F.col("model").alias("_best"))
    out = (metrics.join(F.broadcast(best), F.col("model") == F.col("_best"), "left")
           .select("model", "split", "n", "rmse", "r2", "mae", F.col("_best").isNotNull().alias("is_best_candidate")))
    result = write_table(out, f"{folder}/comparison")
    res = evaluate.residuals(tuned_scores.filter(F.col("split") == "test"), [KEY, "split"])
    write_table(res, f"{folder}/residuals")
    write_table(evaluate.top_errors(res, 20), f"{folder}/worst_errors")
    write_table(evaluate.error_stats(res, ["split"]), f"{folder}/error_stats")
    write_table(_importances(spark, tuned.best_model), f"{folder}/feature_importance")
    write_table(evaluate.residual_qq(res.withColumn("run", F.lit("forest_tuned")), ["run"]), f"{folder}/residual_qq")
    r2 = metrics.filter(F.col("model") == "forest_tuned").groupBy().pivot("split", ["train", "test"]).agg(F.first("r2"))
    gap = F.col("train") - F.col("test")
    write_table(r2.select(F.col("train").alias("train_r2"), F.col("test").alias("test_r2"), gap.alias("gap"),
                          F.when(gap < 0.05, "consistent").when(gap.isNotNull(), "potential overfitting")
                          .alias("verdict")), f"{folder}/overfit_check")
    return result
