"""Jobs over logged model scores: confusion counts, metrics, comparisons and diagnostics.

Scores are read from ``model_scores``; runs from ``model_runs``; actual labels
from ``manifest`` (survival) and the latest snapshot of each home in
``property_listings`` (rent, in ln(1 + rent) units).  A subject scored twice
by one run counts once, with its first logged score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.functions.scalar import log1p_target
from sparktab.operators import clean as cleaning
from sparktab.operators import evaluate
from sparktab.sources.tables import read_table

SURVIVAL = "Survived"
RENT = "rentEstimate_currentPrice"
TUNED_RENT_MODEL = "forest_tuned"
BASELINE_CLASSIFIER = "logistic_baseline"


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _scores_of(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    chosen = runs(spark, data_dir).filter(F.col("target") == target).select("run_id")
    return read_table(spark, data_dir, "model_scores").join(chosen, "run_id", "left_semi")


def survival_rows(spark: SparkSession, data_dir: str, keep_missing: bool = False) -> DataFrame:
    """(run_id, passenger_id, split, prediction, actual, predicted) of survival runs."""
    scores = evaluate.dedupe_scores(_scores_of(spark, data_dir, SURVIVAL), "passenger_id")
    actual = cleaning.one_row_per_key(
        read_table(spark, data_dir, "manifest").select("PassengerId", "Survived"), "PassengerId")
    rows = (scores.join(actual, scores["passenger_id"] == actual["PassengerId"], "left")
            .select("run_id", "passenger_id", "split", "prediction", F.col("Survived").alias("actual"),
                    F.when(~F.isnan("prediction"), F.col("prediction").cast("bigint")).alias("predicted")))
    if keep_missing:
        return rows
    return rows.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def rent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, listing_id, split, predicted, actual) of rent runs, missing actuals kept."""
    scores = evaluate.dedupe_scores(_scores_of(spark, data_dir, RENT), "listing_id")
    latest = cleaning.latest_snapshots(read_table(spark, data_dir, "property_listings"), "listing_id",
                                       "saleEstimate_ingestedAt",
                                       ["listing_id", "saleEstimate_ingestedAt", RENT], count_name=None)
    actual = latest.select("listing_id", log1p_target(RENT).alias("actual"))
    return (scores.join(actual, "listing_id", "left")
            .select("run_id", "listing_id", "split", F.col("prediction").alias("predicted"), "actual"))


def _complete(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("actual").isNotNull() & ~F.isnan("predicted"))


def _tuned_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return (runs(spark, data_dir)
            .filter((F.col("status") == "finished") & (F.col("target") == RENT)
                    & (F.col("model") == TUNED_RENT_MODEL))
            .agg(F.min("run_id").alias("run_id")).filter(F.col("run_id").isNotNull()))


# Shared SQL: de-duplicated scores with actual values.
SURVIVAL_ROWS_CTE = """
survival_rows AS (
  SELECT s.run_id, s.passenger_id, s.split, s.prediction, m.Survived AS actual,
         CASE WHEN isfinite(s.prediction) THEN CAST(s.prediction AS BIGINT) END AS predicted
  FROM (SELECT * FROM model_scores
        WHERE passenger_id IS NOT NULL AND run_id IN (SELECT run_id FROM model_runs WHERE target = 'Survived')
        QUALIFY row_number() OVER (PARTITION BY run_id, passenger_id ORDER BY score_id) = 1) s
  LEFT JOIN (SELECT DISTINCT PassengerId, Survived FROM manifest) m ON s.passenger_id = m.PassengerId
  WHERE m.Survived IS NOT NULL AND NOT (NOT isfinite(s.prediction) AND NOT isinf(s.prediction)))
"""

RENT_ROWS_CTE = """
latest AS (
  SELECT listing_id, rentEstimate_currentPrice AS rent FROM property_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY saleEstimate_ingestedAt DESC) = 1),
rent_rows AS (
  SELECT s.run_id, s.listing_id, s.split, s.prediction AS predicted,
         CASE WHEN l.rent > -1 AND NOT (NOT isfinite(l.rent) AND NOT isinf(l.rent)) THEN ln(1 + l.rent) END AS actual
  FROM (SELECT * FROM model_scores
        WHERE listing_id IS NOT NULL
          AND run_id IN (SELECT run_id FROM model_runs WHERE target = 'rentEstimate_currentPrice')
        QUALIFY row_number() OVER (PARTITION BY run_id, listing_id ORDER BY score_id) = 1) s
  LEFT JOIN latest l ON s.listing_id = l.listing_id),
complete AS (SELECT * FROM rent_rows WHERE actual IS NOT NULL AND NOT (NOT isfinite(predicted) AND NOT isinf(predicted))),
reg AS (
  SELECT run_id, split, count(*) AS n,
         sqrt(sum((actual - predicted) ^ 2) / count(*)) AS rmse,
         CASE WHEN sum((actual - a_mean) ^ 2) > 0 THEN 1 - sum((actual - predicted) ^ 2) / sum((actual - a_mean) ^ 2)
              WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2,
         avg(abs(actual - predicted)) AS mae
  FROM (SELECT *, avg(actual) OVER (PARTITION BY run_id, split) AS a_mean FROM complete)
  GROUP BY run_id, split),
tuned AS (SELECT min(run_id) AS run_id FROM model_runs
          WHERE status = 'finished' AND target = 'rentEstimate_currentPrice' AND model = 'forest_tuned')
"""

CLASS_METRICS_CTE = """
cls AS (
  SELECT run_id, split, count(*) AS n,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
  FROM survival_rows GROUP BY run_id, split),
clsm AS (
  SELECT *, (tp + tn) * 1.0 / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM cls)
"""


def _sql(*parts: str, body: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n" + body


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(survival_rows(spark, data_dir), ["run_id", "split"])


CONFUSION_MATRIX_SQL = _sql(SURVIVAL_ROWS_CTE, CLASS_METRICS_CTE, body="""
SELECT run_id, split, CAST(a AS BIGINT) AS actual, CAST(p AS BIGINT) AS predicted,
       CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS n
FROM cls, (SELECT unnest([0, 0, 1, 1]) AS a, unnest([0, 1, 0, 1]) AS p)
""")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_metrics(survival_rows(spark, data_dir), ["run_id", "split"]) \
        .select("run_id", "split", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


CLASSIFICATION_METRICS_SQL = _sql(SURVIVAL_ROWS_CTE, CLASS_METRICS_CTE, body="SELECT * FROM clsm")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.regression_metrics(_complete(rent_rows(spark, data_dir)), ["run_id", "split"])


REGRESSION_METRICS_SQL = _sql(RENT_ROWS_CTE, body="SELECT * FROM reg")


def _rents_as_of(scores: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``rent``, of the newest snapshot that had been received when a score was made, and ``later``, of the newest of all.

    Snapshots and scores of a home are sorted by time together, so each score
    reads what stands before it and no score meets every snapshot.
    """
    snapshot = F.struct(F.col("saleEstimate_ingestedAt").alias("at"), F.col(RENT).alias("rent"))
    known = listings.select("listing_id", F.col("received_at").alias("time"), snapshot.alias("snapshot"))
    asked = scores.select("listing_id", F.col("scored_at").alias("time"), F.struct("run_id", "split", "prediction").alias("score"))
    home = Window.partitionBy("listing_id")
    # At equal times a snapshot, which has no score, comes first.
    before = home.orderBy("time", F.col("score").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (known.unionByName(asked, allowMissingColumns=True)
            .select("listing_id", "score", F.max("snapshot").over(before)["rent"].alias("rent"),
                    F.max("snapshot").over(home)["rent"].alias("later"))
            .where("score IS NOT NULL").select("listing_id", "score.*", "rent", "later"))


def rent_evaluation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the rent runs against the rents known at scoring time, and how many rents were revised since."""
    scores = evaluate.dedupe_scores(_scores_of(spark, data_dir, RENT), "listing_id", payload=("split", "prediction", "scored_at"))
    scores = scores.where(~F.isnan("prediction"))
    rows = _rents_as_of(scores, read_table(spark, data_dir, "property_listings")).select(
        "run_id", "split", F.col("prediction").alias("predicted"), log1p_target("rent").alias("actual"),
        F.col("rent").eqNullSafe(F.col("later")).alias("same"))
    known = F.col("actual").isNotNull()
    counts = rows.groupBy("run_id", "split").agg(F.count_if(~known).alias("n_unknown"), F.count_if(known & ~F.col("same")).alias("n_revised"))
    metrics = evaluate.regression_metrics(rows.where(known), ["run_id", "split"])
    return counts.join(metrics, ["run_id", "split"], "left").select(
        "run_id", "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "n_unknown", "n_revised", "rmse", "r2", "mae")


RENT_EVALUATION_AS_OF_SQL = """
WITH scored AS (
  SELECT * FROM (SELECT * FROM model_scores
                 WHERE listing_id IS NOT NULL
                   AND run_id IN (SELECT run_id FROM model_runs WHERE target = 'rentEstimate_currentPrice')
                 QUALIFY row_number() OVER (PARTITION BY run_id, listing_id ORDER BY score_id) = 1)
  WHERE isfinite(prediction) OR isinf(prediction)),
known AS (
  SELECT s.run_id, s.split, s.listing_id, s.prediction, l.rentEstimate_currentPrice AS rent
  FROM scored s LEFT JOIN property_listings l ON l.listing_id = s.listing_id AND l.received_at <= s.scored_at
  QUALIFY row_number() OVER (PARTITION BY s.run_id, s.listing_id ORDER BY l.saleEstimate_ingestedAt DESC NULLS LAST) = 1),
newest AS (
  SELECT listing_id, rentEstimate_currentPrice AS later FROM property_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY saleEstimate_ingestedAt DESC) = 1),
valued AS (
  SELECT run_id, split, prediction, later, rent,
         CASE WHEN rent > -1 AND (isfinite(rent) OR isinf(rent)) THEN ln(1 + rent) END AS actual
  FROM known LEFT JOIN newest USING (listing_id)),
centred AS (SELECT *, avg(actual) OVER (PARTITION BY run_id, split) AS middle FROM valued)
SELECT run_id, split, count(actual) AS n, count(*) - count(actual) AS n_unknown,
       count(*) FILTER (WHERE actual IS NOT NULL AND rent IS DISTINCT FROM later) AS n_revised,
       sqrt(avg((actual - prediction) ^ 2)) AS rmse,
       CASE WHEN sum((actual - middle) ^ 2) > 0 THEN 1 - sum((actual - prediction) ^ 2) / sum((actual - middle) ^ 2)
            WHEN sum((actual - prediction) ^ 2) = 0 THEN 1.0 WHEN count(actual) > 0 THEN 0.0 END AS r2,
       avg(abs(actual - prediction)) AS mae
FROM centred GROUP BY run_id, split
"""


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _complete(rent_rows(spark, data_dir)).join(_tuned_run(spark, data_dir), "run_id", "left_semi")
    m = evaluate.regression_metrics(rows.filter(F.col("split").isin("train", "validation", "test")), ["split"])
    return m.select(F.col("split").alias("Dataset"), "n", F.col("rmse").alias("RMSE"),
                    F.col("r2").alias("R2"), F.col("mae").alias("MAE"))


METRICS_BY_SPLIT_SQL = _sql(RENT_ROWS_CTE, body="""
SELECT split AS Dataset, n, rmse AS RMSE, r2 AS R2, mae AS MAE FROM reg
WHERE run_id = (SELECT run_id FROM tuned) AND split IN ('train', 'validation', 'test')
""")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    finished = runs(spark, data_dir).filter(F.col("status") == "finished").select("run_id", "model", "target")
    cls = (evaluate.classification_metrics(survival_rows(spark, data_dir).filter(F.col("split") == "test"),
                                           ["run_id"]).select("run_id", "accuracy", "f1"))
    reg = (evaluate.regression_metrics(_complete(rent_rows(spark, data_dir)).filter(F.col("split") == "validation"),
                                       ["run_id"]).select("run_id", "rmse", "r2"))
    is_cls = F.col("target") == SURVIVAL
    is_reg = F.col("target") == RENT
    return (finished.join(cls, "run_id", "left").join(reg, "run_id", "left")
            .select("run_id", "model", "target",
                    F.when(is_cls, F.lit("test")).when(is_reg, F.lit("validation")).alias("eval_split"),
                    F.when(is_cls, F.col("accuracy")).alias("accuracy"), F.when(is_cls, F.col("f1")).alias("f1"),
                    F.when(is_reg, F.col("rmse")).alias("rmse"), F.when(is_reg, F.col("r2")).alias("r2")))


MODEL_COMPARISON_SQL = _sql(SURVIVAL_ROWS_CTE, CLASS_METRICS_CTE, RENT_ROWS_CTE, body="""
SELECT r.run_id, r.model, r.target,
       CASE WHEN r.target = 'Survived' THEN 'test' WHEN r.target = 'rentEstimate_currentPrice' THEN 'validation' END AS eval_split,
       CASE WHEN r.target = 'Survived' THEN c.accuracy END AS accuracy,
       CASE WHEN r.target = 'Survived' THEN c.f1 END AS f1,
       CASE WHEN r.target = 'rentEstimate_currentPrice' THEN g.rmse END AS rmse,
       CASE WHEN r.target = 'rentEstimate_currentPrice' THEN g.r2 END AS r2
FROM model_runs r
LEFT JOIN clsm c ON c.run_id = r.run_id AND c.split = 'test'
LEFT JOIN reg g ON g.run_id = r.run_id AND g.split = 'validation'
WHERE r.status = 'finished'
""")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = (runs(spark, data_dir)
             .filter((F.col("status") == "finished") & (F.col("target") == RENT) & ~F.col("model").endswith("_tuned"))
             .select("run_id", "model"))
    val = evaluate.regression_metrics(_complete(rent_rows(spark, data_dir)).filter(F.col("split") == "validation"),
                                      ["run_id"]).select("run_id", "r2")
    return evaluate.pick_best(cands.join(val, "run_id"), "r2", "run_id").select("run_id", "model", "r2")


BEST_MODEL_SQL = _sql(RENT_ROWS_CTE, body="""
SELECT r.run_id, r.model, g.r2 FROM model_runs r JOIN reg g ON g.run_id = r.run_id AND g.split = 'validation'
WHERE r.status = 'finished' AND r.target = 'rentEstimate_currentPrice' AND NOT ends_with(r.model, '_tuned')
  AND g.r2 IS NOT NULL
ORDER BY g.r2 DESC, r.run_id LIMIT 1
""")


def baseline_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    finished = (runs(spark, data_dir).filter((F.col("status") == "finished") & (F.col("target") == SURVIVAL))
                .select("run_id", "model"))
    test = evaluate.classification_metrics(survival_rows(spark, data_dir).filter(F.col("split") == "test"),
                                           ["run_id"]).select("run_id", "accuracy", "f1")
    metrics = finished.join(test, "run_id")
    baseline = metrics.filter(F.col("model") == BASELINE_CLASSIFIER).orderBy("run_id").limit(1)
    return evaluate.deltas(metrics, baseline, ["accuracy", "f1"]) \
        .select("run_id", "model", "accuracy", "f1", "accuracy_delta", "f1_delta")


BASELINE_DELTA_SQL = _sql(SURVIVAL_ROWS_CTE, CLASS_METRICS_CTE, body="""
, m AS (SELECT r.run_id, r.model, c.accuracy, c.f1 FROM model_runs r JOIN clsm c ON c.run_id = r.run_id AND c.split = 'test'
        WHERE r.status = 'finished' AND r.target = 'Survived'),
b AS (SELECT * FROM m WHERE model = 'logistic_baseline' ORDER BY run_id LIMIT 1)
SELECT m.run_id, m.model, m.accuracy, m.f1, m.accuracy - b.accuracy AS accuracy_delta, m.f1 - b.f1 AS f1_delta
FROM m LEFT JOIN b ON TRUE
""")


def overfit_check(spark: SparkSession, data_dir: str, max_gap: float = 0.05) -> DataFrame:
    tuned = _tuned_run(spark, data_dir)
    rows = _complete(rent_rows(spark, data_dir)).join(tuned, "run_id", "left_semi")
    m = evaluate.regression_metrics(rows.filter(F.col("split").isin("train", "test")), ["split"])
    wide = m.groupBy().pivot("split", ["train", "test"]).agg(F.first("r2"))
    gap = F.col("train") - F.col("test")
    return (tuned.crossJoin(wide)
            .select("run_id", F.col("train").alias("train_r2"), F.col("test").alias("test_r2"), gap.alias("gap"),
                    F.when(gap < max_gap, "consistent").when(gap.isNotNull(), "potential overfitting")
                    .alias("verdict")))


OVERFIT_CHECK_SQL = _sql(RENT_ROWS_CTE, body="""
, t AS (SELECT (SELECT run_id FROM tuned) AS run_id,
               (SELECT r2 FROM reg WHERE run_id = (SELECT run_id FROM tuned) AND split = 'train') AS train_r2,
               (SELECT r2 FROM reg WHERE run_id = (SELECT run_id FROM tuned) AND split = 'test') AS test_r2)
SELECT run_id, train_r2, test_r2, train_r2 - test_r2 AS gap,
       CASE WHEN train_r2 - test_r2 < 0.05 THEN 'consistent'
            WHEN train_r2 - test_r2 IS NOT NULL THEN 'potential overfitting' END AS verdict
FROM t WHERE run_id IS NOT NULL
""")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.residuals(rent_rows(spark, data_dir), ["run_id", "listing_id", "split"])


RESIDUALS_SQL = _sql(RENT_ROWS_CTE, body="""
SELECT run_id, listing_id, split, actual, predicted,
       CASE WHEN actual IS NOT NULL AND NOT (NOT isfinite(predicted) AND NOT isinf(predicted)) THEN actual - predicted END AS residual,
       CASE WHEN actual IS NOT NULL AND NOT (NOT isfinite(predicted) AND NOT isinf(predicted)) THEN abs(actual - predicted) END AS abs_error
FROM rent_rows
""")


def _tuned_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    res = residuals(spark, data_dir).join(_tuned_run(spark, data_dir), "run_id", "left_semi")
    return res.filter((F.col("split") == "test") & F.col("abs_error").isNotNull())


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    test = residuals(spark, data_dir).filter(F.col("split") == "test")
    return evaluate.residual_qq(test, ["run_id"])


def worst_errors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    top = evaluate.top_errors(_tuned_test_residuals(spark, data_dir), k=k)
    return top.select("position", "listing_id", "actual", "predicted", F.col("residual").alias("error"), "abs_error")


WORST_ERRORS_SQL = _sql(RENT_ROWS_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY abs(actual - predicted) DESC, listing_id) AS BIGINT) AS position,
       listing_id, actual, predicted, actual - predicted AS error, abs(actual - predicted) AS abs_error
FROM complete WHERE run_id = (SELECT run_id FROM tuned) AND split = 'test'
ORDER BY position LIMIT 20
""")


def error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_stats(residuals(spark, data_dir), ["run_id", "split"])


ERROR_STATS_SQL = _sql(RENT_ROWS_CTE, body="""
SELECT run_id, split, count(*) AS n, avg(e) AS mean_abs_error, quantile_cont(e, 0.5) AS median_abs_error,
       CASE WHEN count(*) >= 2 THEN stddev_samp(e) END AS std_abs_error, max(e) AS max_abs_error,
       quantile_cont(e, 0.95) AS p95_abs_error
FROM (SELECT run_id, split, abs(actual - predicted) AS e FROM complete) GROUP BY run_id, split
""")


def error_by_target_level(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return evaluate.error_by_level(_tuned_test_residuals(spark, data_dir), bins=bins)


ERROR_BY_TARGET_LEVEL_SQL = _sql(RENT_ROWS_CTE, body="""
, t AS (SELECT actual, abs(actual - predicted) AS e FROM complete
        WHERE run_id = (SELECT run_id FROM tuned) AND split = 'test'),
s AS (SELECT min(actual) AS lo, (max(actual) - min(actual)) / 20 AS w, quantile_cont(e, 0.5) AS med,
             quantile_cont(e, 0.95) AS p95 FROM t HAVING count(*) > 0),
b0 AS (SELECT t.*, s.lo, s.w, CASE WHEN s.w > 0 THEN least(greatest(floor((actual - s.lo) / s.w), 0), 19) ELSE 0 END AS b
       FROM t, s),
b AS (SELECT CAST(CASE WHEN w > 0 AND actual < lo + b * w AND b > 0 THEN b - 1
                       WHEN w > 0 AND actual >= lo + (b + 1) * w AND b < 19 THEN b + 1 ELSE b END AS INTEGER) AS bin, e
      FROM b0),
c AS (SELECT bin, count(*) AS n, avg(e) AS mean_abs_error, max(e) AS max_abs_error FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, s.lo + i * s.w AS bin_low, s.lo + (i + 1) * s.w AS bin_high,
       coalesce(c.n, 0) AS n, c.mean_abs_error, c.max_abs_error, s.med AS overall_median, s.p95 AS overall_p95
FROM s CROSS JOIN range(20) AS r(i) LEFT JOIN c ON c.bin = i
""")
