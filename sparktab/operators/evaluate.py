"""Evaluation and error diagnostics over any table of actual and predicted values.

Metrics are single grouped aggregations (map-side partial aggregation), so
a run or split with a very large share of the rows never concentrates its
rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.functions.scalar import equal_width_bin, normal_quantile, safe_ratio
from sparktab.operators.histograms import bin_grid
from sparktab.operators.profile import _long_form
from sparktab.operators.quantiles import aggregate_with_quantiles
from sparktab.operators.ranking import exact_rank


def dedupe_scores(scores: DataFrame, subject: str, run_col: str = "run_id",
                  order_col: str = "score_id", payload: Sequence[str] = ("split", "prediction")) -> DataFrame:
    """One score per (run, subject): the one logged first (smallest ``order_col``)."""
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in payload])).alias("_s")
    return (scores.filter(F.col(subject).isNotNull())
            .groupBy(run_col, subject).agg(first)
            .select(run_col, subject, *[F.col("_s")[c].alias(c) for c in payload]))


def confusion_counts(rows: DataFrame, by: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """tp, fp, fn, tn and n per group in one aggregation."""
    a, p = F.col(actual), F.col(predicted)
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 0) & (p == 0)).alias("tn"))


def confusion_matrix(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group and (actual, predicted) cell in {0,1}², empty cells 0."""
    counts = confusion_counts(rows, by)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    structs = [F.struct(F.lit(a).cast("bigint").alias("actual"), F.lit(p).cast("bigint").alias("predicted"),
                        F.col(c).alias("n")) for a, p, c in cells]
    return counts.select(*by, F.inline(F.array(*structs)))


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1; 0 when a denominator is 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns({
        "accuracy": safe_ratio(tp + tn, F.col("n")),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    })


def classification_metrics(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_classification_metrics(confusion_counts(rows, by))


def regression_metrics(rows: DataFrame, by: Sequence[str], actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """n, RMSE, R² and MAE per group; R² is 1 - SSE/SST with the constant-target rule."""
    err = F.col(actual) - F.col(predicted)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(actual)).alias("_var"))
    sst = F.col("_var") * F.col("n")
    r2 = (F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst)
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*by, "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), r2.alias("r2"), "mae")


def residuals(rows: DataFrame, keep: Sequence[str], actual: str = "actual",
              predicted: str = "predicted") -> DataFrame:
    """actual - predicted and its absolute value; NULL when either side is missing or NaN."""
    ok = F.col(actual).isNotNull() & ~F.isnan(F.col(actual)) & ~F.isnan(F.col(predicted))
    res = F.when(ok, F.col(actual) - F.col(predicted))
    return rows.select(*keep, actual, predicted, res.alias("residual"), F.abs(res).alias("abs_error"))


def error_stats(res: DataFrame, by: Sequence[str], col: str = "abs_error",
                accuracy: int | None = None) -> DataFrame:
    """n, mean, median, sample std (NULL for one value), max and 95th percentile."""
    v = F.col(col)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean_abs_error"), F.stddev_samp(v).alias("_std"),
            F.max(v).alias("max_abs_error")]
    agg = aggregate_with_quantiles(res.filter(v.isNotNull()), by, aggs, [v], [0.5, 0.95], accuracy)
    return agg.select(*by, "n", "mean_abs_error", F.col("_q0")[0].alias("median_abs_error"),
                      F.when(F.col("n") >= 2, F.col("_std")).alias("std_abs_error"), "max_abs_error",
                      F.col("_q0")[1].alias("p95_abs_error"))


def residual_qq(res: DataFrame, by: Sequence[str], col: str = "residual", tie: str = "listing_id") -> DataFrame:
    """Ordered residuals against Filliben normal quantiles, with the least-squares line.

    Ranks come from the distributed exact rank, so a large run is not sorted in one task.
    """
    vals = res.filter(F.col(col).isNotNull()).select(*by, col, tie).cache()
    counts = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = exact_rank(vals, [col, tie], by, rank_col="i")
    n = F.col("_n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (F.when(F.col("i") == F.col("_n"), last).when(F.col("i") == 1, F.lit(1.0) - last)
         .otherwise((F.col("i") - F.lit(0.3175)) / (n + F.lit(0.365))))
    points = (ranked.join(counts, list(by))
              .select(*by, "i", normal_quantile(m).alias("theoretical"), F.col(col).alias("residual")))
    line = points.groupBy(*by).agg(F.regr_slope("residual", "theoretical").alias("slope"),
                                   F.regr_intercept("residual", "theoretical").alias("intercept"),
                                   F.corr("residual", "theoretical").alias("r"))
    return points.join(line, list(by)).select(*by, "i", "theoretical", "residual", "slope", "intercept", "r")


def top_errors(res: DataFrame, k: int = 20, col: str = "abs_error", tie: str = "listing_id") -> DataFrame:
    """The ``k`` largest errors (ties by ``tie``) with their position."""
    order = [F.col(col).desc(), F.col(tie).asc()]
    top = res.filter(F.col(col).isNotNull()).orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def error_by_level(res: DataFrame, bins: int = 20, level: str = "actual", col: str = "abs_error",
                   accuracy: int | None = None) -> DataFrame:
    """Error per equal-width bin of ``level`` (empty bins kept) beside the overall median and p95."""
    rows = res.filter(F.col(col).isNotNull() & F.col(level).isNotNull())
    stats = aggregate_with_quantiles(rows, [], [F.min(level).alias("lo"), F.max(level).alias("hi")], [F.col(col)],
                                     [0.5, 0.95], accuracy)
    stats = stats.filter(F.col("lo").isNotNull()).select(
        F.lit(1).alias("_k"), "lo", ((F.col("hi") - F.col("lo")) / bins).alias("width"),
        F.col("_q0")[0].alias("overall_median"), F.col("_q0")[1].alias("overall_p95"))
    b = F.when(F.col("width") > 0, equal_width_bin(level, "lo", "width", bins)).otherwise(F.lit(0))
    counts = (rows.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
              .groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean_abs_error"),
                   F.max(col).alias("max_abs_error")))
    grid = bin_grid(stats, ["_k", "overall_median", "overall_p95"], bins)
    return (grid.join(counts, "bin", "left")
            .select("bin", "bin_low", "bin_high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean_abs_error", "max_abs_error", "overall_median", "overall_p95"))


def pick_best(metrics: DataFrame, metric: str, tie: str) -> DataFrame:
    """The row with the highest non-NULL ``metric``; ties to the smallest ``tie``."""
    return metrics.filter(F.col(metric).isNotNull() & ~F.isnan(metric)).orderBy(
        F.col(metric).desc(), F.col(tie).asc()).limit(1)


def deltas(metrics: DataFrame, baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row's metrics minus the single baseline row's; NULL differences without a baseline."""
    base = baseline.select(*[F.col(c).alias(f"_base_{c}") for c in columns]).limit(1)
    joined = metrics.join(F.broadcast(base), F.lit(True), "left")
    return joined.select(*metrics.columns, *[(F.col(c) - F.col(f"_base_{c}")).alias(f"{c}_delta") for c in columns])


def long_metrics(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    return _long_form(wide, [[("metric", F.lit(n)), ("value", F.col(n).cast("double"))] for n in names])
