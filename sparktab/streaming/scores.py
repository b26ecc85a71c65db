"""Streaming evaluation of prediction logs.

Of a subject that a run logged more than once, the log with the smallest
``score_id`` counts, in whatever order they arrive.  Checkpointed state holds
that log per run and subject, and every micro-batch appends the ones it
changed.  Reading merges them, joins the actual values (passenger labels, and
ln(1 + rent) of each home's latest snapshot) and evaluates every run and
split.  A batch that is written again after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktab.functions.scalar import log1p_target
from sparktab.operators import clean as cleaning
from sparktab.streaming.state import start_with_state_on_disk

SURVIVAL = "Survived"
RENT = "rentEstimate_currentPrice"


def actual_values(runs: DataFrame, manifest: DataFrame, listings: DataFrame) -> tuple[DataFrame, ...]:
    labels = cleaning.one_row_per_key(manifest.select("PassengerId", "Survived"), "PassengerId") \
        .select(F.col("PassengerId").alias("passenger_id"), F.col("Survived").cast("double").alias("_actual_p"))
    latest = cleaning.latest_snapshots(listings, "listing_id", "saleEstimate_ingestedAt",
                                       ["listing_id", "saleEstimate_ingestedAt", RENT], count_name=None)
    rents = latest.select("listing_id", log1p_target(RENT).alias("_actual_l"))
    targets = runs.select("run_id", "target")
    return targets, labels, rents


def first_logs(scores: DataFrame) -> DataFrame:
    """The log with the smallest ``score_id`` of every run and subject."""
    log = F.min_by(F.struct("split", "prediction"), "score_id")
    return (scores.groupBy("run_id", "passenger_id", "listing_id").agg(F.min("score_id").alias("score_id"), log.alias("_log"))
            .select("run_id", "passenger_id", "listing_id", "score_id", "_log.split", "_log.prediction"))


def scored_rows(scores: DataFrame, runs: DataFrame, manifest: DataFrame, listings: DataFrame) -> DataFrame:
    """(run_id, split, correct, sq_error, kind) of each subject with an actual value, by its first log."""
    targets, labels, rents = actual_values(runs, manifest, listings)
    rows = (first_logs(scores).join(targets, "run_id")
            .join(labels, "passenger_id", "left")
            .join(rents, "listing_id", "left"))
    is_cls = (F.col("target") == SURVIVAL) & F.col("passenger_id").isNotNull()
    is_reg = (F.col("target") == RENT) & F.col("listing_id").isNotNull()
    actual = F.when(is_cls, F.col("_actual_p")).when(is_reg, F.col("_actual_l"))
    ok = actual.isNotNull() & ~F.isnan("prediction")
    pred = F.col("prediction")
    return (rows.filter(ok & (is_cls | is_reg))
            .select("run_id", "split", is_cls.alias("_cls"),
                    F.when(is_cls, (F.floor(pred) == actual).cast("int")).alias("_correct"),
                    F.when(is_reg, (actual - pred) * (actual - pred)).alias("_sq")))


def run_metrics(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"), F.max("_cls").alias("_cls"), F.sum("_correct").alias("_correct"),
        F.sum("_sq").alias("_sse"))


def finish_metrics(state: DataFrame) -> DataFrame:
    return state.select("run_id", "split", "n",
                        F.when(F.col("_cls"), F.col("_correct") / F.col("n")).alias("accuracy"),
                        F.when(~F.col("_cls"), F.sqrt(F.col("_sse") / F.col("n"))).alias("rmse"))


def first_logs_stream(scores: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the first log of each run and subject to ``target``, again whenever an earlier one arrives."""
    logs = first_logs(scores)
    # An empty file makes the target readable before the first log arrives.
    scores.sparkSession.createDataFrame([], logs.schema).write.mode("append").parquet(target)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(target)

    writer = logs.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_on_disk(scores.sparkSession, writer)


def read_run_metrics(spark: SparkSession, target: str, runs: DataFrame, manifest: DataFrame,
                     listings: DataFrame) -> DataFrame:
    """Subjects counted and accuracy or root mean squared error of every run and split logged so far."""
    return finish_metrics(run_metrics(scored_rows(spark.read.parquet(target), runs, manifest, listings)))
