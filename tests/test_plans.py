"""Physical plans: no Python evaluation, pruned scans, no global window over a table."""


import pytest
from pyspark.sql import functions as F

from sparktab.operators.ranking import exact_rank
from sparktab.plans import listings, passengers, scores, uploads

JOBS = [(passengers.target_rate_by, "manifest"), (passengers.duplicate_count, "manifest"),
        (listings.rent_model_frame, "property_listings"), (listings.correlation_matrix, "property_listings"),
        (scores.regression_metrics, "model_scores"), (uploads.manifest_upsert, "manifest_lines"),
        (passengers.stratified_split, "manifest")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,table", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_no_python_evaluation(spark, sf_tiny, job, table):
    plan = _plan(job(spark, sf_tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_model_frame_scan_is_pruned(spark, sf_tiny):
    plan = _plan(listings.rent_model_frame(spark, sf_tiny))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "history" not in columns and "fullAddress" not in columns


def test_rank_window_is_partitioned_by_bucket(spark):
    df = spark.range(5000).withColumn("h", F.xxhash64("id")).withColumn("g", F.col("id") % 2)
    ranked = exact_rank(df, ["id"], ["g"], rank_col="r", rows_per_bucket=500)
    windows = [line for line in _plan(ranked).split("\n") if "row_number()" in line]
    assert windows and all("_bucket" in w for w in windows)
