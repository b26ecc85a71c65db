"""Exact quantiles against NumPy, on values made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktab.operators import profile
from sparktab.operators.quantiles import aggregate_with_quantiles

PROBS = [0.0, 0.25, 0.5, 0.95, 1.0]


def _columns(group: int, n: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(group)
    return {"smooth": rng.normal(size=n), "steps": rng.integers(0, 4, n).astype(float),
            "one_value": np.where(rng.random(n) < 0.6, 7.0, rng.exponential(size=n))}


@pytest.mark.parametrize("sketch_accuracy", [200, 10_000])
def test_quantiles_equal_numpy_in_every_group(spark, sketch_accuracy):
    groups = {1: _columns(1, 9000), 2: _columns(2, 1234), None: _columns(3, 3), 4: _columns(4, 1)}
    rows = [(g, *map(float, values)) for g, cols in groups.items() for values in zip(*cols.values())]
    df = spark.createDataFrame([*rows, (5, None, None, None)], "g int, smooth double, steps double, one_value double")
    got = aggregate_with_quantiles(df, ["g"], [F.count(F.lit(1)).alias("n")], [F.col(c) for c in groups[1]], PROBS,
                                   sketch_accuracy=sketch_accuracy).collect()
    assert {r["g"]: r["n"] for r in got} == {1: 9000, 2: 1234, None: 3, 4: 1, 5: 1}
    for row in got:
        for i, name in enumerate(groups[1]):
            if row["g"] == 5:
                assert row[f"_q{i}"] is None
            else:
                assert row[f"_q{i}"] == pytest.approx(np.quantile(groups[row["g"]][name], PROBS), rel=1e-12)


def test_only_values_near_the_wanted_positions_are_ranked(spark):
    df = spark.range(100_000).select(F.col("id").cast("double").alias("x"))
    row = aggregate_with_quantiles(df, [], [F.max("x").alias("top")], [F.col("x")], [0.5], sketch_accuracy=1000).first()
    assert row["_q0"] == [49999.5] and row["top"] == 99999.0


def test_empty_table_has_one_row_without_quantiles(spark):
    df = spark.createDataFrame([], "x double")
    row = profile.describe_numeric(df, ["x"]).first()
    assert row["count"] == 0 and row["p50"] is None


def test_no_exact_percentile_buffer_in_the_plan(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("x"))
    plan = profile.describe_numeric(df, ["x"])._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(" not in plan and "median(" not in plan
