"""Normal-quantile plot of test residuals against a direct Python computation."""

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktab.plans import scores


def test_residual_qq_matches_python(spark, sf_small):
    res = scores.residuals(spark, sf_small).filter((F.col("split") == "test") & F.col("residual").isNotNull())
    by_run = {}
    for r in res.collect():
        by_run.setdefault(r["run_id"], []).append(r["residual"])
    got = {}
    for r in scores.residual_qq(spark, sf_small).collect():
        got.setdefault(r["run_id"], []).append(r)
    assert got.keys() == by_run.keys()
    nd = statistics.NormalDist()
    for run, values in by_run.items():
        values = sorted(values)
        n = len(values)
        last = 0.5 ** (1 / n)
        m = [1 - last if i == 1 else last if i == n else (i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
        theo = [nd.inv_cdf(p) for p in m]
        slope, intercept = np.polyfit(theo, values, 1)
        r = np.corrcoef(theo, values)[0, 1]
        rows = sorted(got[run], key=lambda x: x["i"])
        assert [x["i"] for x in rows] == list(range(1, n + 1))
        for x, t, v in zip(rows, theo, values):
            assert x["theoretical"] == pytest.approx(t, rel=1e-10, abs=1e-12)
            assert x["residual"] == v
        assert rows[0]["slope"] == pytest.approx(slope, rel=1e-8)
        assert rows[0]["intercept"] == pytest.approx(intercept, rel=1e-8, abs=1e-12)
        assert rows[0]["r"] == pytest.approx(r, rel=1e-8)
