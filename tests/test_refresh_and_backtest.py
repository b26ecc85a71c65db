"""The upload refresh of survival predictions and the quarterly rent backtest."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparktab.plans import listings, passengers, rent_models, survival_models, uploads


def test_refresh_predicts_exactly_the_unlabelled(spark, sf_tiny):
    got = {r["PassengerId"]: r for r in survival_models.survival_refresh(spark, sf_tiny).collect()}
    merged = uploads.manifest_upsert(spark, sf_tiny).filter("Survived IS NULL").collect()
    assert {k: r["source"] for k, r in got.items()} == {r["PassengerId"]: r["source"] for r in merged}
    assert {r["prediction"] for r in got.values()} <= {0, 1}
    before = {r[0] for r in passengers.clean_manifest(spark, sf_tiny).filter("Survived IS NULL").collect()}
    assert {k for k, r in got.items() if r["previous"] is not None} == before & set(got)


def _expected_quarters(path: str) -> dict:
    """Home counts and the error of predicting the mean, by pandas."""
    feed = pd.read_parquet(path, columns=["listing_id", "saleEstimate_ingestedAt", "received_at",
                                          "rentEstimate_currentPrice"])
    feed["quarter"] = feed["received_at"].dt.tz_localize(None).dt.to_period("Q")
    first = feed.groupby("listing_id")["quarter"].min()

    def log_rents(rows):
        latest = rows.sort_values("saleEstimate_ingestedAt").groupby("listing_id").tail(1).drop_duplicates("listing_id")
        return np.log1p(latest["rentEstimate_currentPrice"].dropna())

    out = {}
    for quarter in sorted(feed["quarter"].unique()):
        train = log_rents(feed[feed["quarter"] < quarter])
        test = log_rents(feed[(feed["quarter"] == quarter) & (feed["listing_id"].map(first) == quarter)])
        if len(train) and len(test):
            out[quarter.start_time.date()] = (len(train), len(test), np.sqrt(np.mean((test - train.mean()) ** 2)))
    return out


def test_backtest_counts_and_mean_error_match_pandas(spark, sf_tiny):
    got = rent_models.rent_backtest(spark, sf_tiny).collect()
    expected = _expected_quarters(os.path.join(sf_tiny, "property_listings.parquet"))
    assert [r["quarter_start"] for r in got] == list(expected)
    for r in got:
        n_train, n_test, error = expected[r["quarter_start"]]
        assert (r["n_train"], r["n_test"]) == (n_train, n_test) and r["baseline_rmse"] == pytest.approx(error)


def test_later_rows_and_repeated_deliveries_change_no_quarter(spark, sf_tiny):
    early = listings.raw_listings(spark, sf_tiny).filter(F.col("received_at") < "2023-10-01")
    late = listings.raw_listings(spark, sf_tiny).filter(F.col("received_at") < "2024-01-01")
    once = rent_models.backtest_by_quarter(early).collect()
    more = rent_models.backtest_by_quarter(late.unionByName(late)).collect()
    assert once and len(more) >= len(once)
    for a, b in zip(once, more):
        assert a[:3] == b[:3] and list(a[3:]) == pytest.approx(list(b[3:]), rel=1e-6)
