"""Fold balance and sale history, against plain Python over the same rows."""

import pyarrow.parquet as pq

from sparktab.plans import listings, passengers


def test_folds_are_balanced(spark, sf_tiny):
    rows = passengers.fold_balance_report(spark, sf_tiny).collect()
    assert {(r.fold, r.Survived) for r in rows} == {(f, c) for f in range(5) for c in (0, 1)}
    for c in (0, 1):
        sizes = [r.n for r in rows if r.Survived == c]
        assert max(sizes) - min(sizes) <= 1 and min(sizes) > 0
        assert abs(next(r.overall_share for r in rows if r.Survived == c) - sum(sizes) / sum(r.n for r in rows)) < 1e-12
    assert all(abs(r.share * r.fold_rows - r.n) < 1e-9 for r in rows)


def test_sales_of_latest_snapshots(spark, sf_tiny):
    latest = {}
    for r in pq.read_table(f"{sf_tiny}/property_listings.parquet").to_pylist():
        if r["listing_id"] not in latest or r["saleEstimate_ingestedAt"] > latest[r["listing_id"]]["saleEstimate_ingestedAt"]:
            latest[r["listing_id"]] = r
    expected = sorted((i, k, s["price"], s["numericChange"], s["date"]) for i, r in latest.items()
                      for k, s in enumerate(r["history"] or [], 1) if s is not None)
    found = listings.listings_history_sales(spark, sf_tiny).collect()
    assert expected and sorted((r.listing_id, r.position, r.price, r.numeric_change, str(r.sale_date)) for r in found) == expected
