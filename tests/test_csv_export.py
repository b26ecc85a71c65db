"""Processed features written as CSV read back to exactly the same rows."""

from sparktab.plans import passengers


def test_features_csv_round_trip(spark, odd_dir):
    back = {r["PassengerId"]: tuple(r) for r in passengers.features_csv_export(spark, odd_dir).collect()}
    frame, _ = passengers.processed_frame(passengers.clean_manifest(spark, odd_dir))
    want = {r["PassengerId"]: tuple(r) for r in frame.collect()}
    assert back == want
    read_types = [(f.name, f.dataType) for f in passengers.features_csv_export(spark, odd_dir).schema.fields]
    assert read_types == [(f.name, f.dataType) for f in frame.schema.fields]
