"""Streaming evaluation of prediction logs; the logs are made up here."""

import datetime

from sparktab.streaming import scores

LOGS = "score_id long, run_id long, passenger_id long, listing_id string, split string, prediction double"


def test_the_smallest_id_counts_whenever_it_arrives(spark, tmp_path):
    runs = spark.createDataFrame([(1, "Survived"), (2, "rentEstimate_currentPrice")], "run_id long, target string")
    manifest = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "PassengerId long, Survived int")
    listings = spark.createDataFrame([("a", datetime.datetime(2024, 1, 1), 0.0)],
                                     "listing_id string, saleEstimate_ingestedAt timestamp, rentEstimate_currentPrice double")
    landing, target, checkpoint = (str(tmp_path / x) for x in ("landing", "target", "checkpoint"))

    def arrive(rows):
        spark.createDataFrame(rows, LOGS).coalesce(1).write.mode("append").parquet(landing)
        scores.first_logs_stream(spark.readStream.schema(LOGS).parquet(landing), target, checkpoint).awaitTermination()
        out = scores.read_run_metrics(spark, target, runs, manifest, listings).collect()
        return {(r.run_id, r.split): (r.n, r.accuracy, r.rmse) for r in out}

    # Within one batch, the later row has the smaller id.
    assert arrive([(9, 1, 1, None, "test", 0.0), (8, 1, 1, None, "test", 1.0), (5, 1, 2, None, "test", 0.0),
                   (4, 1, 3, None, "test", 0.0)]) == {(1, "test"): (2, 1.0, None)}
    # An earlier log takes the place of one that was counted, in another split too.
    assert arrive([(7, 1, 1, None, "train", 0.0), (6, 1, 2, None, "test", 1.0), (3, 2, None, "a", "test", 2.0)]) == {
        (1, "train"): (1, 0.0, None), (1, "test"): (1, 1.0, None), (2, "test"): (1, None, 2.0)}
