"""Where streaming jobs keep their state."""

import json
from sparktab.streaming import listings, scores

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _provider(checkpoint):
    """The kind of state that the first batch of a query was planned with."""
    return json.loads((checkpoint / "offsets" / "0").read_text().splitlines()[1])["conf"][PROVIDER]


def test_state_is_kept_on_disk_and_settings_stay(spark, tmp_path):
    before = spark.conf.get(PROVIDER)
    home = "listing_id string, saleEstimate_ingestedAt timestamp, outcode string, rentEstimate_currentPrice double"
    log = "score_id long, run_id long, passenger_id long, listing_id string, split string, prediction double"
    jobs = {"latest": (home, listings.latest_snapshot_stream), "daily": (home, listings.outcode_daily_stream),
            "logs": (log, scores.first_logs_stream)}
    for name, (schema, start) in jobs.items():
        folder = tmp_path / name
        nothing = [None] * (schema.count(",") + 1)
        spark.createDataFrame([nothing], schema).write.parquet(f"{folder}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/landing")
        start(stream, f"{folder}/target", f"{folder}/checkpoint").awaitTermination()
        assert _provider(folder / "checkpoint").endswith("RocksDBStateStoreProvider"), name
    assert spark.conf.get(PROVIDER) == before
