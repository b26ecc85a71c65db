"""Streaming jobs over the listing feed.

* :func:`latest_snapshot_stream` keeps the latest snapshot per home.  Snapshot
  copies are dropped by streaming de-duplication (checkpointed state), so each
  micro-batch carries only snapshots never seen before; the batch is merged
  into a versioned snapshot table, where a row replaces the stored one only
  if its ``saleEstimate_ingestedAt`` is later, however late it arrives.
* :func:`outcode_daily_stream` keeps per-outcode, per-event-day rent
  statistics in checkpointed aggregation state; every micro-batch emits the
  groups it changed (late rows included) and they replace their rows in the
  target table.

Both restart from their checkpoint without losing or double counting rows:
a replayed micro-batch recomputes the same table version from the same
predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktab.functions.scalar import nan_to_null, strip_ws, utc_day
from sparktab.sources.snapshots import KeyedTable, SnapshotTable
from sparktab.streaming.state import start_with_state_on_disk

KEY = "listing_id"
VERSION = "saleEstimate_ingestedAt"
RENT = "rentEstimate_currentPrice"


def _start(df: DataFrame, sink, checkpoint: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_on_disk(df.sparkSession, writer)


def latest_snapshot_stream(stream: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each new snapshot into the latest-snapshot table at ``target``."""
    table = SnapshotTable(stream.sparkSession, target, key=KEY, version=VERSION)
    fresh = stream.dropDuplicates([KEY, VERSION])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return _start(fresh, merge, checkpoint, available_now=available_now)


def outcode_day_rows(stream: DataFrame) -> DataFrame:
    """Distinct snapshots with a normalised outcode, the UTC event day and the rent."""
    snaps = stream.dropDuplicates([KEY, VERSION])
    return snaps.select(F.upper(strip_ws("outcode")).alias("outcode"), utc_day(VERSION).alias("day"),
                        nan_to_null(RENT).alias("rent"))


def outcode_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("outcode", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rent").alias("n_rent"),
        F.avg("rent").alias("avg_rent"), F.max("rent").alias("max_rent"))


def outcode_daily_stream(stream: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per-outcode daily counts and rents, updated in place when late rows arrive."""
    table = KeyedTable(stream.sparkSession, target, key=["outcode", "day"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return _start(outcode_daily(outcode_day_rows(stream)), merge, checkpoint, output_mode="update",
                  available_now=available_now)
