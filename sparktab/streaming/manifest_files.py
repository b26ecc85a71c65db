"""Streaming ingest of uploaded passenger files into the merged manifest.

The source delivers whole upload files (one file's lines per source file),
in arrival order.  Each micro-batch is parsed like the batch ingest, its
rejected lines are appended to a quarantine table, and its typed rows are
merged column by column into a versioned manifest table.  A replayed
micro-batch rebuilds the same version from the same predecessor, so no file
is ever applied twice, and its quarantine attempt replaces the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktab.operators import clean as cleaning
from sparktab.operators.merge import upsert_columns
from sparktab.plans.uploads import KEY, MANIFEST_SCHEMA, UPDATE_ORDER, parse_lines
from sparktab.sources.snapshots import AppendTable, VersionedTable

QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, line string, reason string"


def manifest_files_stream(lines: DataFrame, base: DataFrame, target: str, quarantine: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Apply every arriving upload file to the manifest table at ``target``."""
    spark = lines.sparkSession
    table = VersionedTable(spark, target)
    rejected = AppendTable(spark, quarantine)
    start = cleaning.one_row_per_key(base.select(*MANIFEST_SCHEMA), KEY).withColumn("source", F.lit("manifest"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = table.read_before(batch_id)
        current = start if current is None else current
        good, bad = parse_lines(batch)
        rejected.append(bad, batch_id)
        merged = upsert_columns(current, good, KEY, list(MANIFEST_SCHEMA), UPDATE_ORDER)
        table.commit(merged, batch_id)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_manifest(lines: DataFrame, target: str) -> DataFrame | None:
    return VersionedTable(lines.sparkSession, target).read()


def read_quarantine(spark, quarantine: str) -> DataFrame:
    return AppendTable(spark, quarantine).read_all(QUARANTINE_SCHEMA)
