"""State of streaming jobs that outgrows memory.

De-duplication and running aggregates remember every key they have seen, so
their state grows with all rows that ever arrived.  It is kept in RocksDB on
the executors' disks, of which only a cache of fixed size is in memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STORE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query of ``spark`` with its state on disk; the session's own settings stay as they are.

    A query takes a copy of the settings when it starts.  One that began with
    another kind of state keeps that kind when it starts again.
    """
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    try:
        for name, value in _ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
