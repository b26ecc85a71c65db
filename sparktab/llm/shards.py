"""Histogram sort: cut a table into ordered shards of nearly equal weight.

The rows have a total order by a binary key.  A table of splitters is found
by counting: every round sends a set of candidate boundaries (probes) to all
partitions, which return the exact weight below each.  Intervals that still
hold a boundary are probed more finely in the next round, between the smallest
and largest key that occur in them, until each boundary is within the
tolerance or stands between two neighbouring keys.  The rows are then
exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparktab.llm.texts import position
from sparktab.session import ensure_checkpoint_dir

#: Rows and weight are counted in this many intervals per open boundary and round.
PROBES = 32

_LOWEST = -(1 << 63)


def _number(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two signed numbers as one 16-byte string whose byte order is their order."""
    pair = np.stack([high, low], axis=1).astype(np.int64) ^ np.int64(_LOWEST)
    return np.ascontiguousarray(pair.astype(">i8")).view("S16")[:, 0]


def _bytes(keys: list[int]) -> np.ndarray:
    return np.array([k.to_bytes(16, "big") for k in keys], dtype="S16")


def _histogram(keys: DataFrame, probes: list[int]) -> list:
    """Weight, rows and outermost keys between neighbouring probes; empty intervals are left out."""
    bounds = _bytes(probes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(bounds) + 1
        weight, rows = np.zeros(size, np.int64), np.zeros(size, np.int64)
        least, most = {}, {}
        for batch in batches:
            high, low, w = (batch.column(i).to_numpy() for i in range(3))
            key = _number(high, low)
            order = np.argsort(key)
            key, w = key[order], w[order]
            at = np.searchsorted(bounds, key, side="right")
            np.add.at(weight, at, w)
            rows += np.bincount(at, minlength=size)
            begins = np.flatnonzero(np.diff(at, prepend=-1))
            for slot, a, b in zip(at[begins].tolist(), key[begins].tolist(),
                                  key[np.append(begins[1:], len(at)) - 1].tolist()):
                a, b = a.ljust(16, b"\0"), b.ljust(16, b"\0")
                least[slot] = min(least.get(slot, a), a)
                most[slot] = max(most.get(slot, b), b)
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int64()), pa.array(weight[full]), pa.array(rows[full]),
             pa.array([least[i] for i in full.tolist()], pa.binary()),
             pa.array([most[i] for i in full.tolist()], pa.binary())],
            names=["slot", "weight", "rows", "least", "most"])

    found = (keys.mapInArrow(run, "slot long, weight long, rows long, least binary, most binary")
             .groupBy("slot").agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"),
                                  F.min("least").alias("least"), F.max("most").alias("most")))
    return sorted(found.collect())


def splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[list[int], list[int]]:
    """Boundaries that cut (high, low, weight) rows into ``parts`` of nearly equal weight.

    A boundary is the smallest key of the part above it.  Each lies within
    ``tolerance`` of a part's mean weight from its ideal place, or at the key
    nearest to it.  Also returns the rows of each part.
    """
    everything = _histogram(keys, [])
    if not everything:
        return [], [0]
    _, total, n, least, most = everything[0]
    slack = tolerance * total / parts
    # An open boundary: its target, the weight and rows below its interval, and the interval's outermost keys.
    span = (0, 0, total, n, int.from_bytes(least, "big"), int.from_bytes(most, "big"))
    open_, done = {i: span for i in range(1, parts)}, {}
    while open_:
        probes = set()
        for below, _, weight, _, a, b in set(open_.values()):
            inner = sum(1 for s in open_.values() if s[0] == below and s[4] == a)
            count = min(PROBES * inner, b - a)
            probes |= {a + (b - a) * k // count for k in range(1, count + 1)} | {a}
        bounds = sorted(probes)
        found = _histogram(keys, bounds)
        sums = np.cumsum([[r.weight, r.rows] for r in found], axis=0)
        for i, _ in list(open_.items()):
            target = i * total / parts
            j = min(int(np.searchsorted(sums[:, 0], target)), len(found) - 1)
            r, (over, over_rows) = found[j], sums[j].tolist()
            under, under_rows = over - r.weight, over_rows - r.rows
            a, b = int.from_bytes(r.least, "big"), int.from_bytes(r.most, "big")
            near_under = target - under <= over - target
            if min(target - under, over - target) <= slack or a == b:
                after = int.from_bytes(found[j + 1].least, "big") if j + 1 < len(found) else b + 1
                done[i] = (a, under_rows) if near_under else (after, over_rows)
                del open_[i]
            else:
                open_[i] = (under, under_rows, r.weight, r.rows, a, b)
    places = [done[i] for i in range(1, parts)]
    return [k for k, _ in places], np.diff([0, *(r for _, r in places), n]).tolist()


def histogram_sort(df: DataFrame, shards: int, weight: Column, high: Column, low: Column,
                   tolerance: float = 0.001, range_weight: int = 256 << 20) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard, in key order).

    The key is the pair of longs ``high`` and ``low``; NULL counts as the
    smallest long.  Weights of the shards differ by twice the tolerance or by
    one row, whichever is more.  Rows with equal ``high`` stand together; a
    group that is heavier than a shard is cut by ``low``.  Rows equal in both
    are alike to the sort and stay in one shard.  Every shard is sorted in
    ranges of about ``range_weight``, so no task holds a whole shard.  An
    empty table gives an empty table; columns named shard or slot are replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in ("shard", "slot")]
    names = [f"c{i}" for i in range(len(df.columns))]
    keyed = df.select("*", F.coalesce(high, F.lit(_LOWEST)).alias("_high"), F.coalesce(low, F.lit(_LOWEST)).alias("_low"),
                      F.coalesce(weight, F.lit(0)).cast("long").alias("_weight")).toDF(*names, "_high", "_low", "_weight")
    keys = keyed.select("_high", "_low", "_weight").checkpoint()
    total = keys.agg(F.sum("_weight")).first()[0] or 0
    ranges = 1 + total // (shards * range_weight)
    bounds, rows = splitters(keys, shards * ranges, tolerance)
    cuts = _bytes(bounds)
    before = [sum(rows[i - i % ranges:i]) for i in range(len(rows))]
    schema = StructType([*keyed.schema, *StructType.fromDDL("_range int, _before long")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array(before, dtype=np.int64)
        for batch in batches:
            key = _number(batch.column(len(names)).to_numpy(), batch.column(len(names) + 1).to_numpy())
            at = np.searchsorted(cuts, key, side="right")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(at, pa.int32()), pa.array(starts[at])], names=schema.names)

    within = Window.partitionBy("_range").orderBy("_high", "_low")
    return (keyed.mapInArrow(place, schema)
            .select(*(F.col(names[i]).alias(df.columns[i]) for i in kept),
                    F.expr(f"_range div {ranges}").cast("int").alias("shard"),
                    (F.col("_before") + F.row_number().over(within) - 1).alias("slot")))


def shard_texts(docs: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id",
                overhead: int = 8) -> DataFrame:
    """Shard documents so that their UTF-8 bytes, plus ``overhead`` each, are nearly equal.

    Equal texts stand together, and so do all NULL texts, which have no bytes.
    """
    body, key = docs[docs.columns[position(docs, text)]], docs[docs.columns[position(docs, row_id)]]
    return histogram_sort(docs, shards, F.coalesce(F.octet_length(body), F.lit(0)) + overhead,
                          F.xxhash64(body), key.cast("long"))
