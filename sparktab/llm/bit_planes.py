"""Centroid clustering of integer vectors by bit planes.

Bit p of all 64 components of a vector is packed into one 64-bit word, its
plane p.  The number of common ones of two planes is the sum of the products of
their bits, so adding these numbers with the planes' weights gives the exact
dot product of two vectors, and with it their squared distance.  Numbers are in
two's complement: the highest plane has a negative weight.

A round sends every task the centroids (k x 64 numbers) and brings back one sum
for each cluster and component.  No vector moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from sparktab.llm.texts import position
from sparktab.session import ensure_checkpoint_dir

WIDTH = 64
#: Components lie below this size, so squared distances stay below 2^62.
LIMIT = 1 << 27
#: Vectors compared at once.
BLOCK = 1 << 11


def _weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes)
    weights[-1] *= -1
    return weights


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Planes (n x planes, 64-bit words) of integer vectors (n x 64)."""
    bits = (numbers[:, None, :] >> np.arange(planes)[:, None]).astype(np.uint8) & 1
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def to_numbers(planes: np.ndarray) -> np.ndarray:
    """Integer vectors (n x 64) of planes."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("p,npk->nk", _weights(planes.shape[1]), bits)


def dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Dot products of vectors given by planes, which are the last axis of both."""
    total = np.int64(0)
    for p, high in enumerate(_weights(x.shape[-1])):
        for q, low in enumerate(_weights(y.shape[-1])):
            total = total + np.bitwise_count(x[..., p] & y[..., q]) * (high * low)
    return total


def nearest_centroid(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector, ties to the smaller number, and the squared distance."""
    cluster, distance = np.empty(len(planes), np.int32), np.empty(len(planes), np.int64)
    for at in range(0, len(planes), BLOCK):
        x = planes[at:at + BLOCK]
        apart = dots(x, x)[:, None] - 2 * dots(x[:, None], centroids) + dots(centroids, centroids)
        cluster[at:at + BLOCK], distance[at:at + BLOCK] = apart.argmin(axis=1), apart.min(axis=1)
    return cluster, distance


def _stored(column: pa.Array) -> np.ndarray:
    """Planes from a column of equally long binary values."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    words = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view("<u8")
    return words.reshape(len(column), -1)


def pack(vectors: DataFrame, vector: str = "embedding", scale: int = 256, keep: list[str] | None = None) -> DataFrame:
    """Replace vectors by ``planes``: the planes of floor(scale * x) for each component x.

    Only vectors with exactly 64 components take part, none of them NULL, NaN,
    infinite or so large that floor(scale * x) reaches 2^27; other rows are
    left out.  ``keep`` names the columns to return beside ``planes``, by
    default all but the vector.
    """
    vector = vectors.columns[position(vectors, vector)]
    keep = [c for c in vectors.columns if c != vector] if keep is None else [vectors.columns[position(vectors, c)] for c in keep]
    keep = [c for c in keep if c.lower() != "planes"]
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == WIDTH) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LIMIT - 1), F.lit(False)))
    rows = vectors.where(usable).select(*keep, numbers.alias("planes"))
    ends = rows.agg(F.min(F.array_min("planes")), F.max(F.array_max("planes"))).first()
    count = 1 + max(max(~v if v < 0 else v for v in ends).bit_length(), 1) if ends[0] is not None else 2
    schema = StructType([f for f in rows.schema if f.name != "planes"]).add("planes", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = to_planes(batch.columns[-1].flatten().to_numpy().reshape(-1, WIDTH), count)
            ends = np.arange(len(planes) + 1, dtype=np.int32) * 8 * count
            stored = pa.Array.from_buffers(pa.binary(), len(planes), [None, pa.py_buffer(ends), pa.py_buffer(planes.astype("<u8"))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], stored], names=schema.names)

    return rows.mapInArrow(run, schema)


def start(packed: DataFrame, row_id: str, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 after ``seed``, as planes; fewer if there are fewer."""
    rows = packed.orderBy(F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(row_id).cast("string")), 256)), "planes")
    return np.array([np.frombuffer(r.planes, "<u8") for r in rows.select("planes").limit(k).collect()], "<u8")


def improve(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move every centroid to the exact mean of its vectors, rounded down; one without vectors stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = _stored(batch.column(0))
            cluster, _ = nearest_centroid(planes, centroids)
            for c in np.unique(cluster):
                sums[c] += to_numbers(planes[cluster == c]).sum(axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(held, WIDTH).astype(np.int32)), pa.array(np.tile(np.arange(WIDTH, dtype=np.int32), len(held))),
             pa.array(sums[held].ravel()), pa.array(np.repeat(counts[held], WIDTH))], names=["cluster", "component", "total", "n"])

    parts = packed.select("planes").mapInArrow(run, "cluster int, component int, total long, n long")
    means = to_numbers(centroids)
    # At most k x 64 rows come back.
    for r in parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():
        means[r.cluster, r.component] = int(r.total) // r.n
    return to_planes(means, centroids.shape[1])


def assign(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Replace ``planes`` by ``cluster``, the number of the nearest centroid, and the squared ``distance`` to it."""
    kept = [f for f in packed.schema if f.name.lower() not in ("planes", "cluster", "distance")]
    schema = StructType(list(kept)).add("cluster", IntegerType()).add("distance", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest_centroid(_stored(batch.columns[-1]), centroids)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=schema.names)

    return packed.select(*(f.name for f in kept), "planes").mapInArrow(run, schema)


def cluster(vectors: DataFrame, k: int, rounds: int, vector: str = "embedding", row_id: str = "vec_id", seed: int = 2,
            scale: int = 256, keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors in a fixed number of rounds: the rows with ``cluster`` and ``distance``, and the centroids (k x 64).

    Which vectors take part, and which columns stay, is told by ``pack``.  Rows
    that share an id count each.  If no vector takes part, both results are empty.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    row_id = vectors.columns[position(vectors, row_id)]
    packed = pack(vectors, vector, scale, keep).checkpoint()
    centroids = start(packed, row_id, k, seed)
    if not len(centroids):
        return packed.select(*(c for c in packed.columns if c.lower() not in ("planes", "cluster", "distance")),
                             F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, WIDTH), np.int64)
    for _ in range(rounds):
        centroids = improve(packed, centroids)
    return assign(packed, centroids), to_numbers(centroids)
