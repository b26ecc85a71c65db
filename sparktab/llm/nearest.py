"""Approximate nearest neighbours by collision counting.

Vectors are projected on a set of random directions, and each projection is
kept as one sorted array.  A query opens a window around its own value in
every array.  A vector collides where it lies inside the window, and vectors
that collide in enough arrays are compared with the query exactly.  If too few
do, all windows grow by a constant factor (virtual rehashing) and are counted
again.

The nearest vectors are those with the largest inner product.  An extra
component gives all vectors of a shard the same length, so a large inner
product means a small distance.  A shard holds vectors of similar length:
otherwise the extra component of a few long ones would outweigh all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.session import ensure_checkpoint_dir

#: Sorted arrays of the index.
DIRECTIONS = 64
#: Share of the arrays in which a vector must collide.
COLLISIONS = 0.8
#: Windows grow until at least this share of a shard's vectors, and so many times the wanted number, are compared exactly.
COMPARED, SPARE = 0.05, 5
#: First half-width of the windows, as a multiple of the root mean square distance, and its growth.
WIDTH, GROWTH = 1.0, 1.1
#: Vectors of one shard of the index, on average; 65,535 at most.
SHARD_ROWS = 8192
#: Queries that are sent out at once, and that are counted side by side.
BLOCK, BATCH = 1 << 17, 64


def _directions(size: int) -> np.ndarray:
    """Random directions, orthogonal in groups of ``size``; a projection's mean square is the squared length."""
    random = np.random.default_rng(7)
    groups = [np.linalg.qr(random.standard_normal((size, size)))[0].T for _ in range(-(-DIRECTIONS // size))]
    return np.concatenate(groups)[:DIRECTIONS] * np.sqrt(size)


def usable(vectors: DataFrame, vector: str, row_id: str) -> DataFrame:
    """Columns ``id`` and ``v`` of the rows whose vector is neither NULL nor zero and has finite components only.

    Vectors of another length than most are left out too.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col(row_id).alias("id"), v.alias("v")).where(
        finite & F.exists(v, lambda x: x != 0) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes.n if sizes else 0))


def build_index(rows: DataFrame) -> DataFrame:
    """One row per shard: ids, vectors, the largest length, sorted projections and each vector's place in them.

    Lengths in a shard differ by a factor of two at most.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.withColumn("band", F.coalesce(F.rint(F.log2(length)), F.lit(float("-inf"))))
    bands = rows.groupBy("band").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))

    def shard(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        squares = (vectors ** 2).sum(axis=1)
        rest = np.sqrt(squares.max() - squares)
        projected = _directions(vectors.shape[1] + 1) @ np.column_stack([vectors, rest]).T
        order = np.argsort(projected, axis=1)
        places = np.empty(order.shape, np.uint16)
        np.put_along_axis(places, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1)
        values = np.take_along_axis(projected, order, axis=1)
        return pa.table({"ids": [ids.tobytes()], "vectors": [vectors.tobytes()], "longest": [np.sqrt(squares.max())],
                         "projections": [values.tobytes()], "places": [places.tobytes()]})

    placed = rows.join(F.broadcast(bands), "band").select(
        "id", "v", "band", F.pmod(F.xxhash64("id"), F.col("shards")).alias("shard"))
    return placed.groupBy("band", "shard").applyInArrow(
        shard, "ids binary, vectors binary, longest double, projections binary, places binary").checkpoint()


def _candidates(values: np.ndarray, places: np.ndarray, queries: np.ndarray, wanted: int) -> np.ndarray:
    """Which vectors of a shard (columns) collide often enough with each query (rows)."""
    if wanted == places.shape[1]:
        return np.ones((len(queries), wanted), bool)
    chosen = np.zeros((len(queries), places.shape[1]), bool)
    spread = (values ** 2).mean() - 2 * (queries * values.mean(axis=1)).mean(axis=1) + (queries ** 2).mean(axis=1)
    width, left = WIDTH * np.sqrt(np.maximum(spread, 1e-12)), np.arange(len(queries))
    while len(left):
        counts = np.zeros((len(left), places.shape[1]), np.uint8)
        for array, place, centre in zip(values, places, queries[left].T):
            first = np.searchsorted(array, centre - width[left])
            inside = np.searchsorted(array, centre + width[left], side="right") - first
            counts += (place - first.astype(np.uint16)[:, None]) < inside.astype(np.uint16)[:, None]
        chosen[left] = counts >= COLLISIONS * len(values)
        left = left[chosen[left].sum(axis=1) < wanted]
        width[left] *= GROWTH
    return chosen


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def nearest(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query: query_id, rank (from 1), vec_id, score.

    ``queries`` has the columns id and v.  The queries are a stated set: they
    are sent to all shards in blocks of bounded size, and every shard returns
    its own nearest.  A vector with the query's own id is no neighbour.
    Equal scores are ordered by id.
    """
    session, blocks, block = queries.sparkSession, [], []

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, vectors = shared.value
            lengths = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
            projected = (vectors / lengths) @ _directions(vectors.shape[1] + 1)[:, :-1].T
            best = [(np.empty(0), np.empty(0, np.int64))] * len(vectors)
            for batch in batches:
                for row in batch.to_pylist():
                    ids = np.frombuffer(row["ids"], np.int64)
                    rows = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                    values = np.frombuffer(row["projections"]).reshape(DIRECTIONS, -1)
                    places = np.frombuffer(row["places"], np.uint16).reshape(DIRECTIONS, -1)
                    wanted = min(len(ids), SPARE * k + int(COMPARED * len(ids)))
                    for at in range(0, len(vectors), BATCH):
                        chosen = _candidates(values, places, projected[at:at + BATCH] * row["longest"], wanted)
                        for i, near in enumerate(chosen, at):
                            near = np.flatnonzero(near & (ids != query_ids[i]))
                            scores = (rows[near] * vectors[i]).sum(axis=1)
                            best[i] = _best(np.append(best[i][0], scores), np.append(best[i][1], ids[near]), k)
            for at in range(0, len(best), 4096):
                part = best[at:at + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids[at:at + 4096], [len(s) for s, _ in part])),
                     pa.array(np.concatenate([i for _, i in part])), pa.array(np.concatenate([s for s, _ in part]))],
                    names=["query_id", "vec_id", "score"])
        return run

    def send() -> None:
        ids, vectors = zip(*block)
        shared = session.sparkContext.broadcast((np.array(ids, np.int64), np.array(vectors, np.float64)))
        blocks.append(index.mapInArrow(search(shared), "query_id long, vec_id long, score double"))
        block.clear()

    for row in queries.select("id", "v").toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            send()
            blocks[-1] = blocks[-1].checkpoint()
    if block:
        send()
    if not blocks:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = blocks[0]
    for more in blocks[1:]:
        found = found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
