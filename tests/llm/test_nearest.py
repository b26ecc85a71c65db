import numpy as np
from pyspark.sql import functions as F

from sparktab.llm.nearest import build_index, nearest, usable

NAN, INF = float("nan"), float("inf")


def search(df, k, queries="id % 20 = 0"):
    rows = usable(df, "v", "id")
    return nearest(rows.where(queries), build_index(rows), k).collect()


def recall(spark, vectors, k=20):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    found, scores = search(df, k), vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, set()).add(r.vec_id)
        assert abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9
    assert set(by_query) == set(range(0, len(vectors), 20))
    return np.mean([len(set(np.argsort(-scores[q])[:k].tolist()) & ids) / k for q, ids in by_query.items()])


def test_recall(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((3000, 32))
    assert recall(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) >= 0.9
    assert recall(spark, vectors * random.uniform(0.5, 1.5, (3000, 1))) >= 0.9


def test_recall_beside_a_few_long_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7::500] *= 10
    assert recall(spark, vectors) >= 0.9


def test_equal_vectors_are_ordered_by_id(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(30, -1, -1)], "id long, v array<double>")
    found = sorted((r.query_id, r["rank"], r.vec_id) for r in search(df, 5))
    assert found == [(0, k, k) for k in range(1, 6)] + [(20, k, k - 1) for k in range(1, 6)]


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [NAN, 1.0], [INF, 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])] + [(20 * i, v) for i, v in enumerate(odd, 1)]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in search(df, 5)] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert search(df.where("false"), 5) == []
    assert search(df.withColumn("v", F.lit(None).cast("array<double>")), 5) == []
