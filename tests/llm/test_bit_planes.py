"""Clustering by bit planes, compared with plain integer arithmetic."""

import hashlib
import math
import random

import numpy as np

from sparktab.llm import bit_planes


def plain_clusters(rows, k, rounds):
    """Cluster and distance of every (id, vector), and the centroids, by Python's own integers."""
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest()))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        homes = [nearest(v)[1] for _, v in rows]
        for n in set(homes):
            own = [v for (_, v), h in zip(rows, homes) if h == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, *nearest(v)[::-1]) for i, v in rows), centroids


def test_dot_products_are_exact():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-2**26, 2**26, (50, 64)), rng.integers(-300, 300, (7, 64))
    a, b = bit_planes.to_planes(x, 28), bit_planes.to_planes(y, 11)
    assert (bit_planes.to_numbers(a) == x).all() and (bit_planes.to_numbers(b) == y).all()
    assert (bit_planes.dots(a[:, None], b) == x @ y.T).all()


def test_clusters_equal_plain_arithmetic(spark):
    random.seed(7)
    middles = [[random.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [m + random.gauss(0, .2) for m in random.choice(middles)]) for i in range(240)]
    rows += [(500, [0.0] * 64), (501, [0.0] * 64), (502, [-3.7] * 64), (503, rows[0][1]), (7, rows[1][1])]
    odd = [(900, None), (901, [0.5] * 63), (902, [0.5] * 65), (903, [None] + [0.1] * 63), (904, [math.nan] * 64),
           (905, [math.inf] + [0.0] * 63), (906, []), (907, [1e30] * 64)]
    table = spark.createDataFrame([(i, v, "kept") for i, v in rows + odd], "vec_id long, embedding array<double>, planes string")
    for k, rounds in ((8, 5), (300, 1)):
        found, centroids = bit_planes.cluster(table.repartition(3), k, rounds)
        expected = plain_clusters(rows, k, rounds)
        assert sorted(map(tuple, found.collect())) == expected[0] and centroids.tolist() == expected[1]


def test_no_vectors(spark):
    found, centroids = bit_planes.cluster(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), 4, 2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0 and len(centroids) == 0
