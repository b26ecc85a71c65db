"""Named jobs over whole tables, compared with plain versions of all that they return."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq

from sparktab.llm import queries
from tests.llm.test_bit_planes import plain_clusters
from tests.llm.test_chunk_terms import plain_divergence
from tests.llm.test_minhash import plain_groups


def rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return [tuple(r[c] for c in columns) for r in table]


def test_similar_documents(spark, sf_tiny):
    found = queries.similar_documents(spark, sf_tiny)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    expected = {(i, n, root, i == root) for i, n, root in plain_groups(rows(sf_tiny, "documents", "doc_id", "text"))}
    assert {tuple(r) for r in found.collect()} == expected and not all(kept for *_, kept in expected)


def test_source_divergence(spark, sf_tiny):
    found = queries.source_divergence(spark, sf_tiny)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = plain_divergence(rows(sf_tiny, "documents", "text", "lang", "source"), 30, 50)
    assert {tuple(r) for r in found.collect()} == expected


def test_vector_clusters(spark, sf_tiny):
    found = queries.vector_clusters(spark, sf_tiny)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    homes, centroids = plain_clusters(rows(sf_tiny, "embeddings", "vec_id", "embedding"), 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = Counter()
    for _, cluster, distance in homes:
        inertia[cluster] += distance
    assert sorted(map(tuple, found.collect())) == [
        (i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in homes]
