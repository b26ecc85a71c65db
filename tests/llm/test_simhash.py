import random

import xxhash

from sparktab.llm.components import components
from sparktab.llm.simhash import drop_near_copies, fingerprint, near_groups, near_links
from tests.llm.samples import TEXTS, docs, lower


def plain_fingerprint(text, size):
    """Fingerprint by counting each bit of each shingle's hash."""
    w = [x for x in lower(text).translate({c: " " for c in range(9, 14)}).split(" ") if x]
    shingles = [" ".join(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64 if bits >> 63 else 0)


def test_fingerprints(spark):
    expected = {text: plain_fingerprint(text, 4) for _, text in TEXTS}
    out = fingerprint(docs(spark), shingle_words=4).collect()
    assert [(r.doc_id, r.fingerprint) for r in out] == [(i, expected[t]) for i, t in TEXTS]


def test_pairs_equal_brute_force(spark):
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(8)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in random.sample(range(64), random.randrange(6))) for c in centres for _ in range(12)}
    signed = sorted(p - (1 << 64 if p >> 63 else 0) for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    table = spark.createDataFrame([(p,) for p in signed], "f long")
    found = near_links(table).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    fewer = near_links(table, crowd=3)
    links = {tuple(r) for r in fewer.collect()}
    assert links <= expected
    assert set(components(fewer).collect()) == set(components(near_links(table)).collect())


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 200), (7, 3)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_the_documents_that_stay(spark):
    df = docs(spark, [(i, t, "old") for i, t in TEXTS], "doc_id long, text string, component_id string")
    groups = {r.doc_id: r.component_id for r in near_groups(df).collect()}
    assert groups[2] == groups[1] == 1
    assert {groups[i] for i in (3, 4, 5, 10)} == {3}
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 7, 8, 9, 11]
    assert drop_near_copies(docs(spark, [])).count() == 0


def test_documents_without_id_stay(spark):
    assert drop_near_copies(docs(spark, [(None, "a b"), (4, "a b"), (5, "a b")])).count() == 2


def test_clashing_columns_stay(spark):
    rows = [(1, "a b c d e", "x", 7), (2, "a b c d e", "y", 8), (3, "other words stand in this one", "z", 9)]
    table = docs(spark, rows, "doc_id long, text string, _text string, hash int")
    assert sorted(map(tuple, drop_near_copies(table).collect())) == [rows[0], rows[2]]
