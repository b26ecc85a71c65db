"""Groups of near copies, compared with the similarity of all pairs."""

import random

import numpy as np

from sparktab.llm import minhash
from tests.llm.samples import TEXTS, docs, lower


def plain_set(text, size=5):
    w = [x for x in lower(text).translate({c: " " for c in range(9, 14)}).split(" ") if x]
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def plain_groups(rows, percent=85):
    """Smallest reachable id of every row, by comparing all pairs."""
    sets, root = [plain_set(t) for _, t in rows], {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for n, (i, _) in enumerate(rows):
        for m, (j, _) in enumerate(rows[:n]):
            if sets[n] and 100 * len(sets[n] & sets[m]) >= percent * len(sets[n] | sets[m]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {(i, len(s), top(i)) for (i, _), s in zip(rows, sets)}


def test_odd_texts(spark):
    found = minhash.near_groups(docs(spark), keep=["doc_id"])
    assert found.count() == len(TEXTS)
    assert {tuple(r) for r in found.collect()} == plain_groups(TEXTS)
    assert minhash.near_groups(docs(spark, [])).count() == 0


def test_groups_equal_all_pairs(spark):
    random.seed(11)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = random.choices(vocabulary, k=random.choice([6, 12, 40, 120, 300]))
        for _ in range(25):
            words = list(base)
            for _ in range(random.randrange(1 + len(base) // 20)):
                words[random.randrange(len(words))] = random.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    table = docs(spark, [(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    for percent, crowd in ((85, 16), (85, 2), (95, 2)):
        found = minhash.near_groups(table, percent=percent, keep=["doc_id"], crowd=crowd)
        assert {tuple(r) for r in found.collect()} == plain_groups(rows, percent)


def test_rows_without_id_stay_unlinked(spark):
    found = minhash.near_groups(docs(spark, [(None, "a b"), (4, "a b"), (5, "a b")]))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (4, 4), (5, 4)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for size in (1, 3, 50, 2000):
        sets = np.concatenate((np.sort(pool[:size]), np.sort(pool[size // 3:size // 3 + size])))
        a, b = minhash.sketch(sets, np.array([0, size, 2 * size]), 1000)
        shared = size - size // 3
        assert abs((a == b).mean() - shared / (2 * size - shared)) < .08
        assert (a < 2**63).all() and (b < 2**63).all()
