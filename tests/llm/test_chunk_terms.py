"""Source divergence, compared with plain counting in Python."""

import random
import re
from collections import Counter, defaultdict

from sparktab.llm import chunk_terms
from tests.llm.samples import LONG, lower


def plain_divergence(rows, min_docs, top):
    """All rows of the audit, from one counter per source."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    kept = {lang: sorted(t for t, n in c.items() if n >= min_docs) for lang, c in held.items()}
    out = set()
    for lang, source in groups:
        terms = kept[lang]

        def shares(parts):
            n = [sum(p[t] for p in parts) for t in terms]
            return [1 + 10**9 * (c + 5) // (sum(n) + 5 * len(terms)) for c in n]

        own, peers = shares([groups[lang, source]]), {s: c for (g, s), c in groups.items() if g == lang}
        pairs = [(-sum(abs(a - b) for a, b in zip(own, shares([c]))), s.encode()) for s, c in peers.items() if s != source]
        more = [(q - p, t.encode()) for t, p, q in zip(terms, own, shares(peers.values())) if groups[lang, source][t] and p > q]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def table(spark, rows):
    """Documents with a further column whose name the operator uses itself."""
    return spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")


def test_audit_equals_plain_counting(spark):
    random.seed(3)
    words = ["tree", "Tree,", "(tree)", "tree-tree", "world's", "été", "ÉTÉ", "日本語", "a1b", "9", "--", "of", "the", "end.", "x y"]
    rows = [(" ".join(random.choices(words, k=random.randrange(12))), random.choice(["en", "de", None]),
             random.choice(["a", "b", "B", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "xx", "only"), (LONG, "en", "a"), ("rare", "en", "b"), *rows[:5]]
    for min_docs, top in ((30, 50), (1, 3), (1000, 5)):
        found = chunk_terms.divergence(table(spark, rows), min_docs=min_docs, top=top).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain_divergence(rows, min_docs, top)


def test_a_document_counts_once_for_a_term_in_many_chunks(spark):
    rows = [("tree tree, tree. (tree", "en", "a"), ("tree! tree?", "en", "b")]
    assert chunk_terms.term_counts(table(spark, rows), min_docs=3).count() == 0
    (row,) = chunk_terms.term_counts(table(spark, rows), min_docs=2).collect()
    assert row.term == "tree" and sorted(u.n for u in row.uses) == [2, 4]


def test_counts_of_several_tasks_are_merged(spark):
    rows = [(f"same word{'abcdef'[i % 6]}, again", "en", f"s{i % 3}") for i in range(90)]
    found = chunk_terms.divergence(table(spark, rows).repartition(5), min_docs=10).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows, 10, 50)


def test_empty_table(spark):
    assert chunk_terms.divergence(table(spark, [])).collect() == []
