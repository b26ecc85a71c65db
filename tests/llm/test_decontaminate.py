import random

from sparktab.llm import decontaminate
from sparktab.llm.decontaminate import find_matches
from tests.llm.samples import LONG, TEXTS, docs, words

ITEMS = [("a", "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"),
         ("b", "short item"), ("c", None), ("d", ""), (None, "an item without id"), ("b", "short item"),
         ("10", LONG[:300])]


def brute_force(text, items, window=13):
    """n_words, n_hit, items and longest match by comparing every window with every place."""
    w, hit, found = words(text), set(), set()
    for name, body in items:
        item = words(body)
        size = min(len(item), window)
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        places = [j for j in range(len(w) - size + 1) if tuple(w[j:j + size]) in windows] if windows else []
        hit |= {k for j in places for k in range(j, j + size)}
        found |= {name} if places and name is not None else set()
    return len(w), len(hit), sorted(found)


def compare(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    out = find_matches(docs(spark, texts), benchmark).collect()
    assert len(out) == len(texts)
    expected = {}
    for _, text in texts:
        expected[text] = expected.get(text) or brute_force(text, items)
    for r in out:
        assert (r.n_words, r.n_hit, r["items"]) == expected[r.text], r.doc_id
    return out


def test_matches_equal_brute_force(spark):
    passage = ITEMS[0][1]
    texts = TEXTS + [(20, f"Before. {passage.upper()}! After a SHORT, item."), (21, passage[8:90]), (22, passage[:40]),
                     (23, f"{passage} {passage}"), (24, "Here is an item without id.")]
    out = {r.doc_id: r for r in compare(spark, texts, ITEMS)}
    assert (out[20].longest_match, out[20].longest_start) == (15, 1)
    assert out[22].longest_match == 0 and out[22].longest_start is None
    assert (out[24].n_hit, out[24]["items"]) == (4, [])


def test_random_texts_of_few_words(spark):
    random.seed(3)
    make = lambda n: " ".join(random.choice("abc") for _ in range(n))
    compare(spark, [(i, make(random.randrange(60))) for i in range(60)],
            [(str(i), make(random.randrange(1, 20))) for i in range(12)])


def test_several_blocks_give_the_same_matches(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20)
    compare(spark, [(1, "a short item, one two"), (2, ITEMS[0][1] + " short item"), (3, None)], ITEMS[:5])


def test_documents_with_a_twentieth_of_hits_go(spark):
    benchmark = spark.createDataFrame([("a", "needle in hay")], "item_id string, text string")
    rows = [(1, "needle in hay " + "w " * 57), (2, "needle in hay " + "w " * 58), (3, None), (4, "clean")]
    kept = decontaminate.decontaminate(docs(spark, rows), benchmark)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    empty = benchmark.where("false")
    assert decontaminate.decontaminate(docs(spark, rows), empty).count() == 4
    assert decontaminate.decontaminate(docs(spark, []), benchmark).count() == 0


def test_clashing_columns_stay(spark):
    rows = [(1, "quoted words", 5, "kept"), (2, "some other text", 6, "as it is")]
    table = docs(spark, rows, "doc_id long, text string, n_words int, items string")
    benchmark = docs(spark, [("q", "quoted words")], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.decontaminate(table, benchmark).collect()] == [rows[1]]
