import random

from sparktab.llm.licence_texts import NAMES, TEMPLATES
from sparktab.llm.licences import scan
from tests.llm.samples import TEXTS, docs, words


def test_names_equal_brute_force(spark):
    random.seed(2)
    vocabulary = "gnu general public license apache mit cc by version x".split()
    rows = TEXTS + [(100 + i, " ".join(random.choices(vocabulary, k=random.randrange(200)))) for i in range(100)]
    for r in scan(docs(spark, rows)).collect():
        w, places, labels = words(r.text), [], set()
        for name, label in NAMES.items():
            name = name.split()
            found = [i for i in range(len(w)) if w[i:i + len(name)] == name]
            places += found
            labels |= {label} if found else set()
        assert (r.n_words, r.n_names, r.name_labels) == (len(w), len(places), sorted(labels))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert labels <= set(r.labels)


def test_every_template_is_found_inside_a_text(spark):
    rows = [(i, f"Some words before. {text}\n\nAnd some after.") for i, (_, text) in enumerate(TEMPLATES)]
    for r in scan(docs(spark, rows)).collect():
        label, text = TEMPLATES[r.doc_id]
        assert label in r.labels
        assert any(s.label == label and s.start <= 3 and s.end >= 3 + len(words(text)) for s in r.spans)
        assert 0.75 <= r.score <= 1


def test_a_changed_licence_is_still_covered_and_a_quote_is_not(spark):
    text = dict(TEMPLATES)["isc"]
    out = scan(docs(spark, [(1, text.replace("THE AUTHOR", "ACME CORP")), (2, text[:90])])).collect()
    assert [r.labels for r in out] == [["isc"], []]
    assert out[1].score == 0
    assert scan(docs(spark, [])).count() == 0


def test_versions_and_variants_are_told_apart(spark):
    notices = dict(TEMPLATES)
    rows = [(1, notices["gpl-2.0"]), (2, notices["agpl-3.0"]), (3, notices["gpl-3.0"]),
            (4, "Licensed under the Apache License, Version 1.1"), (5, notices["cc-by-nc-4.0"]), (6, notices["cc-by-4.0"]),
            (7, "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.")]
    out = {r.doc_id: r.labels for r in scan(docs(spark, rows)).collect()}
    assert out == {1: ["gpl", "gpl-2.0"], 2: ["agpl-3.0"], 3: ["gpl", "gpl-3.0"], 4: ["apache"], 5: ["cc-by-nc-4.0"],
                   6: ["cc-by-4.0"], 7: []}
