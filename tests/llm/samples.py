"""Small documents that the tests make up, odd ones included, and plain versions of word cutting."""

import re

LONG = "lorem ipsum dolor sit amet consetetur sadipscing elitr sed diam nonumy eirmod tempor invidunt " * 3000

#: (doc_id, text): empty, missing, blank, very long, repeated and wordless texts.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog, again and again."),
    (2, "The quick brown fox jumps over the lazy dog, again and again."),
    (3, None), (4, ""), (5, " \n\t "), (6, LONG), (7, "..."), (8, "Zürich 日本語 été fin"), (9, "one"),
    (10, None), (9, "one"), (11, "x" * 50_000),
]


def docs(spark, rows=None, columns="doc_id long, text string"):
    return spark.createDataFrame(TEXTS if rows is None else rows, columns)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
