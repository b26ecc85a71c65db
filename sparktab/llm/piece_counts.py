"""Token counts of a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates all pieces that occur in a word, by end
position and longest first.  The dynamic program keeps, for every position,
the best score and the number of pieces on the way there.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparktab.llm.pieces import Pieces, read_pieces, spaced_words
from sparktab.llm.texts import add_columns

#: Words whose counts a task remembers before it starts anew.
REMEMBERED = 1 << 19
#: Bytes of text whose distinct words are counted together.
PORTION = 16 << 20


def counter(pieces: Pieces) -> Callable[[str], int]:
    """Function from a word to the number of pieces in its best segmentation."""
    automaton, single = ahocorasick.Automaton(), set()
    for i in np.flatnonzero(pieces.whole).tolist():
        piece = pieces.texts[i].decode()
        automaton.add_word(piece, (len(piece), float(pieces.scores[i]), 1))
        if len(piece) == 1:
            single.add(piece)
    automaton.make_automaton()
    unknown = pieces.unknown_score

    def count(word: str) -> int:
        found = automaton.iter(word)
        if not single.issuperset(word):
            # A character that is no piece is spelled in bytes.  It comes after longer matches that end there.
            spelled = [(i, (1, unknown, len(c.encode()))) for i, c in enumerate(word) if c not in single]
            found = sorted([*found, *spelled], key=itemgetter(0))
        best, number = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)
        for end, (size, score, ids) in found:
            start = end + 1 - size
            score += best[start]
            if score > best[end + 1]:
                best[end + 1], number[end + 1] = score, number[start] + ids
        return number[-1]

    return count


def _counts(count: Callable[[str], int], known: dict[str, int], texts: pa.Array, prefix: bool) -> list:
    words, first = spaced_words(texts, prefix)
    coded = words.dictionary_encode()
    if len(known) > REMEMBERED:
        known.clear()
    sizes = np.empty(len(coded.dictionary), np.int64)
    for i, word in enumerate(coded.dictionary.to_pylist()):
        if (size := known.get(word)) is None:
            size = known[word] = count(word)
        sizes[i] = size
    total = np.concatenate(([0], np.cumsum(sizes[coded.indices.to_numpy()])))
    return [pa.array(np.diff(total[first]))]


def count_pieces(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_pieces``, the length of each text's encoding; NULL and empty texts have 0.

    ``model`` is a SentencePiece model file that the driver can read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model))

    def start() -> Callable[[pa.Array], list]:
        count, known = counter(shared.value), {}
        return lambda column: _counts(count, known, column, shared.value.prefix)

    return add_columns(docs, text, "n_pieces long", start, keep, PORTION)
