"""Benchmark decontamination with suffix arrays of the training texts.

Each portion of the training texts becomes a shard with its own suffix array
over word numbers.  Every suffix of every benchmark item is binary-searched in
it.  The suffixes of a shard that begin with the same window of words as the
item form one range of the array, so a search returns all places of the match;
neighbouring matches join into the longest verbatim match.

A word that no benchmark item uses cannot be part of a match.  Texts are
therefore cut at such words, and only stretches at least as long as the
shortest window enter the array.  This keeps the arrays small without losing
a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.texts import WORD_BYTES, add_columns, cut, position
from sparktab.session import ensure_checkpoint_dir

#: Bytes of benchmark text that are held in memory and searched in one pass.
BLOCK_BYTES = 32 << 20

FIELDS = "n_words long, hits array<struct<start:int,end:int>>, items array<string>, longest_match int, longest_start int"


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Suffixes(NamedTuple):
    """Benchmark items as word numbers, with one entry per suffix that starts a window."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[str | None], list[str]]]:
    """Ids and texts of the benchmark in blocks of bounded size; rows without text have no part."""
    names, texts, size = [], [], 0
    columns = [F.col(f"c{position(benchmark, c)}").cast("string").alias(name) for c, name in ((item, "id"), (text, "text"))]
    rows = benchmark.toDF(*(f"c{i}" for i in range(len(benchmark.columns)))).select(*columns).dropna(subset="text").distinct()
    for name, body in rows.toLocalIterator():
        names.append(name)
        texts.append(body)
        size += len(body)
        if size >= BLOCK_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def _suffixes(names: list[str], texts: list[str], window: int) -> Suffixes:
    words = cut(pa.array(texts, pa.string()), WORD_BYTES)
    coded = words.array().dictionary_encode()
    sizes, rows = words.counts(), words.rows()
    widths = np.minimum(sizes, window)[rows]
    left = words.first[1:][rows] - np.arange(len(rows))
    starts = np.flatnonzero(left >= widths)
    return Suffixes(coded.dictionary, coded.indices.to_numpy().astype(np.int32), starts,
                    widths[starts], rows[starts], names)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes of ``words`` by their first ``depth`` words; a smaller number sorts first."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while step < depth and rank.max(initial=0) < len(rank) - 1:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = rank[step:] + 1
        pair = rank * (len(rank) + 2) + ahead
        order = np.argsort(pair, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(pair[order]) > 0)))
        step *= 2
    return order


def _bound(words: np.ndarray, order: np.ndarray, tests: Suffixes, upper: bool) -> np.ndarray:
    """Binary search of every test window: the first suffix at or above it, or beyond all that begin with it."""
    low, high = np.zeros(len(tests.starts), np.int64), np.full(len(tests.starts), len(order))
    while (searching := np.flatnonzero(low < high)).size:
        middle = (low[searching] + high[searching]) // 2
        # Sign of suffix minus window at the first word that differs, else 0.
        sign, same, k = np.zeros(len(searching), np.int8), np.arange(len(searching)), 0
        while same.size:
            here = order[middle[same]] + k
            theirs = words[np.minimum(here, len(words) - 1)]
            theirs = np.where(here < len(words), theirs, -1)
            ours = tests.words[tests.starts[searching[same]] + k]
            sign[same] = np.sign(theirs.astype(np.int64) - ours)
            k += 1
            same = same[(theirs == ours) & (k < tests.widths[searching[same]])]
        below = sign <= 0 if upper else sign < 0
        low[searching] = np.where(below, middle + 1, low[searching])
        high[searching] = np.where(below, high[searching], middle)
    return low


def _expand(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begins[0], begins[0] + 1, ... for sizes[0] numbers, then the same for the next."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _search(tests: Suffixes, texts: pa.Array) -> list:
    """n_words, spans of hit words, ids of the items found, and the longest match of each text."""
    cut_texts = cut(texts, WORD_BYTES)
    n = len(texts)
    spans, items = [[] for _ in range(n)], [[] for _ in range(n)]
    longest, longest_start = np.zeros(n, np.int32), np.full(n, -1, np.int32)
    known = pc.fill_null(pc.index_in(cut_texts.array(), value_set=tests.vocabulary), -1).to_numpy()
    row_of, shared = cut_texts.rows(), known >= 0
    new = shared & np.concatenate(([True], ~shared[:-1] | (np.diff(row_of) > 0)))[:len(shared)]
    begins = np.flatnonzero(new)
    stretch = np.cumsum(new) - 1
    sizes = np.bincount(stretch[shared], minlength=len(begins))
    enough = sizes >= tests.widths.min(initial=1 << 30)
    begins, sizes = begins[enough], sizes[enough]
    if len(begins):
        # Each stretch is followed by -1, which no window contains.
        places = _expand(begins, sizes + 1)
        words = known[np.minimum(places, len(known) - 1)].astype(np.int32)
        words[np.cumsum(sizes + 1) - 1] = -1
        order = suffix_array(words, int(tests.widths.max()))
        first, last = _bound(words, order, tests, False), _bound(words, order, tests, True)
        found = last - first
        at, test = places[order[_expand(first, found)]], np.repeat(np.arange(len(found)), found)
        width, item = tests.widths[test], tests.items[test]
        for row, name in np.unique(np.stack([row_of[at], item], axis=1), axis=0).tolist():
            if tests.names[name] is not None:
                items[row].append(tests.names[name])
        # Windows that follow each other in text and item make one longer match.
        along = at - tests.starts[test]
        by = np.lexsort((at, along, item))
        at, width, along, item = at[by], width[by], along[by], item[by]
        joined = (np.diff(at) == 1) & (np.diff(along) == 0) & (np.diff(item) == 0)
        heads = np.flatnonzero(np.concatenate(([True], ~joined)))[:len(at)] if len(at) else np.empty(0, np.int64)
        ends = np.append(heads[1:], len(at)) - 1
        for start, end in zip(at[heads].tolist(), (at[ends] + width[ends]).tolist() if len(at) else []):
            row = row_of[start]
            base = cut_texts.first[row]
            spans[row].append({"start": start - base, "end": end - base})
            if end - start > longest[row]:
                longest[row], longest_start[row] = end - start, start - base
    return [pa.array(cut_texts.counts(), pa.int64()), pa.array(spans, SPANS),
            pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
            pa.array(longest), pa.array(longest_start, mask=longest_start < 0)]


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Add what each document shares verbatim with the benchmark.

    A match is a run of at least ``window`` consecutive words of an item, or a
    whole item that is shorter.  New columns: ``n_words``; ``n_hit``, the words
    inside any match; ``items``, the sorted ids of the items found that have one; the length
    ``longest_match`` and first word ``longest_start`` (NULL without a match)
    of the longest one.  NULL and empty texts have no words and no matches; an
    empty benchmark matches nothing.  The benchmark is searched in blocks of
    bounded size.  Each block after the first costs one more pass.
    """
    result = None
    session = docs.sparkSession
    for names, texts in _blocks(benchmark, item, item_text):
        shared = session.sparkContext.broadcast(_suffixes(names, texts, window))

        def start(shared=shared):
            return lambda column: _search(shared.value, column)

        if result is None:
            result = add_columns(docs, text, FIELDS, start, keep)
            continue
        ensure_checkpoint_dir(session)
        if keep is not None and text not in keep:
            return find_matches(docs, benchmark, text, item, item_text, window).select(
                *keep, "n_words", "n_hit", "items", "longest_match", "longest_start")
        earlier = result.withColumnsRenamed({"hits": "_hits", "items": "_items", "longest_match": "_longest",
                                             "longest_start": "_start"}).checkpoint()
        longer = F.col("longest_match") > F.col("_longest")
        result = add_columns(earlier, text, FIELDS, start).withColumns({
            "hits": F.concat("_hits", "hits"), "items": F.array_sort(F.array_union("_items", "items")),
            "longest_match": F.greatest("longest_match", "_longest"),
            "longest_start": F.when(longer, F.col("longest_start")).otherwise(F.col("_start")),
        }).drop("_hits", "_items", "_longest", "_start")
    return result.withColumn("n_hit", _covered(F.col("hits"))).drop("hits")


def _covered(spans: Column) -> Column:
    """Words inside at least one span."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), zero, lambda s, x: F.struct(
        (s.n + F.greatest(x.end - F.greatest(x.start, s.end), F.lit(0))).alias("n"),
        F.greatest(s.end, x.end).alias("end")), lambda s: s.n)


def contaminated(least_share: float = 0.05) -> Column:
    """Whether at least this share of a document's words, and at least one, is inside matches."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share).cast("decimal(10,6)"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05, text: str = "text",
                  **columns) -> DataFrame:
    """Drop documents of which at least ``least_share`` of the words are benchmark matches.

    All columns stay as they are, also those named like a column of the matches.
    """
    plain = docs.toDF(*(f"_column_{i}" for i in range(len(docs.columns))))
    found = find_matches(plain, benchmark, text=plain.columns[position(docs, text)], **columns)
    return found.where(~contaminated(least_share)).select(*plain.columns).toDF(*docs.columns)
