"""Term statistics by chunk factorization, and an audit of how far sources diverge in their wording.

A text is cut at white space into chunks such as ``(see`` or ``world's,``.  The
chunks of every document are counted, but each globally distinct chunk is
searched for terms only once; the terms then take over the counts of their
chunks.  A corpus repeats its chunks so often that this saves nearly all
pattern matching.

Both steps merge records that stand side by side after a distributed sort: one
for each chunk, or term, and language.  A record holds occurrences by source
and the ids of its first few documents.  So many ids as a term needs documents
are enough to tell exactly whether it has them, however its chunks overlap, and
keep the records of the commonest words short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktab.llm.texts import INK_BYTES, cut, portions, position
from sparktab.session import ensure_checkpoint_dir

#: Bytes of terms: ASCII letters and all other alphabets.
TERM_BYTES = np.array([chr(b).isalpha() and b < 128 or b > 127 for b in range(256)])
#: Bytes of text whose chunks are counted together.
BLOCK = 16 << 20

#: ``docs`` holds document ids, ``uses`` pairs of a source's hash and a count, all as 8-byte numbers.
RECORD = "word string, lang string, docs binary, uses binary"
NAMES = ["word", "lang", "docs", "uses"]


def _coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Place of every value among the distinct ones, and these."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(np.int64), np.diff(ends) // 8


def _binary(numbers: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """Binary column of numbers that are sorted by row."""
    ends = (8 * np.searchsorted(row, np.arange(rows + 1))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(numbers))])


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Mask of the places where one of several columns differs from the row before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _columns(rows: int, row: np.ndarray, doc: np.ndarray, use_row: np.ndarray, source: np.ndarray,
             count: np.ndarray, most: int) -> list[pa.Array]:
    """``docs`` with at most ``most`` distinct ids a row, and ``uses`` with one sum for each source of a row.

    Ids are sorted by row and id, counts by row and source.
    """
    fresh = _heads(row, doc)
    row, doc = row[fresh], doc[fresh]
    starts = np.searchsorted(row, np.arange(rows))
    few = np.arange(len(row)) - starts[row] < most
    heads = np.flatnonzero(_heads(use_row, source))
    sums = np.add.reduceat(count, heads) if len(heads) else count
    uses = np.stack([source[heads], sums], axis=1).ravel()
    return [_binary(doc[few], row[few], rows), _binary(uses, np.repeat(use_row[heads], 2), rows)]


def _count(texts: pa.Array, lang: pa.Array, source: np.ndarray, first_id: int, most: int) -> pa.RecordBatch:
    """One record for each chunk and language of some documents."""
    langs, names = _coded(lang)
    order = np.lexsort((source, langs))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    words = cut(texts, INK_BYTES)
    codes, chunks = _coded(words.array())
    keys = codes * len(order) + place[words.rows()]
    keys.sort()
    heads = np.flatnonzero(_heads(keys))
    chunk, doc = np.divmod(keys[heads], max(len(order), 1))
    which = langs[order][doc]
    new = _heads(chunk, which)
    row, first = np.cumsum(new) - 1, np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pc.utf8_rtrim(chunks.take(pa.array(chunk[first])).cast(pa.string()), " "), names.take(pa.array(which[first])),
         *_columns(len(first), row, first_id + doc, row, source[order][doc], np.diff(np.append(heads, len(keys))), most)],
        names=NAMES)


def _count_chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Records of the chunks in (text, lang, source hash), for blocks of documents."""
    held, size, first_id = [], 0, TaskContext.get().partitionId() << 40

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        return _count(rows.column(0), rows.column(1), rows.column(2).to_numpy(), first_id, most)

    for batch in batches:
        for part in portions(batch, 0, BLOCK):
            more = pc.sum(pc.binary_length(part.column(0))).as_py()
            if held and size + more > BLOCK:
                yield block()
                first_id, held, size = first_id + sum(b.num_rows for b in held), [], 0
                pa.default_memory_pool().release_unused()
            held.append(part)
            size += more
    if held:
        yield block()


def _merge(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring records of the same word and language into one."""
    last = None
    for batch in batches:
        batch = batch.select(NAMES)
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        word, lang = _coded(batch.column(0))[0], _coded(batch.column(1))[0]
        new = _heads(word, lang)
        run, heads = np.cumsum(new) - 1, pa.array(np.flatnonzero(new))
        (docs, n_docs), (uses, n_uses) = _numbers(batch.column(2)), _numbers(batch.column(3))
        row, use_row = np.repeat(run, n_docs), np.repeat(run, n_uses // 2)
        by_doc, by_source = np.lexsort((docs, row)), np.lexsort((uses[::2], use_row))
        merged = pa.RecordBatch.from_arrays(
            [batch.column(0).take(heads), batch.column(1).take(heads),
             *_columns(len(heads), row[by_doc], docs[by_doc], use_row[by_source], uses[::2][by_source],
                       uses[1::2][by_source], most)], names=NAMES)
        last = merged.slice(len(heads) - 1)
        yield merged.slice(0, len(heads) - 1)
    if last is not None:
        yield last


def _find_terms(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Records of the terms in chunks; a chunk that repeats a term multiplies its counts."""
    code, distinct = _coded(chunks.column(0))
    words = cut(distinct, TERM_BYTES)
    terms, names = _coded(words.array())
    found, times = np.unique(words.rows() * max(len(names), 1) + terms, return_counts=True)
    owner, term = np.divmod(found, max(len(names), 1))
    first = np.searchsorted(owner, np.arange(len(distinct) + 1))
    copies = np.diff(first)[code]
    row = np.repeat(np.arange(len(code)), copies)
    pick = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies) + first[code][row]
    out = chunks.take(pa.array(row))
    uses, width = _numbers(out.column(3))
    uses = uses.copy()
    uses[1::2] *= np.repeat(times[pick], width // 2)
    return pa.RecordBatch.from_arrays(
        [pc.utf8_rtrim(names.take(pa.array(term[pick])).cast(pa.string()), " "), out.column(1), out.column(2),
         _binary(uses, np.repeat(np.arange(len(row)), width), len(row))], names=NAMES)


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                min_docs: int = 1) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a language: lang, term, and ``uses``.

    ``uses`` lists the occurrences by source: an array of (``source_hash``, the
    xxhash64 of the source, and ``n``).  Terms are runs of letters with A-Z
    lower-cased.  NULL in any of the three columns counts as an empty string,
    and repeated rows are documents of their own.
    """
    text, lang, source = (docs.columns[position(docs, c)] for c in (text, lang, source))
    texts = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"), F.coalesce(docs[lang], F.lit("")).alias("lang"),
                        F.xxhash64(F.coalesce(docs[source], F.lit(""))).alias("source"))
    uses = "lang string, term string, uses array<struct<source_hash long, n long>>"
    use = pa.struct([("source_hash", pa.int64()), ("n", pa.int64())])

    def to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_terms, _merge(batches, min_docs))

    def to_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merge(batches, min_docs):
            batch = batch.filter(pa.array(_numbers(batch.column(2))[1] >= min_docs))
            numbers, width = _numbers(batch.column(3))
            pairs = pa.StructArray.from_arrays([pa.array(numbers[::2]), pa.array(numbers[1::2])], fields=list(use))
            ends = np.concatenate(([0], np.cumsum(width // 2))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.ListArray.from_arrays(ends, pairs)],
                                             names=["lang", "term", "uses"])

    chunks = texts.mapInArrow(lambda batches: _count_chunks(batches, min_docs), RECORD)
    key = F.xxhash64("word", "lang")
    terms = (chunks.withColumn("key", key).repartition("key").sortWithinPartitions("key")).mapInArrow(to_terms, RECORD)
    return (terms.withColumn("key", key).repartition("key").sortWithinPartitions("key")).mapInArrow(to_counts, uses)


def _share(*of: str | Column) -> Column:
    """Smoothed share of a term in billionths, in whole numbers: 1 + floor(10^9 (count + 5) / (total + 5 terms))."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in of)
    count, whole = count.cast("decimal(20,0)"), (total + 5 * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", (count + 5) * F.lit(10**9).cast("decimal(10,0)"), whole)


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum, over the terms of a task, how far the shares of every two sources of a language are apart.

    A row has a term's language, the occurrences ``n`` by source, and the totals
    of the language's sources in the same order.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, names = _coded(batch.column(0))
        for code, name in enumerate(names.to_pylist()):
            rows = batch.filter(pa.array(langs == code))
            n = rows.column(1).flatten().to_numpy().reshape(len(rows), -1)
            if name not in sums:
                sums[name] = np.zeros((n.shape[1], n.shape[1]), np.int64)
            for i in range(n.shape[1]):
                sums[name][i] += np.abs(n - n[:, i:i + 1]).sum(axis=0)
    for name, table in sums.items():
        for i, row in enumerate(table):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(row)), pa.array(np.full(len(row), i, np.int32)),
                 pa.array(np.arange(len(row), dtype=np.int32)), pa.array(row)], names=["lang", "i", "j", "value"])


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               min_docs: int = 30, top: int = 50) -> DataFrame:
    """How far the sources of each language differ in their wording, and by which terms.

    A language keeps the terms of at least ``min_docs`` of its documents, and
    every source gets a smoothed share of each kept term.  Part ``pair`` holds,
    for every two sources of a language, the summed absolute difference of
    their shares.  Part ``term`` holds the ``top`` terms that a source uses
    more than its language does.  Columns: lang, source, part, item, value,
    rank (from 1 per source and part).  Sources without any kept term take part
    with count 0; without kept terms, all differences are 0.  NULL counts as an
    empty string, and an empty table has no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = term_counts(docs, text, lang, source, min_docs).withColumn(
        "n", F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["n"])).checkpoint()
    uses = counts.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses").alias("source_hash", "n"))
    langs = counts.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    lang, source = (F.coalesce(docs.columns[position(docs, c)], F.lit("")) for c in (lang, source))
    sources = (docs.select(lang.alias("lang"), source.alias("source")).distinct()
               .withColumn("source_hash", F.xxhash64("source"))
               .join(uses.groupBy("lang", "source_hash").agg(F.sum("n").alias("total")), ["lang", "source_hash"], "left")
               .join(langs, "lang", "left").na.fill(0)).checkpoint()

    value = _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")
    marked = (uses.join(sources, ["lang", "source_hash"]).withColumn("value", value).where("value > 0")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    listed = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "source_hash", "total"))).alias("all"),
                                         F.first("terms").alias("terms"))
    found = F.map_from_entries("uses")
    shares = counts.join(listed, "lang").withColumn("found", found).select("lang", F.transform("all", lambda s: _share(
        F.coalesce(F.element_at("found", s["source_hash"]), F.lit(0)), s["total"], F.col("terms"))).alias("shares"))
    places = listed.select("lang", F.posexplode("all").alias("i", "x"))
    pairs = places.join(places.select("lang", F.col("i").alias("j"), F.col("x").alias("y")), "lang").where("i <> j")
    summed = (shares.mapInArrow(_differences, "lang string, i int, j int, value long")
              .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    apart = pairs.join(summed, ["lang", "i", "j"], "left").select(
        "lang", F.col("x.source").alias("source"), F.lit("pair").alias("part"), F.col("y.source").alias("item"),
        F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    return terms.union(apart.withColumn("rank", F.row_number().over(order)))
