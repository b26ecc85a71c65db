"""MinHash near-duplicates: fast similarity sketches, banding, and a check of whole shingle sets.

A sketch has a fixed number of bins.  In each round every shingle of a document
is hashed to a bin and a value, and a bin keeps its smallest value; values of
later rounds are larger.  Rounds stop once all bins are filled.  After as many
rounds as there are bins, each further round puts all shingles into one given
bin, so even the smallest set fills its sketch.  Two sketches agree in a bin
with the probability of the sets' similarity, as sharply concentrated as with
one hash function for each bin, but a long text needs only a few rounds.

Bins are joined into bands, and sets that agree in a whole band are candidates.
The members of a band's bucket are first compared with one of them.  Only
members that stay in different groups after that are compared with each other:
all of them in small buckets, and in crowded ones those that share one of their
rarest shingles.  So the work grows with the size of a family of near copies,
not with its square.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.components import components
from sparktab.llm.texts import INK_BYTES, Words, add_columns, cut, position
from sparktab.session import ensure_checkpoint_dir

#: Bins in a band.
BAND = 5
#: Chance that two sets just similar enough share no band.
MISS = 1e-8
#: Members of a bucket up to which all their pairs may be compared.
CROWD = 16
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bands_for(percent: int) -> int:
    """Bands needed for sets of a similarity to share one, but for a chance of ``MISS``."""
    return 1 if percent == 100 else math.ceil(math.log(MISS) / math.log1p(-(percent / 100) ** BAND))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of every word, from its bytes in groups of eight."""
    starts, text = words.starts, np.concatenate((words.text, np.zeros(8, np.uint8)))
    sizes = np.diff(starts) - 1
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes, left = sizes.astype(np.uint64), np.arange(len(sizes))
    for at in range(0, int(sizes.max(initial=0)), 8):
        left = left[sizes[left] > at]
        over = np.uint64(8) * (8 - np.minimum(sizes[left] - at, 8)).astype(np.uint64)
        part = eight[starts[left] + at] << over
        hashes[left] = _mix((hashes[left] + GOLDEN) ^ part)
    return hashes


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, and where each text's begin."""
    words = cut(texts, INK_BYTES)
    hashes = np.concatenate((_word_hashes(words), np.zeros(size, np.uint64)))
    counts = words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(shingles)))
    row = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(ends[-1]) - ends[row] + words.first[row]
    whole = np.zeros(len(row), np.uint64)
    for i in range(size):
        # A text with fewer words has one shingle of all of them.
        whole = _mix(whole * GOLDEN + np.where(first + i < words.first[row + 1], hashes[first + i], np.uint64(0)) + np.uint64(i + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        whole[a:b].sort()
    fresh = np.ones(len(whole), bool)
    fresh[1:] = (whole[1:] != whole[:-1]) | (row[1:] != row[:-1])
    return whole[fresh], np.searchsorted(row[fresh], np.arange(len(counts) + 1))


def sketch(values: np.ndarray, begins: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketches (sets x bins) of sets of hashes; an empty set keeps the largest number in all bins."""
    sets, empty = len(begins) - 1, np.uint64(2**64 - 1)
    table = np.full(sets * bins, empty)
    row = np.repeat(np.arange(sets), np.diff(begins))
    for turn in range(2 * bins):
        if not len(values):
            break
        mixed = _mix(values + np.uint64(int(GOLDEN) * (turn + 1) % 2**64))
        place = (mixed & np.uint64(0xFFFF)).astype(np.int64) * bins >> 16 if turn < bins else turn - bins
        np.minimum.at(table, row * bins + place, np.uint64(turn << 48) | mixed >> np.uint64(16))
        unfilled = (table.reshape(sets, bins) == empty).any(axis=1)[row]
        values, row = values[unfilled], row[unfilled]
    return table.reshape(sets, bins)


def _longs(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.ascontiguousarray(numbers).view(np.int64))


def _describe(texts: pa.Array, size: int, bands: int) -> list[pa.Array]:
    """Set size, a 128-bit key of the set, and the key of each band."""
    values, begins = shingle_sets(texts, size)
    counts = np.diff(begins)
    sums = np.zeros((len(counts), 2), np.uint64)
    for i, salt in enumerate((GOLDEN, ~GOLDEN)):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(values ^ salt), dtype=np.uint64)))
        sums[:, i] = total[begins[1:]] - total[begins[:-1]]
    parts = sketch(values, begins, bands * BAND).reshape(len(counts), bands, BAND)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(counts), 1))
    for i in range(BAND):
        keys = _mix(keys * GOLDEN + parts[:, :, i])
    ends = np.arange(len(counts) + 1, dtype=np.int32)
    key = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(16 * ends), pa.py_buffer(sums)])
    return [pa.array(counts), key, _longs(keys.ravel(), bands * ends)]


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    joined = pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a")
    common = F.size(F.array_intersect("x", "y"))
    return joined.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def _fits(x: str, y: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def _pairs_by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that can be similar enough, by their rarest shingles.

    ``members`` has the node and the ``root`` of its group.  With the shingles
    of every set ordered from rare to frequent, the first one that two similar
    sets share stands near the beginning of both, for what comes before it is
    not shared.  So only the beginnings are matched, and both positions must
    leave enough shingles.  Edits give a copy rare shingles of its own, which
    push back those of its family.  No similar pair is lost.
    """
    tokens = members.join(sets, "node").select("node", "root", F.explode("shingles").alias("shingle"))
    common = tokens.groupBy("shingle").count()
    ordered = (tokens.join(common, "shingle").groupBy("node", "root")
               .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("all")).withColumn("n", F.size("all")))
    begin = F.slice("all", F.lit(1), F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1)
    heads = (ordered.select("node", "root", "n", F.posexplode(begin).alias("before", "x")).where("x.count > 1")
             .select("node", "root", "n", (F.col("n") - F.col("before")).alias("left"), F.col("x.shingle").alias("shingle")).checkpoint())
    x, y = heads.alias("x"), heads.alias("y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.root") != F.col("y.root")) & enough)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _links(members: DataFrame, sets: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Links that connect all similar sets; ``members`` has the node, its set size ``n`` and a band ``key``."""
    # Each bucket picks its first member anew, so a member meets a different one in every band.
    turn = F.xxhash64("key", "node").alias("turn")
    buckets = members.groupBy("key").agg(F.min(F.struct(turn, "node", "n")).alias("first"), F.count("*").alias("size")).where("size > 1")
    held = members.join(buckets, "key").where(F.col("node") != F.col("first.node"))
    pairs = held.where(_fits("n", "first.n", percent)).select(
        F.least("first.node", "node").alias("a"), F.greatest("first.node", "node").alias("b")).distinct()
    links = _similar(pairs, sets, percent).checkpoint()
    # What is left: members of one bucket in different groups, neither of them the first member.
    others = (held.where("size > 2").select("key", "node", "n", "size").join(components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    mixed = others.join(others.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high"), "key")
    mixed = mixed.select("key", "node", "n", "root", "size").checkpoint()
    x, y = (mixed.where(F.col("size") <= crowd).alias(name) for name in "xy")
    few = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
                  & (F.col("x.root") != F.col("y.root")) & _fits("x.n", "y.n", percent))
           .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    many = _pairs_by_rare_shingles(mixed.where(F.col("size") > crowd).select("node", "root").distinct(), sets, percent)
    return links.union(_similar(few.union(many).distinct(), sets, percent))


def near_groups(docs: DataFrame, text: str = "text", row_id: str = "doc_id", shingle_words: int = 5, percent: int = 85,
                keep: list[str] | None = None, crowd: int = CROWD) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked if the shingles that they share make up at least
    ``percent`` of those that either has.  A-Z are lower-cased and words are
    parted by white space; a text with fewer words than a shingle has one
    shingle of all its words.  Texts without words have no shingles and no
    links, nor have rows without an id.  Equal sets count once, however many
    documents share them.  ``crowd`` decides only which of two exact ways finds
    the last links of a bucket.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row_id, text = docs.columns[position(docs, row_id)], docs.columns[position(docs, text)]
    keep = docs.columns if keep is None else keep
    keep = [c for c in keep if c.lower() not in ("n_shingles", "component_id", "_set", "_bands")]
    bands = bands_for(percent)
    marked = add_columns(docs, text, "n_shingles long, _set binary, _bands array<long>",
                         lambda: lambda column: _describe(column, shingle_words, bands), keep).checkpoint()
    nodes = (marked.where((F.col("n_shingles") > 0) & F.col(row_id).isNotNull())
             .groupBy("_set").agg(F.min(row_id).alias("_first"), F.first("n_shingles").alias("n"), F.first("_bands").alias("_bands"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    members = nodes.select("node", "n", F.explode("_bands").alias("key"))
    shared = members.groupBy("key").count().where("count > 1").select("key")
    members = members.join(shared, "key").checkpoint()
    # Only texts with a candidate are read again.
    wanted = members.select("node").distinct().join(nodes, "node").select("node", F.col("_first").alias("_id"), F.col("_set").alias("_known"))
    texts = docs.select(F.col(row_id).alias("_id"), F.col(text).alias("_text")).join(wanted, "_id")

    def whole(column: pa.Array) -> list[pa.Array]:
        return [_describe(column, shingle_words, 1)[1], _longs(*shingle_sets(column, shingle_words))]

    sets = (add_columns(texts, "_text", "_set binary, shingles array<long>", lambda: whole, ["node", "_known"])
            .where("_set = _known").select("node", "shingles").checkpoint())
    roots = components(_links(members, sets, percent, crowd)).join(nodes.select("node", "_first"), "node")
    least = roots.groupBy("root").agg(F.min("_first").alias("component_id"))
    known = (nodes.select("node", "_set", "_first").join(roots.select("node", "root").join(least, "root"), "node", "left")
             .select("_set", F.coalesce("component_id", "_first").alias("component_id")))
    return (marked.join(known, "_set", "left")
            .select(*keep, "n_shingles", F.when((F.col("n_shingles") > 0) & F.col(row_id).isNotNull(), F.col("component_id"))
                    .otherwise(F.col(row_id)).alias("component_id")))
