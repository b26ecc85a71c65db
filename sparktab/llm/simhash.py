"""SimHash near-duplicates, found by multi-index hashing.

A document's fingerprint has a bit set where more than half of the 64-bit
hashes of its word shingles have it set.  Documents whose fingerprints differ
in few bits are near copies.  Fingerprints are cut into two halves.  If two
of them differ in at most 4 bits, one half differs in at most 2, so the
Hamming balls of radius 1 around both halves share a value.  Every distinct
fingerprint is stored in the index under the balls of its halves (66 short
rows), matches are fetched by an equality join, and the complete distance is
verified.  With 32-bit keys, the number of false candidates stays small up to
billions of distinct fingerprints.  Entries crowded by one large family of near
copies are linked without comparing all their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.components import components
from sparktab.llm.texts import INK_BYTES, add_columns, cut, position
from sparktab.session import ensure_checkpoint_dir

SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints in one index entry up to which all their pairs are compared.
CROWD = 128


def _fingerprints(texts: pa.Array, size: int) -> list:
    words = cut(texts, INK_BYTES)
    counts = words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    offsets = np.concatenate(([0], np.cumsum(shingles)))
    row = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(offsets[-1]) - offsets[row] + words.first[row]
    begins = words.starts[first].tolist()
    ends = (words.starts[np.minimum(first + size, words.first[row + 1])] - 1).tolist()
    body, digest = words.text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(body[a:b], SEED) for a, b in zip(begins, ends)), np.uint64, len(begins))
    ones = np.zeros((len(counts), 64), np.int64)
    for at in range(0, len(hashes), BLOCK):
        rows = row[at:at + BLOCK]
        bits = np.unpackbits(hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        ones[rows[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > shingles[:, None], axis=1).view(">i8")[:, 0]
    return [pa.array(majority.astype(np.int64))]


def fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 5,
                keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long): the SimHash of each text's word shingles.

    A-Z are lower-cased and words are parted by white space.  Repeated
    shingles count each time.  A text with fewer words than a shingle has one
    shingle of all its words; NULL and texts without words have fingerprint 0.
    """
    return add_columns(docs, text, "fingerprint long",
                       lambda: lambda column: _fingerprints(column, shingle_words), keep)


def _flips(bits: int) -> F.Column:
    """An empty mask, then one mask for each single bit."""
    return F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(bits)))


def _links_by_shared_points(table: DataFrame) -> DataFrame:
    """Link every fingerprint to the smallest one that shares a value within 2 bits of both.

    Fingerprints share such a value exactly if they differ in at most 4 bits, so
    these links join the same groups as all pairs would.  The work grows with
    the number of fingerprints (2,081 values each), not with its square.
    """
    one = table.select("f", F.posexplode(_flips(64)).alias("i", "first"))
    two = one.select("f", "i", "first", F.posexplode(_flips(64)).alias("j", "second")).where("i < j or j = 0 and i = 0")
    points = two.select("f", F.col("f").bitwiseXOR(F.col("first")).bitwiseXOR(F.col("second")).alias("point"))
    least = points.groupBy("point").agg(F.min("f").alias("a"), F.max("f").alias("b")).where("a < b").select("point", "a")
    return points.join(least, "point").where("a < f").select("a", F.col("f").alias("b")).distinct()


def near_links(fingerprints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b), a < b, between distinct fingerprints that differ in at most 4 bits.

    ``fingerprints`` has one column of distinct longs.  Fingerprints that are
    near each other are always connected by links.  An index entry with up to
    ``crowd`` fingerprints yields its pairs; the fingerprints of fuller entries
    are linked through the values that they share, so no entry makes more than
    ``crowd`` links for each of its members.
    """
    table = fingerprints.toDF("f")
    half = F.array(F.shiftrightunsigned("f", 32), F.col("f").bitwiseAND(0xFFFFFFFF) + F.lit(1 << 32))
    stored = (table.select("f", F.explode(half).alias("half"))
              .select("f", "half", F.posexplode(_flips(32)).alias("flip", "mask"))
              .select("f", F.col("half").bitwiseXOR(F.col("mask")).alias("key"), F.col("flip").cast("byte").alias("flip")))
    full = stored.groupBy("key").count().where(F.col("count") > crowd).select("key").checkpoint()
    near = (F.col("x.f") < F.col("y.f")) & (F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= 4)
    # Two balls share up to 33 values.  Equal halves meet at the value itself, others where the flips are in this order.
    once = (F.col("y.flip") == 0) | ((F.col("x.flip") > 0) & (F.col("x.flip") < F.col("y.flip")))
    sparse = stored.join(full, "key", "left_anti")
    pairs = (sparse.alias("x").join(sparse.alias("y"), (F.col("x.key") == F.col("y.key")) & near & once)
             .select(F.col("x.f").alias("a"), F.col("y.f").alias("b")))
    crowded = stored.join(full, "key", "left_semi").select("f").distinct()
    return pairs.union(_links_by_shared_points(crowded)).distinct()


def near_groups(docs: DataFrame, text: str = "text", row_id: str = "doc_id", shingle_words: int = 5,
                keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id reachable over links of at most 4 bits.

    Equal fingerprints count once, however many documents share them, so large
    groups of copies add no pairs.  Documents without words are linked to each
    other like any others.  Rows that share an id keep their own fingerprints.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprint(docs, text, shingle_words, keep)
    marked = marked.select(*(c for c in marked.columns if c.lower() != "component_id")).checkpoint()
    row_id = marked.columns[position(marked, row_id)]
    first = marked.groupBy("fingerprint").agg(F.min(row_id).alias("_first")).checkpoint()
    roots = components(near_links(first.select("fingerprint"))).toDF("fingerprint", "_root").join(first, "fingerprint")
    least = roots.groupBy("_root").agg(F.min("_first").alias("_least"))
    known = (first.join(roots.join(least, "_root").select("fingerprint", "_least"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("_least", "_first").alias("component_id")))
    return marked.join(known, "fingerprint").select(*marked.columns, "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", shingle_words: int = 5) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Rows that are equal in id and text count as one.  Rows without an id stay.
    """
    row_id = docs.columns[position(docs, row_id)]
    text = docs.columns[position(docs, text)]
    groups = near_groups(docs, text, row_id, shingle_words, [row_id])
    copies = (groups.groupBy(row_id).agg(F.bool_or(F.col(row_id) == F.col("component_id")).alias("first"))
              .where("not first").select(row_id))
    return (docs.join(copies, row_id, "left_anti")
            .select(F.struct(*docs.columns).alias("row"), F.col(row_id).alias("id"), F.xxhash64(text).alias("hash"))
            .dropDuplicates(["id", "hash"]).select("row.*"))
