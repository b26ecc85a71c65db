"""Exact ranks without funnelling a table through one task.

A plain ``row_number()`` over a global (or per-class) window sends every row
of the window to a single task.  Instead, rows are cut into many buckets that
are contiguous in the sort order, the bucket sizes are counted with a small
aggregation, their running offsets are computed over that small count table,
and each row's rank is its bucket offset plus its position inside the bucket.
The only per-row window is partitioned by bucket, so the work spreads over as
many tasks as there are buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.functions.scalar import HASH_BITS, quoted

ROWS_PER_BUCKET = 250_000


def bucket_bits_for(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of bucket bits so that buckets hold about ``rows_per_bucket`` rows."""
    want = max(1, math.ceil(n_rows / rows_per_bucket))
    return max(0, math.ceil(math.log2(want)))


def _with_bucket(df: DataFrame, key: str, hashed: bool, bits: int) -> DataFrame:
    if bits == 0:
        return df.withColumn("_bucket", F.lit(0))
    if hashed:
        return df.withColumn("_bucket", F.shiftright(quoted(key), HASH_BITS - bits).cast("int"))
    n_buckets = 1 << bits
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.select(quoted(key).cast("double").alias("_k")).approxQuantile(
        "_k", probs, 1.0 / (4 * n_buckets))
    splits = [-math.inf] + sorted(set(cuts)) + [math.inf]
    keyed = df.withColumn("_bucket_key", quoted(key).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket_d",
                       handleInvalid="keep")
            .transform(keyed)
            .withColumn("_bucket", F.col("_bucket_d").cast("int"))
            .drop("_bucket_key", "_bucket_d"))


def exact_rank(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
               rank_col: str = "rank", hashed: bool = False, n_rows: int | None = None,
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the 1-based rank of each row by ``order_cols`` within ``partition_cols``.

    ``order_cols`` must give a total order (end with a unique column).  When
    ``hashed`` is true the first order column is a uniform 60-bit hash and
    buckets come from its top bits; otherwise bucket bounds come from
    approximate quantiles of the first order column.  Either way the ranks are
    exact: the bounds only decide how the work is spread.
    """
    if n_rows is None:
        n_rows = df.count()
    bits = bucket_bits_for(n_rows, rows_per_bucket)
    parts = [quoted(c) for c in partition_cols]
    bucketed = _with_bucket(df, order_cols[0], hashed, bits)
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # This window runs over the bucket-count table: one row per partition and bucket.
    running = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.withColumn("_offset", F.sum("_size").over(running) - F.col("_size")).drop("_size")
    joined = bucketed.join(offsets, [*partition_cols, "_bucket"])
    within = Window.partitionBy(*parts, "_bucket").orderBy(*[quoted(c) for c in order_cols])
    ranked = joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
    return ranked.select(*[quoted(c) for c in df.columns], rank_col)
