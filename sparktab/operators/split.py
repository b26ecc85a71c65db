"""Reproducible exact-size splits, folds and bootstrap samples.

Every assignment comes from a seeded hash of the row id and an exact rank, so
sizes are exact and the same input and seed give the same assignment however
the data is partitioned (unlike ``randomSplit`` or ``sampleBy``).  Only class
counts, which are bounded by the number of classes, reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.functions.scalar import seeded_hash
from sparktab.operators.ranking import exact_rank


def _frac(x: float) -> Fraction:
    return Fraction(str(x))


def ceil_share(n: int, share: float) -> int:
    """ceil(share * n) in exact arithmetic."""
    return math.ceil(_frac(share) * n)


def largest_remainder(total: int, sizes: dict, ) -> dict:
    """Share ``total`` among classes in proportion to ``sizes``.

    Each class gets the floor of its exact quota; the rest go one by one to the
    largest remainders, ties to the smaller class value.
    """
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: Fraction(total * v, n) for k, v in sizes.items()}
    out = {k: math.floor(q) for k, q in exact.items()}
    left = total - sum(out.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - out[k]), k))
    for k in order[:left]:
        out[k] += 1
    return out


def _class_sizes(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r[label]: r["n"] for r in rows}


def _lookup(column: str, mapping: dict) -> F.Column:
    expr = None
    for k, v in mapping.items():
        cond = F.col(column).isNull() if k is None else (F.col(column) == F.lit(k))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr if expr is not None else F.lit(None)


def stratified_split(df: DataFrame, id_col: str, label: str, test_share: float = 0.2,
                     seed: int = 123, split_col: str = "split") -> DataFrame:
    """Train/test split keeping class shares; the test set has ceil(share n) rows."""
    sizes = _class_sizes(df, label)
    n = sum(sizes.values())
    quotas = largest_remainder(ceil_share(n, test_share), sizes)
    hashed = df.withColumn("_h", seeded_hash(seed, id_col))
    ranked = exact_rank(hashed, ["_h", id_col], [label], rank_col="_r", hashed=True, n_rows=n)
    is_test = F.col("_r") <= _lookup(label, quotas)
    return ranked.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop("_h", "_r")


def train_val_test_split(df: DataFrame, id_col: str, seed: int = 42, holdout_share: float = 0.2,
                         test_share_of_holdout: float = 0.5, split_col: str = "split") -> DataFrame:
    """Hold out ceil(0.2 n) rows, ceil(0.5 h) of them as test and the rest as validation."""
    n = df.count()
    held = ceil_share(n, holdout_share)
    n_test = ceil_share(held, test_share_of_holdout)
    hashed = df.withColumn("_h", seeded_hash(seed, id_col))
    ranked = exact_rank(hashed, ["_h", id_col], rank_col="_r", hashed=True, n_rows=n)
    split = (F.when(F.col("_r") <= n_test, "test").when(F.col("_r") <= held, "validation")
             .otherwise("train"))
    return ranked.withColumn(split_col, split).drop("_h", "_r")


def stratified_kfold(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = 123,
                     fold_col: str = "fold") -> DataFrame:
    """Class-balanced folds: within each class and overall, fold sizes differ by at most one.

    Rows are ranked by a seeded hash within each class; classes are laid end to
    end in label order and dealt round-robin into ``k`` folds.
    """
    sizes = _class_sizes(df, label)
    offsets, running = {}, 0
    for key in sorted(sizes, key=lambda v: (v is None, v)):
        offsets[key] = running
        running += sizes[key]
    hashed = df.withColumn("_h", seeded_hash(f"{seed}:fold", id_col))
    ranked = exact_rank(hashed, ["_h", id_col], [label], rank_col="_r", hashed=True, n_rows=running)
    fold = F.pmod(_lookup(label, offsets) + F.col("_r") - 1, F.lit(k)).cast("int")
    return ranked.withColumn(fold_col, fold).drop("_h", "_r")


def kfold(df: DataFrame, order_col: str, k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Contiguous folds in ``order_col`` order; the first n mod k folds get one extra row."""
    n = df.count()
    q, r = divmod(n, k)
    ranked = exact_rank(df, [order_col], rank_col="_r", n_rows=n)
    big = r * (q + 1)
    rank0 = F.col("_r") - 1
    fold = F.when(F.col("_r") <= big, F.floor(rank0 / F.lit(q + 1)))
    if q > 0:
        fold = fold.otherwise(F.lit(r) + F.floor((rank0 - F.lit(big)) / F.lit(q)))
    return ranked.withColumn(fold_col, fold.cast("int")).drop("_r")


def bootstrap_sample(df: DataFrame, id_col: str, share: float = 0.2, seed: int = 42,
                     draw_col: str = "draw") -> DataFrame:
    """Exactly floor(share n) draws with replacement, each uniform over the rows.

    Draw d picks the row whose exact rank (by a seeded hash of the id) equals
    hash(seed, d) mod n + 1; draws are generated and joined in parallel.
    """
    n = df.count()
    m = math.floor(_frac(share) * n)
    spark = df.sparkSession
    if n == 0 or m == 0:
        return df.limit(0).select(F.lit(1).cast("bigint").alias(draw_col), *df.columns)
    hashed = df.withColumn("_h", seeded_hash(f"{seed}:population", id_col))
    ranked = exact_rank(hashed, ["_h", id_col], rank_col="_r", hashed=True, n_rows=n).drop("_h")
    draws = (spark.range(1, m + 1).withColumnRenamed("id", draw_col)
             .withColumn("_r", F.pmod(seeded_hash(f"{seed}:draw", draw_col), F.lit(n)) + 1))
    return draws.join(ranked, "_r").drop("_r")
