"""Exact quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer.  Here a quantile sketch first brackets each wanted position.  A second
pass counts the distinct values inside the brackets and only the number of rows
between them, so that the sorted remainder is a small share of the column.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.functions.scalar import quoted

SKETCH_ACCURACY = 10_000


def _bracket_ends(probs: Sequence[float], accuracy: int) -> list[float]:
    """Sketch probabilities on both sides of each wanted one, beyond the error of the sketch."""
    margin = 4.0 / accuracy
    return [end for p in probs for end in (max(0.0, p - margin), min(1.0, p + margin))]


def _cell(v: F.Column, ends: F.Column, n: F.Column, n_probs: int, accuracy: int) -> tuple[F.Column, F.Column]:
    """Where a value counts: at itself inside a bracket, else just above the bracket before it.

    Below ``accuracy`` values a bracket could miss its neighbouring positions, and
    all values are kept.
    """
    brackets = [(ends[2 * i], ends[2 * i + 1]) for i in range(n_probs)]
    inside = reduce(operator.or_, [v.between(lo, hi) for lo, hi in brackets], n < accuracy)
    before = F.array_max(F.array(*[F.when(v > hi, hi) for _, hi in brackets]))
    return F.when(inside, v).otherwise(before), ~inside


def aggregate_with_quantiles(df: DataFrame, by: Sequence[str], aggs: Sequence[F.Column], values: Sequence[F.Column],
                             probs: Sequence[float], accuracy: int | None = None,
                             sketch_accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """``df.groupBy(by).agg(aggs)`` with an array ``_q<i>`` of the quantiles of each of ``values``.

    Quantiles interpolate linearly between order statistics.  They are NULL for a
    group without values.  ``values`` are doubles without NaN.  With ``accuracy``
    they are approximate, from one sketch and one pass.
    """
    keys = [quoted(k) for k in by]
    if accuracy is not None:
        return df.groupBy(*keys).agg(*aggs, *[F.percentile_approx(v, list(probs), accuracy).alias(f"_q{i}")
                                              for i, v in enumerate(values)])
    rows = df.select(*[k.alias(f"_k{j}") for j, k in enumerate(keys)],
                     *[v.cast("double").alias(f"_v{i}") for i, v in enumerate(values)])
    groups = [f"_k{j}" for j in range(len(by))]
    ends = _bracket_ends(probs, sketch_accuracy)
    sketches = rows.groupBy(*groups).agg(*[
        agg for i in range(len(values))
        for agg in (F.percentile_approx(f"_v{i}", ends, sketch_accuracy).alias(f"_ends{i}"),
                    F.count(f"_v{i}").alias(f"_n{i}"))])

    cells = []
    for i in range(len(values)):
        place, between = _cell(F.col(f"_v{i}"), F.col(f"_ends{i}"), F.col(f"_n{i}"), len(probs), sketch_accuracy)
        cells.append(F.struct(F.lit(i).alias("_i"), F.col(f"_v{i}").isNotNull().alias("_some"),
                              place.alias("_place"), between.alias("_between")))
    counts = (_join_groups(rows, sketches, groups)
              .select(*groups, F.inline(F.array(*cells))).filter("_some")
              .groupBy(*groups, "_i", "_place", "_between").agg(F.count(F.lit(1)).alias("_rows")))

    column = Window.partitionBy(*groups, "_i")
    running = column.orderBy("_place", "_between").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select("*", F.sum("_rows").over(running).alias("_last"), F.sum("_rows").over(column).alias("_n"))
    positions = [F.lit(float(p)) * (F.col("_n") - 1) + 1 for p in probs]
    found = placed.groupBy(*groups, "_i").agg(*[
        agg for j, at in enumerate(positions)
        for agg in (F.min(F.when(F.col("_last") >= F.floor(at), F.col("_place"))).alias(f"_lo{j}"),
                    F.min(F.when(F.col("_last") >= F.ceil(at), F.col("_place"))).alias(f"_hi{j}"),
                    F.max(at - F.floor(at)).alias(f"_part{j}"))])
    quantiles = F.array(*[F.when(F.col(f"_lo{j}") == F.col(f"_hi{j}"), F.col(f"_lo{j}"))
                          .otherwise(F.col(f"_lo{j}") * (1 - F.col(f"_part{j}")) + F.col(f"_hi{j}") * F.col(f"_part{j}"))
                          for j in range(len(probs))])
    wide = found.groupBy(*groups).agg(*[F.first(F.when(F.col("_i") == i, quantiles), ignorenulls=True).alias(f"_q{i}")
                                        for i in range(len(values))])
    stats = df.groupBy(*[k.alias(g) for k, g in zip(keys, groups)]).agg(*aggs)
    joined = _join_groups(stats, wide, groups)
    return joined.select(*[F.col(g).alias(k) for g, k in zip(groups, by)],
                         *[quoted(c) for c in joined.columns if c not in groups])


def _join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the columns of each group's single row; NULL is a group like any other."""
    if not groups:
        # Both sides of a global aggregate: the right one has exactly one row.
        return left.crossJoin(F.broadcast(right))
    named = right.withColumnsRenamed({g: f"_of{g}" for g in groups})
    same = reduce(operator.and_, [F.col(g).eqNullSafe(F.col(f"_of{g}")) for g in groups])
    return left.join(named, same, "left").drop(*[f"_of{g}" for g in groups])


def medians(df: DataFrame, columns: Sequence[str], value, relative_error: float = 0.0) -> dict[str, float | None]:
    """Median of each column as ``value(column)`` reads it; approximate with ``relative_error``."""
    row = aggregate_with_quantiles(df, [], [F.count(F.lit(1)).alias("_rows")], [value(c) for c in columns], [0.5],
                                   int(1 / relative_error) if relative_error > 0 else None).first()
    return {c: row[f"_q{i}"][0] if row[f"_q{i}"] else None for i, c in enumerate(columns)}
