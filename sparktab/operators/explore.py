"""Exploratory statistics: frequencies, class balance, group rates, outliers,
correlations and approximate sketches.

Statistics that need a first pass (quartiles, fences) are computed in one
aggregation and attached to the rows as a one-row table, which is broadcast
because its size is fixed by the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.functions.scalar import nan_to_null, quoted, safe_ratio
from sparktab.operators.profile import QUARTILES, _long_form, unpivot_as_text
from sparktab.operators.quantiles import aggregate_with_quantiles


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency and share of each non-NULL value (as text) per column."""
    long = unpivot_as_text(df, columns).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    # One row per column: a bounded table.
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share")))


def class_balance(df: DataFrame, label: str, classes: Sequence[int] = (0, 1),
                  max_share_gap: float = 0.10) -> DataFrame:
    """Count and share per class (absent classes 0), negative/positive ratio and a flag."""
    neg, pos = classes
    lab = df.filter(F.col(label).isNotNull())
    wide = lab.agg(F.count_if(F.col(label) == neg).alias("_n0"),
                   F.count_if(F.col(label) == pos).alias("_n1"),
                   F.count(F.lit(1)).alias("_n"))
    share0 = safe_ratio("_n0", "_n")
    share1 = safe_ratio("_n1", "_n")
    ratio = F.when(F.col("_n1") > 0, F.col("_n0") / F.col("_n1"))
    flag = F.abs(share0 - share1) > F.lit(max_share_gap)
    rows = [[(label, F.lit(neg).cast("bigint")), ("n", F.col("_n0")), ("share", share0),
             ("ratio_neg_pos", ratio), ("imbalanced", flag)],
            [(label, F.lit(pos).cast("bigint")), ("n", F.col("_n1")), ("share", share1),
             ("ratio_neg_pos", ratio), ("imbalanced", flag)]]
    return _long_form(wide, rows)


def target_rate_by(df: DataFrame, target: str, groupings: Sequence[Sequence[str]],
                   rate_name: str = "rate") -> DataFrame:
    """Mean of ``target`` and row count per key set, all key sets in one grouping-sets pass.

    Rows whose keys (within a key set) include a NULL are left out of that set.
    """
    keys = []
    for g in groupings:
        for k in g:
            if k not in keys:
                keys.append(k)
    lab = df.filter(F.col(target).isNotNull())
    agg = (lab.groupingSets([[F.col(k) for k in g] for g in groupings], *keys)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias(rate_name),
                *[F.grouping(k).alias(f"_g_{k}") for k in keys]))
    name_expr = None
    keep = None
    for g in groupings:
        is_set = None
        for k in keys:
            cond = F.col(f"_g_{k}") == (0 if k in g else 1)
            is_set = cond if is_set is None else (is_set & cond)
        complete = is_set
        for k in g:
            complete = complete & F.col(k).isNotNull()
        label = ",".join(g)
        name_expr = F.when(is_set, F.lit(label)) if name_expr is None else name_expr.when(is_set, F.lit(label))
        keep = complete if keep is None else (keep | complete)
    return (agg.filter(keep)
            .select(name_expr.alias("grouping"), *keys, "n", rate_name))


def target_rate_pivot(rates: DataFrame, row_key: str, col_key: str, rate: str,
                      row_values: Sequence, col_values: Sequence[str]) -> DataFrame:
    """Rate matrix with a fixed row list and fixed columns; empty cells NULL."""
    pivoted = (rates.filter(F.col(row_key).isNotNull())
               .groupBy(row_key).pivot(col_key, list(col_values)).agg(F.first(rate)))
    spark = rates.sparkSession
    order = spark.createDataFrame([(i, v) for i, v in enumerate(row_values)], ["_ord", row_key])
    order = order.withColumn(row_key, F.col(row_key).cast(rates.schema[row_key].dataType))
    return (order.join(pivoted, row_key, "left").orderBy("_ord")
            .select(row_key, *[F.col(c).cast("double").alias(c) for c in col_values]))


def extreme_groups(rates: DataFrame, keys: Sequence[str], rate: str, extra: Sequence[str] = ("n",)) -> DataFrame:
    """The groups with the highest and lowest rate; ties to the first in key order."""
    payload = [*keys, *extra, rate]
    hi = F.min(F.struct((-F.col(rate)).alias("_o"), *[F.col(k) for k in keys], *[F.col(c) for c in extra],
                        F.col(rate).alias("_rate")))
    lo = F.min(F.struct(F.col(rate).alias("_o"), *[F.col(k) for k in keys], *[F.col(c) for c in extra],
                        F.col(rate).alias("_rate")))
    wide = rates.filter(F.col(rate).isNotNull()).agg(hi.alias("hi"), lo.alias("lo"), F.count(F.lit(1)).alias("_n"))
    rows = []
    for which, s in (("highest", "hi"), ("lowest", "lo")):
        rows.append([("which", F.lit(which))] + [(c, F.col(s)[c]) for c in [*keys, *extra]]
                    + [(rate, F.col(s)["_rate"])])
    return _long_form(wide.filter(F.col("_n") > 0), rows).select("which", *payload)


def _fences(df: DataFrame, columns: Sequence[str], k: float, min_count: int,
            accuracy: int | None) -> DataFrame:
    values = [nan_to_null(quoted(c).cast("double")) for c in columns]
    aggs = [F.count(v).alias(f"_c{i}") for i, v in enumerate(values)]
    wide = aggregate_with_quantiles(df, [], [*aggs, F.count(F.lit(1)).alias("_rows")], values, QUARTILES, accuracy)
    cols = [F.col("_rows")]
    for i in range(len(columns)):
        ok = F.col(f"_c{i}") >= min_count
        q1, q2, q3 = F.col(f"_q{i}")[0], F.col(f"_q{i}")[1], F.col(f"_q{i}")[2]
        iqr = q3 - q1
        cols += [F.col(f"_c{i}"), F.when(ok, q1).alias(f"_q1_{i}"), F.when(ok, q2).alias(f"_q2_{i}"),
                 F.when(ok, q3).alias(f"_q3_{i}"), F.when(ok, iqr).alias(f"_iqr{i}"),
                 F.when(ok, q1 - k * iqr).alias(f"_lo{i}"), F.when(ok, q3 + k * iqr).alias(f"_hi{i}")]
    return wide.select(*cols)


def iqr_outlier_summary(df: DataFrame, columns: Sequence[str], k: float = 1.5, min_count: int = 4,
                        pct_over: str = "all", accuracy: int | None = None) -> DataFrame:
    """Quartiles, fences and the count, share and range of values outside them.

    ``pct_over`` is 'all' (share of all rows) or 'present' (share of non-missing values).
    """
    fences = _fences(df, columns, k, min_count, accuracy)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(quoted(c).cast("double"))
        out = (v < F.col(f"_lo{i}")) | (v > F.col(f"_hi{i}"))
        aggs += [F.count_if(out).alias(f"_o{i}"), F.min(F.when(out, v)).alias(f"_omin{i}"),
                 F.max(F.when(out, v)).alias(f"_omax{i}")]
    # A global aggregation returns its one row even for an empty table.
    stats = df.crossJoin(F.broadcast(fences)).agg(*[F.first(c).alias(c) for c in fences.columns], *aggs)
    rows = []
    for i, c in enumerate(columns):
        base = F.col("_rows") if pct_over == "all" else F.col(f"_c{i}")
        n_out = F.coalesce(F.col(f"_o{i}"), F.lit(0)).cast("bigint")
        rows.append([("column_name", F.lit(c)), ("q1", F.col(f"_q1_{i}")), ("q3", F.col(f"_q3_{i}")),
                     ("iqr", F.col(f"_iqr{i}")), ("lower", F.col(f"_lo{i}")), ("upper", F.col(f"_hi{i}")),
                     ("n_outliers", n_out),
                     ("pct_outliers", F.when(base > 0, n_out * 100.0 / base).otherwise(F.lit(0.0))),
                     ("outlier_min", F.col(f"_omin{i}")), ("outlier_max", F.col(f"_omax{i}"))])
    return _long_form(stats, rows)


def iqr_outlier_rows(df: DataFrame, column: str, keep: Sequence[str], k: float = 1.5,
                     min_count: int = 4, accuracy: int | None = None) -> DataFrame:
    """Rows whose value lies strictly outside the fences, with the side."""
    fences = _fences(df, [column], k, min_count, accuracy).select(
        F.col("_lo0").alias("lower"), F.col("_hi0").alias("upper"))
    v = nan_to_null(quoted(column).cast("double"))
    return (df.crossJoin(F.broadcast(fences))
            .filter((v < F.col("lower")) | (v > F.col("upper")))
            .select(*[quoted(c) for c in keep], v.alias(column), "lower", "upper",
                    F.when(v < F.col("lower"), "low").otherwise("high").alias("side")))


def threshold_outliers(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Values strictly above a fixed limit, with the column's min and max."""
    v = nan_to_null(quoted(column).cast("double"))
    return df.agg(F.lit(float(threshold)).alias("threshold"),
                  F.count_if(v > threshold).alias("n_above"),
                  F.min(v).alias("min_rent"), F.max(v).alias("max_rent"))


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5,
              accuracy: int | None = None) -> DataFrame:
    """Quartiles, fences, whiskers at the last values inside the fences and outlier count."""
    fences = _fences(df, columns, k, 1, accuracy)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(quoted(c).cast("double"))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        aggs += [F.min(F.when(v >= lo, v)).alias(f"_wl{i}"), F.max(F.when(v <= hi, v)).alias(f"_wh{i}"),
                 F.count_if((v < lo) | (v > hi)).alias(f"_o{i}")]
    # A global aggregation returns its one row even for an empty table.
    stats = df.crossJoin(F.broadcast(fences)).agg(*[F.first(c).alias(c) for c in fences.columns], *aggs)
    rows = [[("column_name", F.lit(c)), ("q1", F.col(f"_q1_{i}")), ("median", F.col(f"_q2_{i}")),
             ("q3", F.col(f"_q3_{i}")), ("lower_fence", F.col(f"_lo{i}")), ("upper_fence", F.col(f"_hi{i}")),
             ("whisker_low", F.col(f"_wl{i}")), ("whisker_high", F.col(f"_wh{i}")),
             ("n_outliers", F.coalesce(F.col(f"_o{i}"), F.lit(0)).cast("bigint"))]
            for i, c in enumerate(columns)]
    return _long_form(stats, rows)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one aggregation.

    r is NULL when fewer than two pairs remain or either side is constant.
    """
    vals = {c: nan_to_null(quoted(c).cast("double")) for c in columns}
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = vals[a].isNotNull() & vals[b].isNotNull()
            va, vb = F.when(both, vals[a]), F.when(both, vals[b])
            tag = f"{i}_{j}"
            aggs += [F.count_if(both).alias(f"_n{tag}"), F.covar_pop(va, vb).alias(f"_cv{tag}"),
                     F.stddev_pop(va).alias(f"_sa{tag}"), F.stddev_pop(vb).alias(f"_sb{tag}")]
            pairs.append((i, j, a, b))
    wide = df.agg(*aggs)
    rows = []
    for i, j, a, b in pairs:
        tag = f"{i}_{j}"
        n = F.col(f"_n{tag}")
        denom = F.col(f"_sa{tag}") * F.col(f"_sb{tag}")
        r = F.when((n >= 2) & (F.col(f"_sa{tag}") > 0) & (F.col(f"_sb{tag}") > 0),
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"_cv{tag}") / denom)))
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append([("column_a", F.lit(a)), ("column_b", F.lit(b)), ("n_pairs", n), ("r", r)])
        if i != j:
            rows.append([("column_a", F.lit(b)), ("column_b", F.lit(a)), ("n_pairs", n), ("r", r)])
    return _long_form(wide, rows)


def approx_group_quantiles(df: DataFrame, by: str, value: str, probs: Sequence[float],
                           names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per group (mergeable sketches, skew-safe)."""
    v = nan_to_null(quoted(value).cast("double"))
    agg = df.groupBy(quoted(by)).agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    return agg.select(quoted(by), "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
