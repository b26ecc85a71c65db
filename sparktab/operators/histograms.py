"""Equal-width histograms, shared or per group, densities and 2-D grids.

Two passes: a range aggregation (one row per group, broadcast because the
number of groups is bounded by the caller's columns and classes), then one
counting aggregation.  Empty bins come from a bin grid generated from the
range rows, so they never require scanning the data again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.functions.scalar import equal_width_bin, nan_to_null, quoted


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                name_col: str = "column_name") -> DataFrame:
    """(keep..., column_name, value) for the non-NULL, non-NaN values of ``columns``."""
    structs = [F.struct(F.lit(c).alias(name_col), nan_to_null(quoted(c).cast("double")).alias("value"))
               for c in columns]
    return (df.select(*[quoted(k) for k in keep], F.inline(F.array(*structs)))
            .filter(F.col("value").isNotNull()))


def value_ranges(values: DataFrame, group_cols: Sequence[str], bins: int, constant_pad: float = 0.5,
                 pad_constant: bool = True) -> DataFrame:
    """Per group: lo, hi (a constant group widened by ``constant_pad``) and bin width."""
    r = values.groupBy(*group_cols).agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                        F.count(F.lit(1)).alias("_count"))
    const = F.col("_min") == F.col("_max")
    if pad_constant:
        lo = F.when(const, F.col("_min") - constant_pad).otherwise(F.col("_min"))
        hi = F.when(const, F.col("_max") + constant_pad).otherwise(F.col("_max"))
    else:
        lo, hi = F.col("_min"), F.col("_max")
    return r.select(*group_cols, lo.alias("lo"), hi.alias("hi"),
                    ((hi - lo) / F.lit(bins)).alias("width"), "_count")


def bin_grid(ranges: DataFrame, group_cols: Sequence[str], bins: int) -> DataFrame:
    """Every (group, bin) with its edges."""
    return ranges.select(*group_cols, "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")) \
        .select(*group_cols, F.col("bin").cast("int").alias("bin"),
                (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
                (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"))


def binned_counts(values: DataFrame, ranges: DataFrame, range_keys: Sequence[str],
                  count_keys: Sequence[str], bins: int) -> DataFrame:
    """Counts per (count_keys, bin) with bins from ``ranges`` joined on ``range_keys``."""
    joined = values.join(F.broadcast(ranges.select(*range_keys, "lo", "width")), list(range_keys))
    b = F.when(F.col("width") > 0, equal_width_bin("value", "lo", "width", bins)).otherwise(F.lit(0))
    return joined.groupBy(*count_keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50, constant_pad: float = 0.5) -> DataFrame:
    """Counts per column in ``bins`` equal-width bins, empty bins included."""
    values = long_values(df, columns)
    ranges = value_ranges(values, ["column_name"], bins, constant_pad)
    counts = binned_counts(values, ranges, ["column_name"], ["column_name"], bins)
    grid = bin_grid(ranges, ["column_name"], bins)
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "bin_low", "bin_high",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def histogram_by_class(df: DataFrame, columns: Sequence[str], class_col: str, classes: Sequence,
                       bins: int = 30, constant_pad: float = 0.5) -> DataFrame:
    """Counts per column, bin and class with edges shared by all classes, plus stacked totals."""
    values = long_values(df.filter(F.col(class_col).isNotNull()), columns, keep=[class_col])
    ranges = value_ranges(values, ["column_name"], bins, constant_pad)
    counts = binned_counts(values, ranges, ["column_name"], ["column_name", class_col], bins)
    class_type = df.schema[class_col].dataType
    class_list = F.array(*[F.lit(c).cast(class_type) for c in classes])
    grid = bin_grid(ranges, ["column_name"], bins).withColumn(class_col, F.explode(class_list))
    out = grid.join(counts, ["column_name", "bin", class_col], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    # Running total over the classes of one bin: at most len(classes) rows per window.
    w = Window.partitionBy("column_name", "bin").orderBy(class_col).rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("stacked", F.sum("n").over(w).cast("bigint")) \
        .select("column_name", "bin", class_col, "bin_low", "bin_high", "n", "stacked")


def histogram_density(df: DataFrame, columns: Sequence[str], class_col: str, classes: Sequence,
                      bins: int = 30, constant_pad: float = 1.0,
                      empty_range: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """Per-class densities over shared bins; each class with values integrates to one."""
    values = long_values(df.filter(F.col(class_col).isNotNull()), columns, keep=[class_col])
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], ["column_name"])
    found = value_ranges(values, ["column_name"], bins, constant_pad)
    lo_e, hi_e = empty_range
    ranges = (names.join(found, "column_name", "left")
              .select("column_name", F.coalesce("lo", F.lit(lo_e)).alias("lo"),
                      F.coalesce("hi", F.lit(hi_e)).alias("hi"))
              .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins)))
    counts = binned_counts(values, ranges, ["column_name"], ["column_name", class_col], bins)
    totals = values.groupBy("column_name", class_col).agg(F.count(F.lit(1)).alias("_total"))
    class_type = df.schema[class_col].dataType
    class_list = F.array(*[F.lit(c).cast(class_type) for c in classes])
    grid = bin_grid(ranges, ["column_name"], bins).withColumn(class_col, F.explode(class_list))
    out = (grid.join(counts, ["column_name", "bin", class_col], "left")
           .join(F.broadcast(totals), ["column_name", class_col], "left")
           .join(F.broadcast(ranges.select("column_name", F.col("width").alias("_w"))), "column_name")
           .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))
    density = F.when(F.col("_total") > 0, F.col("n") / (F.col("_total") * F.col("_w")))
    return out.select("column_name", "bin", class_col, "bin_low", "bin_high", "n",
                      F.coalesce(density, F.lit(0.0)).alias("density"))


def histogram_per_group(df: DataFrame, column: str, group_col: str, bins: int = 30,
                        constant_pad: float = 0.5) -> DataFrame:
    """Each group gets its own equal-width bins over its own range."""
    values = long_values(df.filter(F.col(group_col).isNotNull()), [column], keep=[group_col])
    ranges = value_ranges(values, [group_col], bins, constant_pad)
    counts = binned_counts(values, ranges, [group_col], [group_col], bins)
    grid = bin_grid(ranges, [group_col], bins)
    return (grid.join(counts, [group_col, "bin"], "left")
            .select(group_col, "bin", "bin_low", "bin_high",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def feature_target_grid(df: DataFrame, features: Sequence[str], target: str, bins: int = 20,
                        constant_pad: float = 0.5) -> DataFrame:
    """2-D bin counts of each feature against the target over rows where both are present."""
    y = nan_to_null(quoted(target).cast("double"))
    structs = [F.struct(F.lit(f).alias("feature"), nan_to_null(quoted(f).cast("double")).alias("x"))
               for f in features]
    pairs = (df.select(y.alias("y"), F.inline(F.array(*structs)))
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    r = pairs.groupBy("feature").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                     F.min("y").alias("y0"), F.max("y").alias("y1"))

    def padded(a, b):
        const = F.col(a) == F.col(b)
        return (F.when(const, F.col(a) - constant_pad).otherwise(F.col(a)),
                F.when(const, F.col(b) + constant_pad).otherwise(F.col(b)))

    xlo, xhi = padded("x0", "x1")
    ylo, yhi = padded("y0", "y1")
    r = r.select("feature", xlo.alias("xlo"), ((xhi - xlo) / bins).alias("xw"),
                 ylo.alias("ylo"), ((yhi - ylo) / bins).alias("yw"))
    joined = pairs.join(F.broadcast(r), "feature")
    return (joined.groupBy("feature", equal_width_bin("x", "xlo", "xw", bins).alias("x_bin"),
                           equal_width_bin("y", "ylo", "yw", bins).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n")))
