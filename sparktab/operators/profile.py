"""Profiling and data-quality operators.

Each operator computes all of its per-column statistics in one aggregation
(one scan, partial aggregation on the map side) and then turns the single
wide result row into long form, so the number of scans does not grow with
the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, FloatType, IntegralType,
                               LongType, NumericType, StringType, StructField, StructType)

from sparktab.functions.scalar import is_floating, is_missing, nan_to_null, quoted
from sparktab.operators.quantiles import aggregate_with_quantiles


def _long_form(wide: DataFrame, rows: Sequence[Sequence[tuple[str, F.Column]]]) -> DataFrame:
    """Turn one wide row into several rows: ``rows`` lists (name, expr) per output row."""
    structs = [F.struct(*[expr.alias(name) for name, expr in row]) for row in rows]
    return wide.select(F.inline(F.array(*structs)))


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def table_overview(df: DataFrame) -> DataFrame:
    """Row count, name, type and non-missing count of every column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~is_missing(quoted(f.name), f.dataType)).alias(f"_nm{i}")
             for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = [[("position", F.lit(i + 1)), ("column_name", F.lit(f.name)),
             ("data_type", F.lit(f.dataType.simpleString())), ("rows", F.col("_rows")),
             ("non_missing", F.col(f"_nm{i}")), ("missing", F.col("_rows") - F.col(f"_nm{i}"))]
            for i, f in enumerate(fields)]
    return _long_form(wide, rows)


def dtype_counts(df: DataFrame) -> DataFrame:
    """Number of top-level columns per Spark type string."""
    types = [(f.dataType.simpleString(),) for f in df.schema.fields]
    schema = StructType([StructField("data_type", StringType(), False)])
    return (_spark(df).createDataFrame(types, schema)
            .groupBy("data_type").agg(F.count(F.lit(1)).alias("n_columns")))


def _kind_matches(expected: str, dtype: DataType) -> bool:
    if expected == "integer":
        return isinstance(dtype, IntegralType)
    if expected == "float":
        return isinstance(dtype, (IntegralType, DoubleType, FloatType))
    if expected == "string":
        return isinstance(dtype, StringType)
    if expected == "boolean":
        return isinstance(dtype, BooleanType)
    return False


def validate_schema(df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Compare column types with a declared map of kinds.

    Integral types satisfy 'float'; undeclared columns are 'unknown' and invalid;
    declared columns that are absent are listed with a NULL actual type.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, dtype in actual.items():
        expected = declared.get(name, "unknown")
        rows.append((name, expected, dtype.simpleString(), _kind_matches(expected, dtype)))
    for name, expected in declared.items():
        if name not in actual:
            rows.append((name, expected, None, False))
    schema = StructType([StructField("column_name", StringType(), False),
                         StructField("expected_type", StringType(), False),
                         StructField("actual_type", StringType(), True),
                         StructField("valid", BooleanType(), False)])
    return _spark(df).createDataFrame(rows, schema)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form (column_name, rows, missing_count) from a single aggregation."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(quoted(f.name), f.dataType)).alias(f"_m{i}")
             for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = [[("column_name", F.lit(f.name)), ("rows", F.col("_rows")),
             ("missing_count", F.col(f"_m{i}"))] for i, f in enumerate(fields)]
    return _long_form(wide, rows)


def missing_report(df: DataFrame, nonzero_only: bool = False, top_k: int | None = None) -> DataFrame:
    """Missing count and percent per column, most missing first (ties by name)."""
    counts = missing_counts(df)
    out = counts.select(
        "column_name", "missing_count",
        F.when(F.col("rows") > 0, F.col("missing_count") * 100.0 / F.col("rows"))
        .otherwise(F.lit(0.0)).alias("missing_pct"))
    if nonzero_only:
        out = out.filter(F.col("missing_count") > 0)
    # The window runs over one row per column, never over the table itself.
    rank = F.row_number().over(Window.orderBy(F.desc("missing_count"), "column_name"))
    out = out.withColumn("rank", rank.cast("int"))
    if top_k is not None:
        out = out.filter(F.col("rank") <= top_k)
    return out


def missing_overall(df: DataFrame) -> DataFrame:
    """Total missing cells, total cells and their ratio."""
    fields = df.schema.fields
    total_missing = sum((F.when(is_missing(quoted(f.name), f.dataType), 1).otherwise(0)
                         for f in fields), F.lit(0))
    wide = df.agg(F.sum(total_missing.cast("bigint")).alias("m"), F.count(F.lit(1)).alias("n"))
    cells = F.col("n") * F.lit(len(fields))
    return wide.select(F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("missing_cells"),
                       cells.cast("bigint").alias("total_cells"),
                       F.when(cells > 0, F.col("m") / cells).alias("missing_ratio"))


def missing_matrix(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str],
                   prefix: str = "m_") -> DataFrame:
    """Per row, a 0/1 missing indicator per column and their sum."""
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = [F.when(is_missing(quoted(c), types[c]), 1).otherwise(0).cast("int").alias(prefix + c)
             for c in columns]
    total = sum((F.col(prefix + c) for c in columns), F.lit(0)).cast("int")
    return df.select(*[quoted(c) for c in id_cols], *flags).withColumn("n_missing", total)


def group_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of rows per distinct combination (NULL equals NULL, NaN equals NaN)."""
    return df.groupBy(*[quoted(c) for c in columns]).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_count(df: DataFrame, column_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows that repeat an earlier row, per named column set.

    The widest set is grouped once; narrower subsets are grouped from those
    group counts, so the table itself is shuffled only once.
    """
    names = list(column_sets)
    widest = max(names, key=lambda n: len(column_sets[n]))
    base_cols = list(column_sets[widest])
    base = group_sizes(df, base_cols)
    results = []
    for name in names:
        cols = list(column_sets[name])
        if set(cols) <= set(base_cols):
            groups = base.groupBy(*[quoted(c) for c in cols]).agg(F.sum("_n").alias("_n"))
        else:
            groups = group_sizes(df, cols)
        stats = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                           F.count(F.lit(1)).alias("_groups"))
        results.append(stats.select(
            F.lit(name).alias("column_set"), "rows",
            (F.col("rows") - F.col("_groups")).alias("duplicate_rows"),
            F.when(F.col("rows") > 0, (F.col("rows") - F.col("_groups")) * 100.0 / F.col("rows"))
            .otherwise(F.lit(0.0)).alias("duplicate_pct")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """The first ``k`` members of duplicate groups in full ascending sort order.

    Groups are counted with a partial aggregation (a large group of copies is
    collapsed map-side), the first ``k`` groups are taken with a distributed
    top-k, and only then are the copies expanded.
    """
    cols = list(columns or df.columns)
    groups = group_sizes(df, cols).filter(F.col("_n") >= 2)
    order = [quoted(c).asc_nulls_last() for c in cols]
    first = groups.orderBy(*order).limit(k)
    expanded = first.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_n"), F.lit(k)))))
    # At most k * k rows reach this window.
    pos = F.row_number().over(Window.orderBy(*order, "_copy"))
    return (expanded.withColumn("position", pos.cast("int")).filter(F.col("position") <= k)
            .select("position", *[quoted(c) for c in cols]))


def _sketch_input(c: F.Column) -> F.Column:
    """A value that the HyperLogLog sketch counts; it skips empty strings, so every type is hashed."""
    return F.when(c.isNotNull(), F.xxhash64(c))


def _distinct_counts(df: DataFrame, values: Sequence[F.Column], types: Sequence[DataType]) -> DataFrame:
    """One row with the number ``_d<i>`` of distinct non-NULL values of each expression.

    Every value becomes a short row of its own, with one place for each data
    type, so that finding the distinct ones never handles rows of all columns.
    """
    places = [t for i, t in enumerate(types) if t not in types[:i]]
    cells = [F.struct(F.lit(i).alias("_i"), v.isNotNull().alias("_known"),
                      *[(v if t == place else F.lit(None).cast(place)).alias(f"_v{k}") for k, place in enumerate(places)])
             for i, (v, t) in enumerate(zip(values, types))]
    distinct = df.select(F.inline(F.array(*cells))).filter("_known").distinct()
    return distinct.agg(*[F.count_if(F.col("_i") == i).alias(f"_d{i}") for i in range(len(values))])


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None,
                       approx_lg_k: int | None = None) -> DataFrame:
    """Distinct non-NULL, non-NaN values per column.

    Exact by default; with ``approx_lg_k`` each column is counted by a mergeable
    HyperLogLog sketch with 2^lg_k buckets (relative error about 1.04 / 2^(lg_k/2)),
    which needs one pass and constant memory per column however many values there are.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    values = [nan_to_null(quoted(f.name)) if is_floating(f.dataType) else quoted(f.name) for f in fields]
    if approx_lg_k is None:
        wide = _distinct_counts(df, values, [f.dataType for f in fields])
    else:
        wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(v), approx_lg_k)).alias(f"_d{i}")
                        for i, v in enumerate(values)])
    value_name = "n_distinct" if approx_lg_k is None else "n_distinct_est"
    cast = "bigint" if approx_lg_k is None else "double"
    rows = [[("column_name", F.lit(f.name)), (value_name, F.coalesce(F.col(f"_d{i}"), F.lit(0)).cast(cast))]
            for i, f in enumerate(fields)]
    return _long_form(wide, rows)


def unpivot_as_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., column_name, value) with every value written as text."""
    structs = [F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value"))
               for c in columns]
    return df.select(*[quoted(k) for k in keep], F.inline(F.array(*structs)))


def distinct_values(df: DataFrame, columns: Sequence[str], order_col: str, k: int = 5) -> DataFrame:
    """First ``k`` distinct non-NULL values per column by first appearance.

    First appearance is the smallest ``order_col`` holding the value.  The
    per-value minimum is a partial aggregation; the per-column top-k uses a
    ranking filter that Spark applies before the shuffle as well.
    """
    long = unpivot_as_text(df, columns, keep=[order_col]).filter(F.col("value").isNotNull())
    firsts = long.groupBy("column_name", "value").agg(F.min(quoted(order_col)).alias("first_id"))
    ordinal = F.row_number().over(Window.partitionBy("column_name").orderBy("first_id", "value"))
    return (firsts.withColumn("ord", ordinal.cast("int")).filter(F.col("ord") <= k)
            .select("column_name", "ord", "value", F.col("first_id").alias(f"first_{_snake(order_col)}")))


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


QUARTILES = (0.25, 0.5, 0.75)


def _describe(df: DataFrame, by: Sequence[str], columns: Sequence[str], accuracy: int | None) -> DataFrame:
    values = [nan_to_null(quoted(name).cast("double")) for name in columns]
    aggs, rows = [], []
    for i, (name, v) in enumerate(zip(columns, values)):
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"),
                 F.stddev_samp(v).alias(f"_std{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
        rows.append([*[(k, quoted(k)) for k in by], ("column_name", F.lit(name)), ("count", F.col(f"_n{i}")),
                     ("mean", F.col(f"_mean{i}")),
                     ("std", F.when(F.col(f"_n{i}") >= 2, F.col(f"_std{i}"))),
                     ("min", F.col(f"_min{i}")), ("p25", F.col(f"_q{i}")[0]),
                     ("p50", F.col(f"_q{i}")[1]), ("p75", F.col(f"_q{i}")[2]),
                     ("max", F.col(f"_max{i}"))])
    return _long_form(aggregate_with_quantiles(df, by, aggs, values, QUARTILES, accuracy), rows)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None,
                     accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return _describe(df, [], columns, accuracy)


def grouped_describe(df: DataFrame, by: str, columns: Sequence[str],
                     accuracy: int | None = None) -> DataFrame:
    """:func:`describe_numeric` per value of ``by``."""
    return _describe(df, [by], columns, accuracy)


def validate_processed(processed: DataFrame, source: DataFrame, id_col: str, target: str,
                       features: Sequence[str]) -> DataFrame:
    """Checks that preprocessing kept every row, aligned the target and left no gaps."""
    types = {f.name: f.dataType for f in processed.schema.fields}
    any_missing = None
    for c in features:
        m = is_missing(quoted(c), types[c])
        any_missing = m if any_missing is None else (any_missing | m)
    src = source.select(F.col(id_col).alias("_id"), F.col(target).alias("_src_target")).distinct()
    n_source = src.agg(F.count_distinct("_id").alias("n_source"))
    joined = processed.join(src, processed[id_col] == src["_id"], "left")
    stats = joined.agg(
        F.count(F.lit(1)).alias("n_processed"),
        F.count_if(any_missing).alias("n_gaps"),
        F.count_if(~F.col(target).eqNullSafe(F.col("_src_target"))).alias("n_misaligned"))
    wide = stats.crossJoin(n_source)
    diff = F.abs(F.col("n_processed") - F.col("n_source"))
    rows = [[("check_name", F.lit("row_count_preserved")), ("passed", diff == 0), ("detail", diff)],
            [("check_name", F.lit("no_missing_features")), ("passed", F.col("n_gaps") == 0),
             ("detail", F.col("n_gaps"))],
            [("check_name", F.lit("target_aligned")), ("passed", F.col("n_misaligned") == 0),
             ("detail", F.col("n_misaligned"))]]
    return _long_form(wide, rows).select("check_name", "passed", F.col("detail").cast("bigint"))


def column_roles(df: DataFrame, target: str, id_col: str) -> DataFrame:
    """Role per column: id, target, numeric (integral or floating) or categorical."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name == id_col:
            role = "id"
        elif f.name == target:
            role = "target"
        elif isinstance(f.dataType, NumericType):
            role = "numeric"
        else:
            role = "categorical"
        rows.append((i + 1, f.name, role))
    schema = StructType([StructField("position", LongType(), False),
                         StructField("column_name", StringType(), False),
                         StructField("role", StringType(), False)])
    return _spark(df).createDataFrame(rows, schema).withColumn("position", F.col("position").cast("int"))
