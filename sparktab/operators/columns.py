"""Column selection, renaming, typing and row filters for any table.

Thin, declarative helpers: everything stays a projection or filter that
Catalyst pushes into the scan, and sorting helpers always end with a unique
column so their output is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.functions.scalar import decimal_number, quoted


def find_column(df: DataFrame, wanted: str) -> str:
    """The column whose name equals ``wanted`` after trimming and lower-casing; KeyError if absent."""
    key = wanted.strip().lower()
    for name in df.columns:
        if name.strip().lower() == key:
            return name
    raise KeyError(f"column {wanted!r} not found in {df.columns}")


def resolve_columns(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Select the wanted columns, matched ignoring case and outer spaces, under their canonical names."""
    return df.select(*[quoted(find_column(df, w)).alias(w) for w in wanted])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns present in ``mapping``; other columns are kept."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns that exist; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def coerce_numeric(df: DataFrame, columns: Sequence[str], integer: Sequence[str] = ()) -> DataFrame:
    """Text that does not parse becomes NULL; ``integer`` columns are cast to int after flooring."""
    out = {}
    for c in columns:
        v = decimal_number(quoted(c).cast("string")).try_cast("double")
        out[c] = F.floor(v).cast("int") if c in integer else v
    return df.withColumns(out)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN."""
    cond = None
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    for c in columns:
        ok = quoted(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(quoted(c))
        cond = ok if cond is None else (cond & ok)
    return df.filter(cond) if cond is not None else df


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where ``condition`` is true; NULL comparisons count as false."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(F.coalesce(cond, F.lit(False)))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c, v in values.items():
        col = quoted(c)
        if types[c].typeName() in ("double", "float"):
            col = F.nanvl(col, F.lit(None).cast(types[c]))
        out[c] = F.coalesce(col, F.lit(v).cast(types[c]))
    return df.withColumns(out)


def head(df: DataFrame, id_col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``id_col`` order (a distributed top-k, not a full sort)."""
    return df.orderBy(quoted(id_col)).limit(n)


def sort_top_k(df: DataFrame, by: str, tie: str, descending: bool = True, k: int | None = None) -> DataFrame:
    """Sort by ``by`` with NULLs last and ties by ``tie``; keep ``k`` rows if given."""
    key = quoted(by).desc_nulls_last() if descending else quoted(by).asc_nulls_last()
    out = df.orderBy(key, quoted(tie).asc())
    return out.limit(k) if k is not None else out
