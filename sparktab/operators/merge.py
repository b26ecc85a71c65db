"""Merging updates into a keyed table, column by column.

An update row may carry only some columns (its file's header had only
those).  For every column, the value comes from the latest update that has
the column, else from the base row; the order of updates is given by
ordering columns.  This is one grouped aggregation of ``max_by`` values with
map-side partial aggregation, so many updates to one key never gather in one
task, and running it twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.functions.scalar import quoted


def upsert_columns(base: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                   order: Sequence[str], source_col: str = "source",
                   base_label: str = "manifest", update_label: str = "upload") -> DataFrame:
    """Latest value per key and column; ``updates`` has ``_has_<column>`` presence flags."""
    cols = [c for c in columns if c != key]
    # A base row that already came from an upload (an earlier merge) keeps that label.
    was_update = (F.col(source_col) == update_label) if source_col in base.columns else F.lit(False)
    base_rows = base.select(
        quoted(key), *[quoted(c) for c in cols], *[F.lit(True).alias(f"_has_{c}") for c in cols],
        F.struct(F.lit(0).alias("_tier"), *[F.lit(None).cast(updates.schema[o].dataType).alias(o)
                                            for o in order]).alias("_ord"),
        F.coalesce(was_update, F.lit(False)).alias("_upd"))
    update_rows = updates.select(
        quoted(key), *[quoted(c) for c in cols], *[F.col(f"_has_{c}") for c in cols],
        F.struct(F.lit(1).alias("_tier"), *[F.col(o) for o in order]).alias("_ord"), F.lit(True).alias("_upd"))
    rows = base_rows.unionByName(update_rows)
    aggs = [F.max_by(quoted(c), F.when(F.col(f"_has_{c}"), F.col("_ord"))).alias(c) for c in cols]
    merged = rows.groupBy(quoted(key)).agg(*aggs, F.max("_upd").alias("_upd"))
    return merged.select(quoted(key), *[quoted(c) for c in cols],
                         F.when(F.col("_upd"), F.lit(update_label)).otherwise(F.lit(base_label))
                         .alias(source_col))
