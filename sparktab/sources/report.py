"""Report tables in long form (section, item, metric, value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_rows(df: DataFrame, section: str, item: F.Column | str, metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into (section, item, metric, value) rows; values as double."""
    item_col = F.lit(item) if isinstance(item, str) else item
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(F.lit(section).alias("section"), item_col.cast("string").alias("item"),
                     F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from storage."""
    df.write.mode(mode).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
