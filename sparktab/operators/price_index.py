"""Price index from repeated sales: least squares with an effect for every item and every year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "sale_year int, n_sales long, base_year int, price_index double"


def _linked(weights: np.ndarray, base: int) -> np.ndarray:
    """Years that a chain of items links to the base year."""
    reached = np.zeros(len(weights), bool)
    reached[base] = True
    while (more := (weights[reached] != 0).any(axis=0) | reached).sum() > reached.sum():
        reached = more
    return reached


def solve_years(table: pd.DataFrame) -> pd.DataFrame:
    """Index of every year from the normal equations of one group.

    ``table`` has a row for every two years with sales of a common item:
    ``weight`` is the matrix entry, ``moment`` and ``n`` belong to the diagonal.
    """
    own = table[table["year"] == table["other"]].sort_values("year")
    years = own["year"].to_numpy()
    n = own["n"].to_numpy()
    matrix = np.zeros((len(years), len(years)))
    matrix[np.searchsorted(years, table["year"]), np.searchsorted(years, table["other"])] = table["weight"]
    base = max(range(len(years)), key=lambda i: (n[i], years[i]))
    free = _linked(matrix, base)
    effects = np.where(free, 0.0, np.nan)
    free[base] = False
    effects[free] = np.linalg.solve(matrix[np.ix_(free, free)], own["moment"].to_numpy()[free])
    return pd.DataFrame({"sale_year": years, "n_sales": n, "base_year": years[base], "price_index": 100 * np.exp(effects)})


def repeat_sales_index(sales: DataFrame, item: str, group: str, year: str, price: str) -> DataFrame:
    """Yearly index of each group (NULL is one of its own), 100 in its year with most sales (the latest of several).

    ln(price) is explained by an item effect plus a year effect.  Items with
    sales in a single year say nothing about a change and do not count.  The
    item effects are eliminated while summing over items, which leaves one
    equation for each year, so a group of any size is solved from a table of
    years by years.  Years that no chain of items links to the base year have
    a NULL index.
    """
    rows = sales.select(F.col(group).alias("_group"), F.col(item).alias("_item"), F.col(year).cast("int").alias("year"),
                        F.ln(F.col(price).cast("double")).alias("y"))
    years = rows.groupBy("_group", "_item", "year").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    items = (years.groupBy("_group", "_item").agg(F.collect_list(F.struct("year", "n", "y")).alias("a"),
                                                  F.sum("n").alias("sales"), F.sum("y").alias("total"))
             .where(F.size("a") > 1))
    pairs = (items.select("_group", "sales", "total", "a", F.explode("a").alias("x"))
             .select("_group", "sales", "total", "x", F.explode("a").alias("o")))
    same = F.col("x.year") == F.col("o.year")
    entries = pairs.groupBy("_group", F.col("x.year").alias("year"), F.col("o.year").alias("other")).agg(
        F.sum(F.when(same, F.col("x.n")).otherwise(0) - F.col("x.n") * F.col("o.n") / F.col("sales")).alias("weight"),
        F.sum(F.when(same, F.col("x.y") - F.col("x.n") * F.col("total") / F.col("sales"))).alias("moment"),
        F.sum(F.when(same, F.col("x.n"))).alias("n"))

    def solve(table: pd.DataFrame) -> pd.DataFrame:
        out = solve_years(table)
        out.insert(0, "_group", table["_group"].iloc[0])
        return out

    kind = sales.select(F.col(group)).schema[0].dataType.simpleString()
    solved = entries.groupBy("_group").applyInPandas(solve, f"_group {kind}, {INDEX}")
    return solved.withColumn("price_index", F.nanvl("price_index", F.lit(None))).withColumnRenamed("_group", group)
