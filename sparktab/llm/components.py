"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.session import ensure_checkpoint_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or smaller, and the node itself) neighbours of every node at its smallest one."""
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
            .union(least.select("a", F.col("least").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every node that has a link.

    ``links`` has two long columns; links of a node with itself are ignored.
    Alternates two star contractions until the table stands still, so the
    number of rounds grows with the logarithm of the longest path.  A node
    with very many links is only ever a join key beside a one-row side.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "root").union(links.select("b", "b").distinct())
        before = state
        links = _star(_star(links, True), False).checkpoint()
