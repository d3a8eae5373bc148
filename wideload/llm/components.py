"""Connected components of a graph given as links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideload.llm.common import saved


def _linked(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")


def _to_least(links: DataFrame) -> DataFrame:
    """Each node ``a`` of the links with the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: for every node that has a link, the least
    node it can reach.

    ``links`` has two columns of equal type, in any direction, repeats allowed.
    Each pass hangs the greater neighbours of every node below its least
    neighbour, then the node itself with its smaller ones; chains halve with each
    pass, and the number of links never grows. A node with very many links is
    reduced by partial minima and a join whose large side can be split.
    """
    a, b = links.columns
    tree = saved(_linked(links, a, b).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    state = None
    while True:
        now = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                tree.select("b", "b").distinct())
        state = now
        both = tree.union(tree.select("b", "a"))
        large = _linked(both.join(_to_least(both), "a").where("b > a"), "b", "least").distinct()
        least = _to_least(large)
        small = _linked(large.join(least, "a"), "b", "least").union(_linked(least, "a", "least"))
        tree = saved(small.distinct(), "links")
