"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.llm.shared import pinned


def components(links: DataFrame) -> DataFrame:
    """Name the component of every node of ``links`` (columns a, b).

    Returns (node, root): two nodes have the same root exactly if links
    connect them. Each pass hooks every node on its smallest neighbour and
    replaces nodes by what they hang on; a node with any number of links is
    reduced by partial minima. The passes' node maps, each smaller than the
    one before, are then chained. Nodes without links have no row.
    """
    maps: list[DataFrame] = []
    links = pinned(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooks = pinned(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        maps.append(hooks)
        left = hooks.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = hooks.select(F.col("node").alias("b"), F.col("root").alias("y"))
        moved = links.join(left, "a").join(right, "b").where("x <> y")
        links = pinned(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = maps.pop()
    while maps:
        later = out.select(F.col("node").alias("root"), F.col("root").alias("last"))
        out = maps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return out
