"""A Merkle manifest of a dataset: one root digest that pins every row.

Rows are leaves. Per source, every 16 neighbours become one parent, level by
level, until a subroot is left; the subroots become the root the same way. A
row's path, the siblings it meets on its way up, proves that the root holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bakeline.llm.shared import pinned

#: Nodes that one parent takes.
RUN = 16
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value led by its length in bytes, null as ``-``."""

    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, columns)), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, each node's place from 0 in its tree, and the tree's size ``n``.

    Range partitions hold consecutive nodes, so a tree of any size spreads over
    many tasks; a node's place there and the sizes before it give ``pos``."""
    order = ("tree", *order)
    local = pinned(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = local.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("start"), F.sum("rows").over(tree).alias("n"))
    placed = local.withColumn("part", part).join(starts, ["tree", "part"])
    return placed.withColumn("pos", F.col("at") - F.col("start")).drop("part", "at", "start")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add each node's parent place and its siblings' digests on either side.

    A node in slot s of its run has s siblings before it, and the rest of the
    run behind it."""
    slot, parent = F.col("pos") % RUN, F.floor(F.col("pos") / RUN)
    size = F.least(F.lit(RUN), F.col("n") - F.col("parent") * RUN)
    run = Window.partitionBy("tree", "parent").orderBy("pos")
    left = [F.when(slot >= k, F.lag("node", k).over(run)).otherwise("") for k in range(RUN - 1, 0, -1)]
    right = [F.when(slot + k < size, F.lead("node", k).over(run)).otherwise("") for k in range(1, RUN)]
    return nodes.withColumn("parent", parent).withColumns({"left": F.concat(*left), "right": F.concat(*right)})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the leaves to one node per tree.

    Each run's first child hashes the parent. A tree that is down to one node
    waits for the others."""
    size = nodes.agg(F.max("n")).first()[0] or 1
    levels = [_with_siblings(nodes)]
    while size > 1:
        node = F.when(F.col("n") > 1, F.sha2(F.concat("node", "right"), 256)).otherwise(F.col("node"))
        first = levels[-1].where(F.col("pos") % RUN == 0)
        parents = pinned(first.select("tree", F.col("parent").alias("pos"), F.ceil(F.col("n") / RUN).alias("n"), node.alias("node")))
        levels.append(_with_siblings(parents))
        size = -(-size // RUN)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the columns of ``above`` (tree, path, ...) down to the leaves,
    with the siblings met at each level put before ``path``."""
    above = above.withColumn("parent", F.lit(0).cast("long"))
    for level in reversed(levels):
        step = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(_PATH))
        joined = level.join(above, ["tree", "parent"]).withColumn("path", F.concat(step, "path"))
        above = joined.drop("parent", "left", "right", "n", "node").withColumnRenamed("pos", "parent")
    return above.drop("tree", "parent")


def dataset_manifest(rows: DataFrame) -> DataFrame:
    """Manifest of a table of row digests: doc_id, source and leaf.

    Adds subroot, root and path (left and right siblings, level by level) to
    ``rows``, whose other columns stay. Per source, leaves ascend by doc_id,
    nulls first, then by digest, so the stored order of rows doesn't matter;
    sources ascend by their bytes, null first. An empty table has no root and
    gives no rows. ``rows`` must not have columns named tree, node, pos, n,
    parent, left or right."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = pinned(rows.withColumns({"tree": tree, "node": F.col("leaf")}))
    levels = _climb(_placed(leaves, "doc_id", "node"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node", F.col("node").alias("subroot"))
    tops = _climb(_placed(subroots, "of"))
    root = tops[-1].select("tree", F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))
    above = pinned(_descend(tops, root.distinct()))
    return _descend(levels, above.withColumnRenamed("of", "tree"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def verified_manifest(rows: DataFrame) -> DataFrame:
    """Check received rows against the manifest of the originals.

    ``rows`` has doc_id, source, leaf and received, the digest of the row as it
    arrived. A row is verified if its path leads from there to the root."""
    found = dataset_manifest(rows)
    out = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
