"""Mixing sources to target weights by dependent rounding of copy counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakeline.llm.shared import WORD, documents, pinned

#: Documents that one task folds into one at each level of the tree.
FAN_IN = 64


def words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """Add ``place``, the rank from 0 by code point with null last.

    Range partitions hold consecutive sources, so a source's rank is its
    place in its partition plus the sizes of the partitions before it."""
    at = F.monotonically_increasing_id()
    order = F.col("source").asc_nulls_last()
    local = pinned(sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("at", at))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        local.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    return (
        local.withColumn("part", part).join(starts, "part")
        .withColumn("place", F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("part", "start", "at")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], limit: float) -> DataFrame:
    """Words to take from each source: (source, source_size, units, target).

    All words are shared out by ``weights``, repeated over the sources in
    code point order. No target passes ``limit`` times the source's size;
    what is above goes to the other sources by weight until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = pinned(_ranked(sources).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(limit)))
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level > F.col("most") if full >= 0 else F.lit(False)
        total, fixed, free, n = weighed.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if n == full or not free:
            break
        level, full = ((total or 0) - (fixed or 0.0)) / free, n
    return weighed.select("source", "source_size", "units", F.least("most", F.col("weight") * level).alias("target"))


def _fold(items: Column) -> Column:
    """Pair documents one after another until one at most stays open.

    ``mass`` is a document's open copy probability times its words. Of each
    pair, one hands words to the other until one of them is at none or at a
    whole copy; the direction is drawn so that expected copies stay as they
    were. The pair's words never change, so neither do the source's."""

    def step(state: Column, x: Column) -> Column:
        i = state["rest"]
        up = F.least(i["words"] - i["mass"], x["mass"])
        down = F.least(i["mass"], x["words"] - x["mass"])

        def after(rest: Column, mass: Column, settled: Column, extra: int) -> Column:
            done = F.array(F.struct(settled.alias("item"), F.lit(extra).alias("extra")))
            return F.struct(rest.withField("mass", mass).alias("rest"), F.concat(state["done"], done).alias("done"))

        return (
            F.when(
                x["draw"] * (up + down) < down,
                F.when(i["words"] - i["mass"] <= x["mass"], after(x, x["mass"] - (i["words"] - i["mass"]), i, 1))
                .otherwise(after(i, i["mass"] + x["mass"], x, 0)),
            )
            .when(i["mass"] <= x["words"] - x["mass"], after(x, x["mass"] + i["mass"], i, 0))
            .otherwise(after(i, i["mass"] - (x["words"] - x["mass"]), x, 1))
        )

    none = F.transform(F.slice(items, 1, 0), lambda x: F.struct(x.alias("item"), F.lit(0).alias("extra")))
    start = F.struct(F.element_at(items, 1).alias("rest"), none.alias("done"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, step)


GROUP = ["source", "source_size", "target"]
UNIT = ["doc_id", "digest", "n_rows", "size", "copies", *GROUP]


def _settled(items: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Fold each source's open documents, leaf by leaf, until one is left.

    Returns the documents settled on the way and the last open ones."""

    def documents_of(rows: DataFrame, copies: Column) -> DataFrame:
        fields = [F.col(f"item.{c}") for c in ("doc_id", "digest", "n_rows")]
        return rows.select(*fields, F.col("item.words").cast("long").alias("size"), (F.col("item.copies") + copies).alias("copies"), *GROUP)

    level, settled, leaves = items, None, math.ceil(most / FAN_IN)
    while True:
        folded = pinned(
            level.groupBy(*GROUP, "leaf").agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select(*GROUP, "leaf", _fold(F.col("items")).alias("state"))
        )
        done = documents_of(folded.select(*GROUP, F.explode("state.done").alias("x")).select(*GROUP, "x.item", "x.extra"), F.col("extra"))
        settled = done if settled is None else settled.union(done)
        level = folded.select(*GROUP, F.floor(F.col("leaf") / FAN_IN).alias("leaf"), F.col("state.rest").alias("item"))
        if leaves <= 1:
            break
        leaves = math.ceil(leaves / FAN_IN)
    up = F.col("item.mass") * 2 > F.col("item.words")
    owed = F.col("item.mass") - F.when(up, F.col("item.words")).otherwise(0.0)
    return settled.union(documents_of(level, up.cast("long"))), level.select(F.col("source").alias("of"), owed.alias("owed"))


def copy_counts(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: float = 3, seed: int = 7) -> DataFrame:
    """Copies of each document that bring every source to its target.

    ``docs`` needs doc_id, text and source; other columns are ignored. Rows
    that agree in all three are one unit of ``n_rows`` rows. Returns doc_id,
    source, digest (of the text), n_rows, size (words of one row), copies (of
    the whole unit), source_size and target.

    Documents above their source's usual length are settled first. The last of
    them goes to the nearer side, and what it takes too much or too little is
    spread over the shorter documents before these are settled. So a source's
    words taken differ from its target by half a usual document at most, unless
    its shorter documents are too few to make up for a long one. Null and empty
    texts have no words and get the whole part of their source's rate; an empty
    table gives no rows. The same rows and seed give the same copies.
    """
    digest = F.coalesce(F.xxhash64("text"), F.lit(0))
    units = pinned(
        docs.select("doc_id", "source", digest.alias("digest"), words(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "digest", "size").agg(F.count("*").alias("n_rows"))
    )
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("units"))
    targets = pinned(source_targets(sources, weights, limit))
    most = targets.agg(F.max("units")).first()[0] or 1
    joined = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    expected = pinned(joined.withColumn("rate", rate * F.col("n_rows")).withColumn("copies", F.floor("rate")))
    is_open = (F.col("rate") > F.col("copies")) & (F.col("size") > 0)
    is_long = F.col("size") * F.col("units") > F.col("source_size")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "digest", F.lit(seed)), 11) / float(1 << 53)
    leaf = F.pmod(F.xxhash64("doc_id", "digest", F.lit(seed + 1)), F.ceil(F.col("units") / FAN_IN))
    item = F.struct(
        (-F.col("size")).alias("order"), "digest", "doc_id", "n_rows", "copies", F.col("size").cast("double").alias("words"),
        ((F.col("rate") - F.col("copies")) * F.col("size")).alias("mass"), draw.alias("draw"),
    )
    items = expected.where(is_open).select(*GROUP, leaf.alias("leaf"), item.alias("item"), is_long.alias("is_long"))
    long, owed = _settled(items.where("is_long").drop("is_long"), most)

    short = items.where("NOT is_long").drop("is_long")
    mass, room = F.col("item.mass"), F.col("item.words") - F.col("item.mass")
    rooms = short.groupBy("source").agg(F.sum(room).alias("room"), F.sum(mass).alias("mass"))
    shares = owed.join(rooms, F.col("of").eqNullSafe(F.col("source"))).select(
        "of", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("owed") / F.when(F.col("owed") > 0, F.col("room")).otherwise(F.col("mass")))).alias("share")
    )
    share = F.coalesce("share", F.lit(0.0))
    moved = mass + share * F.when(share > 0, room).otherwise(mass)
    short = short.join(shares, F.col("source").eqNullSafe(F.col("of")), "left").select(*GROUP, "leaf", F.col("item").withField("mass", moved).alias("item"))
    return expected.where(~is_open).select(*UNIT).union(long).union(_settled(short, most)[0])


def _share(row: Column) -> Column:
    """Copies of one of a unit's equal rows, by its number from 0."""
    return F.floor(F.col("copies") / F.col("n_rows")) + (row < F.col("copies") % F.col("n_rows")).cast("long")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``copy_counts`` says.

    All columns are kept. Where a unit has several equal rows, each takes its
    even share, and the rest goes to as many of them as it has copies, near
    enough (the rows are told apart by their place in the input)."""
    counts = copy_counts(docs, **options).select(F.struct("doc_id", "source", "digest", "n_rows", "copies").alias("mix_"))
    digest = F.coalesce(F.xxhash64(docs["text"]), F.lit(0))
    same = (
        docs["doc_id"].eqNullSafe(F.col("mix_.doc_id")) & docs["source"].eqNullSafe(F.col("mix_.source"))
        & (digest == F.col("mix_.digest"))
    )
    row = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("mix_.n_rows"))
    extra = (row < F.col("mix_.copies") % F.col("mix_.n_rows")).cast("int")
    times = (F.floor(F.col("mix_.copies") / F.col("mix_.n_rows")) + extra).cast("int")
    names = [docs[c] for c in docs.columns]
    return docs.join(counts, same).select(*names, F.explode(F.array_repeat(F.lit(0), times)).alias("mix_copy_")).drop("mix_copy_")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, with sources weighing 1, 2, 3 in turn and at most
    three copies of each: one row per document with the words taken."""
    counts = copy_counts(documents(spark, data_dir))
    each = counts.select("*", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("row"))
    return each.select("doc_id", "size", "source_size", "target", (_share(F.col("row")) * F.col("size")).alias("taken"), _share(F.col("row")).alias("copies"), "source")
