"""Exact duplicate documents, found by sorting the corpus by content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakeline.llm.shared import documents, pinned

#: Characters of a text that its place in the order starts with.
LEAD = 32
#: Parts of a partition's fair share of bytes that a crowd of copies is split into.
PARTS = 4


def exact_groups(docs: DataFrame, largest: bool = False, normalised: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose normalised texts are equal.

    Returns doc_id, keep_id (of the row that stays), group_size, kept and
    text_sha256 for every row. The row with the smallest doc_id stays, or with
    the ``largest``; of rows that share it only one does. A row without doc_id
    stays only where no row of its group has one. Null texts are empty ones,
    an empty table gives no rows, and other columns are ignored.

    Texts are sorted by their first characters, then by a hash, then in full.
    The splitters of the sort are sampled and short however long the texts
    are. Equal texts end up side by side, where each is compared in full with
    the one before. A text that fills more than a partition's fair share is
    dealt to several places of the order, whose results are merged by SHA-256.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(normalised(F.col("text")), F.lit("")).alias("body"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", F.xxhash64("body"))
    sizes = pinned(rows.groupBy("digest").agg(F.sum(F.octet_length("body") + 64).alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 1
    share = total / int(spark.conf.get("spark.sql.shuffle.partitions"))
    crowds = sizes.where(F.col("bytes") > share)  # as many as there are partitions at most
    place = F.pmod(F.xxhash64("row"), F.ceil(F.col("bytes") / share * PARTS))
    dealt = (
        rows.join(F.broadcast(crowds), "digest", "left")
        .withColumns({"lead": F.substring("body", 1, LEAD), "place": F.coalesce(place, F.lit(0))})
    )
    order = ["lead", "digest", "place"]
    ordered = dealt.repartitionByRange(*order).sortWithinPartitions(*order, "body")

    least = F.struct(F.isnull("doc_id").alias("none"), (-F.col("doc_id") if largest else F.col("doc_id")).alias("at"), "row", "doc_id")
    equal = Window.partitionBy(*order, "body")
    judged = pinned(ordered.select(
        least.alias("own"), F.min(least).over(equal).alias("best"), F.count("*").over(equal).alias("n"),
        F.sha2("body", 256).alias("text_sha256"), F.isnotnull("bytes").alias("crowd"),
    ))
    merged = judged.where("crowd").groupBy("text_sha256").agg(F.min("best").alias("best_of_all"), F.count("*").alias("n_of_all"))
    best = F.coalesce("best_of_all", "best")
    return judged.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("own.doc_id").alias("doc_id"), best["doc_id"].alias("keep_id"), F.coalesce("n_of_all", "n").alias("group_size"),
        (F.col("own.row") == best["row"]).alias("kept"), "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-copy group of every document; the newest (largest doc_id) stays."""
    return exact_groups(documents(spark, data_dir), largest=True)


#: What ``exact_duplicates`` returns.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
