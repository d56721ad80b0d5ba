"""Names that are typing errors of a more common name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key


def _segments(name: Column, size: Column, distance: int) -> Column:
    """Start and length of each of the ``distance + 1`` even parts of a name of
    ``size`` characters."""
    parts = distance + 1
    return F.transform(F.sequence(F.lit(0), F.lit(distance)), lambda i: F.struct(
        i.alias("part"), F.floor(i * size / parts).cast("int").alias("start"),
        (F.floor((i + 1) * size / parts) - F.floor(i * size / parts)).cast("int").alias("length"),
    ))


def misspelled_names(names: DataFrame, distance: int = 2, times: int = 10) -> DataFrame:
    """The common name that each misspelled one stands for.

    ``names`` has name and log_rows. A misspelling is within ``distance``
    edits of a name with the same digits and at least ``times`` its rows; the
    nearest is shown, then the most common, then the first. Of two such names,
    one cut into ``distance + 1`` parts has a part that stands unchanged in the
    other, moved by ``distance`` characters at most: only names that share such a
    part, the digits and nearly the length are compared."""
    names = names.select("name", "log_rows", F.char_length("name").alias("size"), F.regexp_replace("name", "[^0-9]", "").alias("digits"))
    parts = names.select(
        F.col("name").alias("product"), F.col("log_rows").alias("product_rows"), "digits", F.col("size").alias("of_size"),
        F.explode(_segments(F.col("name"), F.col("size"), distance)).alias("cut"),
    )
    parts = parts.select("product", "product_rows", "digits", "of_size", F.col("cut.part").alias("part"), F.substring(F.col("product"), F.col("cut.start") + 1, F.col("cut.length")).alias("piece"))
    sizes = F.sequence(F.greatest(F.col("size") - distance, F.lit(0)), F.col("size") + distance)
    cuts = names.select("name", "log_rows", "size", "digits", F.explode(sizes).alias("of_size"))
    cuts = cuts.select("*", F.explode(_segments(F.col("name"), F.col("of_size"), distance)).alias("cut"))
    starts = F.sequence(F.greatest(F.col("cut.start") - distance, F.lit(0)), F.col("cut.start") + distance)
    pieces = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("name"), at + 1, F.col("cut.length"))))
    windows = cuts.select("name", "log_rows", "digits", "of_size", F.col("cut.part").alias("part"), F.explode(pieces).alias("piece"))
    close = windows.join(parts, ["digits", "of_size", "part", "piece"]).where(F.col("product_rows") >= F.col("log_rows") * times)
    near = close.select("name", "log_rows", "product", "product_rows").distinct().withColumn("distance", F.levenshtein("name", "product", distance))
    best = F.min(F.struct("distance", (-F.col("product_rows")).alias("rows"), "product"))
    found = near.where(F.col("distance").between(1, distance)).groupBy("name", "log_rows").agg(best.alias("best"))
    return found.select(F.col("name").alias("misspelling"), "best.product", "best.distance", "log_rows")


def misspelled_products(log: DataFrame) -> DataFrame:
    """Product names of the log that are typing errors of a more common one.

    The names are counted once and kept: they are few, and are cut into parts
    in several ways."""
    names = log.where(F.col("product").isNotNull()).groupBy(norm_key("product").alias("name")).agg(F.count("*").alias("log_rows"))
    return misspelled_names(names.localCheckpoint())
