"""Closest dimension name for each orphan machine name.

Exact nearest neighbour under Levenshtein distance. If two names are within
distance d, and one is cut into d + 1 pieces, some piece stands unchanged in
the other. Candidates are therefore pairs that share a piece, found by an
equi-join. An orphan is settled once its best candidate is within d; the rest
go on with about twice the distance. The number of pieces grows with a name's
length only, and the loop ends once d reaches the length of the longest name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.operators.quality import orphan_machines
from bakeline.sources.store import ensure_checkpoint_dir


def _pieces(names: DataFrame, distance: int) -> DataFrame:
    """Cut each candidate into ``distance + 1`` equal pieces, less a rest."""
    size = F.floor(F.char_length("cand") / (distance + 1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.lit(distance)), lambda i: F.substring(F.col("cand"), i * size + 1, size))
    return names.select("cand", F.explode(F.array_distinct(cut)).alias("piece"))


def _parts(names: DataFrame, distance: int) -> DataFrame:
    """All parts of each orphan as long as pieces of names within ``distance``."""
    n = F.char_length("orphan")
    shortest = F.floor(F.greatest(n - distance, F.lit(0)) / (distance + 1)).cast("int")
    longest = F.floor((n + distance) / (distance + 1)).cast("int")

    def of_size(size):
        starts = F.sequence(F.lit(1), F.greatest(n - size, F.lit(0)) + 1)
        return F.transform(starts, lambda at: F.substring(F.col("orphan"), at, size))

    parts = F.flatten(F.transform(F.sequence(shortest, longest), of_size))
    return names.select("orphan", F.explode(F.array_distinct(parts)).alias("piece"))


def orphan_name_suggestions(log: DataFrame, machines: DataFrame) -> DataFrame:
    """For each non-null orphan machine key: nearest dimension key and distance."""
    ensure_checkpoint_dir(log.sparkSession)
    orphans = (
        orphan_machines(log, machines)
        .where(F.col("machine").isNotNull())
        .select(F.col("machine").alias("orphan"), "log_rows")
        .checkpoint()
    )
    dim = machines.select(norm_key("machine_name").alias("cand")).where(F.col("cand").isNotNull()).distinct().checkpoint()
    if dim.isEmpty() or orphans.isEmpty():
        return orphans.select(
            "orphan",
            F.lit(None).cast("string").alias("suggestion"),
            F.lit(None).cast("int").alias("distance"),
            "log_rows",
        )
    pending, settled, d = orphans.select("orphan"), [], 1
    while not pending.isEmpty():
        near = _parts(pending, d).join(_pieces(dim, d), "piece").select(
            "orphan", F.struct(F.levenshtein("orphan", "cand").alias("distance"), "cand").alias("near")
        )
        best = near.where(F.col("near.distance") <= d).groupBy("orphan").agg(F.min("near").alias("near")).checkpoint()
        settled.append(best)
        pending = pending.join(best, "orphan", "left_anti").checkpoint()
        d = 2 * d + 1
    found = reduce(DataFrame.unionByName, settled)
    return orphans.join(found, "orphan").select(
        "orphan", F.col("near.cand").alias("suggestion"), F.col("near.distance").cast("int").alias("distance"), "log_rows"
    )


# Oracle SQL: the brute-force definition, comparing every orphan with every
# dimension name (fine for checking, not for running at scale).
ORPHAN_NAME_SUGGESTIONS_SQL = """
WITH dim AS (SELECT DISTINCT lower(trim(machine_name, ' ')) AS cand FROM machines WHERE machine_name IS NOT NULL),
orphans AS (
  SELECT lower(trim(machine, ' ')) AS orphan, count(*)::BIGINT AS log_rows
  FROM state_log f
  WHERE machine IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim WHERE dim.cand = lower(trim(f.machine, ' ')))
  GROUP BY 1),
scored AS (
  SELECT o.orphan, d.cand, levenshtein(o.orphan, d.cand) AS distance,
         row_number() OVER (PARTITION BY o.orphan ORDER BY levenshtein(o.orphan, d.cand), d.cand) AS rn
  FROM orphans o, dim d)
SELECT o.orphan, s.cand AS suggestion, s.distance::INTEGER AS distance, o.log_rows
FROM orphans o LEFT JOIN scored s ON s.orphan = o.orphan AND s.rn = 1
"""
