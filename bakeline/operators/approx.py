"""Approximate summaries that stay cheap at any scale.

Quantiles use Spark's mergeable percentile sketch and distinct counts use
mergeable HyperLogLog sketches, so both aggregate partially on every
partition and shuffle only fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key, trim_spaces
from bakeline.functions.states import state_of

QUANTILES = (0.5, 0.9, 0.99)


def approx_duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of durations per state.

    ``accuracy`` bounds the rank error to ``n / accuracy``; each returned
    value is a duration of the group. ``log_rows`` counts non-null durations
    exactly.
    """
    q = F.percentile_approx("duration", list(QUANTILES), accuracy)
    out = log.groupBy(state_of("oee_category").alias("state")).agg(
        F.count("duration").alias("log_rows"), q.alias("_q")
    )
    return out.select(
        "state",
        "log_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_products(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per machine, with exact row counts.

    Sketches are built per (machine key, spelling) and unioned per machine,
    so the machine label comes from the same single pass. Small counts are
    held exactly by the sketch.
    """
    lvl1 = log.groupBy(norm_key("machine").alias("_mk"), trim_spaces("machine").alias("_sp")).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.hll_sketch_agg(norm_key("product"), lg_config_k).alias("_sk"),
    )
    lvl2 = lvl1.groupBy("_mk").agg(
        F.min("_sp").alias("machine"),
        F.sum("log_rows").alias("log_rows"),
        F.hll_union_agg("_sk").alias("_sk"),
    )
    return lvl2.select("machine", "log_rows", F.hll_sketch_estimate("_sk").alias("products_approx"))


def approx_heavy_pairs(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Machine-product pairs holding more than ``share`` of all log rows.

    Counts are exact: a hash aggregate with map-side combining costs the
    same as a sketch here and leaves no borderline pair in doubt. The row
    total is a scalar subquery, so no join or single-partition window is
    needed to apply the threshold.
    """
    pairs = log.groupBy(norm_key("machine").alias("machine"), norm_key("product").alias("product")).agg(
        F.count(F.lit(1)).alias("rows_approx")
    )
    total = log.select(F.count(F.lit(1))).scalar()
    return pairs.where(F.col("rows_approx") > total * F.lit(share))
