"""What was made when: production campaigns and weekly output in pallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.functions.sql import DOWN as _DOWN, RUN as _RUN, nk as _nk
from bakeline.functions.states import is_downtime, is_run, state_of
from bakeline.operators.timeline import stretches


def production_campaigns(log: DataFrame) -> DataFrame:
    """Stretches of a machine's consecutive rows on one product.

    Changes are found per machine and start day, where rows are summed, and the
    days of a campaign are then put together."""
    rows = log.where(F.col("start_date_time").isNotNull() & F.col("product").isNotNull()).select(
        norm_key("machine").alias("_g"), F.to_date("start_date_time").alias("_b"), "start_date_time", "end_date_time", norm_key("product").alias("product"),
        state_of().alias("state"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("duration", "total_biscuits_made", "good_made_biscuits")],
    )
    running, down = F.coalesce(is_run(F.col("state")), F.lit(False)), F.coalesce(is_downtime(F.col("state")), F.lit(False))
    rows = rows.select("*", F.when(running, F.col("duration")).otherwise(0.0).alias("run"), F.when(down, F.col("duration")).otherwise(0.0).alias("down")).drop("state", "duration")
    order = [F.col("start_date_time"), F.col("end_date_time").asc_nulls_last(), F.col("product")]
    sums = {"log_rows": F.count("*"), "run_min": F.sum("run"), "downtime_min": F.sum("down"), "total_output": F.sum("total_biscuits_made"), "good_output": F.sum("good_made_biscuits")}
    parts = stretches(rows, order, "product", {"campaign_start": F.min("start_date_time"), "campaign_end": F.max("end_date_time"), **sums})
    return parts.groupBy(F.col("_g").alias("machine"), "_place", "number", "product").agg(
        F.min("campaign_start").alias("campaign_start"), F.max("campaign_end").alias("campaign_end"), *[F.sum(c).alias(c) for c in sums]
    ).drop("_place", "number").select("machine", "product", "campaign_start", "campaign_end", *sums)


def weekly_pallet_output(log: DataFrame, machines: DataFrame, products: DataFrame, packing_type: str = "casing") -> DataFrame:
    """Good output per product and week in cases and pallets.

    All machines of a line count the same biscuits, so only those of
    ``packing_type`` count here."""
    packing = machines.where(norm_key("machine_type") == packing_type).select(norm_key("machine_name").alias("packs")).distinct()
    packed = log.join(packing, norm_key("machine") == F.col("packs"), "left_semi")
    units = packed.groupBy(norm_key("product").alias("product"), F.trunc("start_date_time", "week").alias("week_start")).agg(
        F.sum(F.coalesce("good_made_biscuits", F.lit(0))).alias("good_units")
    )
    sizes = products.groupBy(norm_key("product_name").alias("product")).agg(*[
        F.min(F.when(F.col(c) > 0, F.col(c))).alias(c) for c in ("biscuits_per_case", "bsicuits_per_pallet")
    ])
    return units.join(sizes, "product", "left").select(
        "product", "week_start", "good_units", (F.col("good_units") / F.col("biscuits_per_case")).alias("cases"),
        (F.col("good_units") / F.col("bsicuits_per_pallet")).alias("pallets"),
    )


# --- oracle SQL ------------------------------------------------------------

PRODUCTION_CAMPAIGNS_SQL = f"""
WITH rows AS (
    SELECT *, {_nk('machine')} AS m, {_nk('product')} AS p, row_number() OVER (
        PARTITION BY {_nk('machine')} ORDER BY start_date_time, end_date_time NULLS LAST, {_nk('product')}) AS k
    FROM state_log WHERE start_date_time IS NOT NULL AND product IS NOT NULL
), marked AS (SELECT *, p IS DISTINCT FROM lag(p) OVER (PARTITION BY m ORDER BY k) AS starts FROM rows
), numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY m ORDER BY k ROWS UNBOUNDED PRECEDING) AS campaign FROM marked)
SELECT m AS machine, p AS product, min(start_date_time) AS campaign_start, max(end_date_time) AS campaign_end, count(*) AS log_rows,
       coalesce(sum(duration) FILTER (WHERE {_RUN}), 0) AS run_min, coalesce(sum(duration) FILTER (WHERE {_DOWN}), 0) AS downtime_min,
       coalesce(sum(total_biscuits_made), 0)::BIGINT AS total_output, coalesce(sum(good_made_biscuits), 0)::BIGINT AS good_output
FROM numbered GROUP BY m, p, campaign
"""
WEEKLY_PALLET_OUTPUT_SQL = f"""
WITH sizes AS (
    SELECT {_nk('product_name')} AS product, min(biscuits_per_case) FILTER (WHERE biscuits_per_case > 0) AS per_case,
           min(bsicuits_per_pallet) FILTER (WHERE bsicuits_per_pallet > 0) AS per_pallet FROM products GROUP BY 1
), units AS (
    SELECT {_nk('product')} AS product, date_trunc('week', start_date_time)::DATE AS week_start, coalesce(sum(good_made_biscuits), 0)::BIGINT AS good_units
    FROM state_log WHERE {_nk('machine')} IN (SELECT {_nk('machine_name')} FROM machines WHERE {_nk('machine_type')} = 'casing') GROUP BY 1, 2
)
SELECT product, week_start, good_units, good_units / per_case AS cases, good_units / per_pallet AS pallets FROM units LEFT JOIN sizes USING (product)
"""
