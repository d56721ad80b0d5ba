"""Speeds that machines have shown, against their targets and their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.functions.sql import RUN as _RUN, nk as _nk
from bakeline.functions.states import is_run, state_of
from bakeline.operators.kpis import machine_types

PAIR = ["machine", "product"]


def running_rows(log: DataFrame) -> DataFrame:
    """Rows of named machines and products that ran and made something."""
    ran = is_run(state_of()) & (F.col("duration") > 0) & (F.col("total_biscuits_made") > 0)
    names = F.col("machine").isNotNull() & F.col("product").isNotNull()
    return log.where(ran & names).select(
        norm_key("machine").alias("machine"), norm_key("product").alias("product"), "duration", F.col("total_biscuits_made").alias("made")
    )


def demonstrated_speeds(log: DataFrame, targets: DataFrame, percent: int = 90) -> DataFrame:
    """The speed each machine reaches on a product, next to its target.

    The exact percentile of the speeds of the pair's rows, found in two steps
    so that no task holds all speeds of a busy pair: counts per coarse step of
    speed show in which step it lies, then counts per speed within that step
    show where."""
    speed = F.col("made") * 60 / F.col("duration")
    rows = running_rows(log).select(*PAIR, speed.alias("speed")).withColumn("step", F.floor(F.log2("speed") * 100))

    def up_to(order: str):
        return F.sum("n").over(Window.partitionBy(*PAIR).orderBy(order))

    steps = rows.groupBy(*PAIR, "step").agg(F.count("*").alias("n"))
    steps = steps.select("*", up_to("step").alias("up_to"), F.sum("n").over(Window.partitionBy(*PAIR)).alias("run_rows"))
    place = F.ceil(F.col("run_rows") * percent / 100)
    below = F.col("up_to") - F.col("n")
    chosen = steps.where((below < place) & (place <= F.col("up_to"))).select(*PAIR, "step", "run_rows", (place - below).alias("place"))
    inside = rows.join(chosen, [*PAIR, "step"]).groupBy(*PAIR, "run_rows", "place", "speed").agg(F.count("*").alias("n"))
    found = inside.withColumn("up_to", up_to("speed")).where("up_to >= place").groupBy(*PAIR, "run_rows").agg(F.min("speed").alias("demonstrated_speed"))
    listed = targets.groupBy(norm_key("machine").alias("machine"), norm_key("product").alias("product")).agg(F.max("target_biscuits_per_hour").alias("target_speed"))
    ratio = F.when(F.col("target_speed") != 0, F.col("demonstrated_speed") / F.col("target_speed"))
    return found.join(listed, PAIR, "left").select(*PAIR, "run_rows", "demonstrated_speed", "target_speed", ratio.alias("speed_ratio"))


def peer_speed_gaps(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Each machine's speed on a product against machines of its type.

    The speed that the best quarter of them reaches shows the output missed."""
    pairs = running_rows(log).groupBy(*PAIR).agg((F.sum("duration") / 60).alias("run_hours"), F.sum("made").alias("made"))
    types = machine_types(machines).where(F.col("machine_type").isNotNull())
    typed = pairs.join(types, F.col("machine") == F.col("_mt_key")).withColumn("speed", F.col("made") / F.col("run_hours"))
    peers = Window.partitionBy("machine_type", "product")
    ranked = typed.select("*", F.count("*").over(peers).alias("peers"), F.row_number().over(peers.orderBy(F.desc("speed"))).alias("place"))
    best = F.max(F.when(F.col("place") == F.ceil(F.col("peers") / 4), F.col("speed"))).over(peers)
    missed = F.greatest((F.col("best_speed") - F.col("speed")) * F.col("run_hours"), F.lit(0.0))
    return ranked.withColumn("best_speed", best).select(
        *PAIR, "machine_type", "run_hours", "speed", "peers", "best_speed", missed.alias("missed_output")
    )


def estimated_targets(targets: DataFrame) -> DataFrame:
    """Target speed of every listed machine on every listed product.

    The estimate never uses the pair's own target. It is the median of the
    machine's other targets; without any, the mean of the product's others, and
    without those the mean of all others. Of each machine only the three
    middle targets are kept, from which the median without any one of them
    follows."""
    listed = targets.where(F.col("target_biscuits_per_hour") > 0).groupBy(norm_key("machine").alias("machine"), norm_key("product").alias("product"))
    listed = listed.agg(F.max("target_biscuits_per_hour").alias("target_speed")).where(F.col("machine").isNotNull() & F.col("product").isNotNull())
    by_machine = Window.partitionBy("machine")
    ranked = listed.select(
        "*", F.row_number().over(by_machine.orderBy("target_speed", "product")).alias("place"), F.count("*").over(by_machine).alias("n")
    )
    half = F.floor(F.col("n") / 2)
    middle = [F.max(F.when(F.col("place") == half + i, F.col("target_speed"))).alias(f"middle_{i}") for i in range(3)]
    machines = ranked.groupBy("machine", "n").agg(*middle)
    products = listed.groupBy("product").agg(F.count("*").alias("product_n"), F.sum("target_speed").alias("product_sum"))
    total = listed.agg(F.count("*").alias("all_n"), F.sum("target_speed").alias("all_sum"))
    # Every machine meets every product: these pairs are the result.
    pairs = machines.crossJoin(products).crossJoin(total).join(ranked.select(*PAIR, "target_speed", "place"), PAIR, "left")

    own = F.when(F.col("place").isNotNull(), 1).otherwise(0)
    others = F.col("n") - own

    def other(place: Column) -> Column:
        """The target at a place among the machine's others."""
        at = place + F.when(place >= F.col("place"), 1).otherwise(0) - half
        return F.when(at == 0, F.col("middle_0")).when(at == 1, F.col("middle_1")).otherwise(F.col("middle_2"))

    def mean_of_others(group: str) -> Column:
        return F.try_divide(F.col(f"{group}_sum") - F.coalesce("target_speed", F.lit(0)), F.col(f"{group}_n") - own)

    median = (other(F.floor((others + 1) / 2)) + other(F.floor(others / 2) + 1)) / 2
    estimate = F.coalesce(F.when(others > 0, median), mean_of_others("product"), mean_of_others("all"))
    return pairs.select(*PAIR, "target_speed", estimate.alias("estimated_speed"))


# --- oracle SQL ------------------------------------------------------------

_ROWS_SQL = f"""
rows AS (SELECT {_nk('machine')} AS machine, {_nk('product')} AS product, duration, total_biscuits_made AS made FROM state_log
         WHERE {_RUN} AND duration > 0 AND total_biscuits_made > 0 AND machine IS NOT NULL AND product IS NOT NULL)"""
DEMONSTRATED_SPEEDS_SQL = f"""
WITH {_ROWS_SQL},
sorted AS (
    SELECT machine, product, made * 60 / duration AS speed, row_number() OVER (PARTITION BY machine, product ORDER BY made * 60 / duration) AS k,
           count(*) OVER (PARTITION BY machine, product) AS n FROM rows
), listed AS (SELECT {_nk('machine')} AS machine, {_nk('product')} AS product, max(target_biscuits_per_hour) AS target FROM target_speeds GROUP BY ALL)
SELECT machine, product, n AS run_rows, speed AS demonstrated_speed, target AS target_speed,
       CASE WHEN target <> 0 THEN speed / target END AS speed_ratio
FROM sorted LEFT JOIN listed USING (machine, product) WHERE k = (9 * n + 9) // 10
"""
PEER_SPEED_GAPS_SQL = f"""
WITH {_ROWS_SQL},
types AS (SELECT {_nk('machine_name')} AS machine, min(machine_type) AS machine_type FROM machines GROUP BY 1),
pairs AS (
    SELECT machine, product, machine_type, sum(duration) / 60 AS run_hours, sum(made) / (sum(duration) / 60) AS speed
    FROM rows JOIN types USING (machine) WHERE machine_type IS NOT NULL GROUP BY ALL
), lists AS (SELECT machine_type, product, count(*) AS peers, list_reverse_sort(list(speed)) AS speeds FROM pairs GROUP BY ALL)
SELECT machine, product, machine_type, run_hours, speed, peers, speeds[(peers + 3) // 4] AS best_speed,
       greatest((speeds[(peers + 3) // 4] - speed) * run_hours, 0) AS missed_output
FROM pairs JOIN lists USING (machine_type, product)
"""
ESTIMATED_TARGETS_SQL = f"""
WITH listed AS (
    SELECT {_nk('machine')} AS machine, {_nk('product')} AS product, max(target_biscuits_per_hour) AS speed FROM target_speeds
    WHERE machine IS NOT NULL AND product IS NOT NULL AND target_biscuits_per_hour > 0 GROUP BY ALL
), pairs AS (SELECT * FROM (SELECT DISTINCT machine FROM listed), (SELECT DISTINCT product FROM listed)
), near AS (
    SELECT p.machine, p.product, median(o.speed) AS speed FROM pairs p JOIN listed o ON o.machine = p.machine AND o.product <> p.product GROUP BY ALL
), alike AS (
    SELECT p.machine, p.product, avg(o.speed) AS speed FROM pairs p JOIN listed o ON o.product = p.product AND o.machine <> p.machine GROUP BY ALL
), total AS (SELECT sum(speed) AS s, count(*) AS n FROM listed)
SELECT p.machine, p.product, l.speed AS target_speed,
       coalesce(near.speed, alike.speed, (s - coalesce(l.speed, 0)) / nullif(n - (l.speed IS NOT NULL)::INTEGER, 0)) AS estimated_speed
FROM pairs p CROSS JOIN total LEFT JOIN listed l USING (machine, product)
LEFT JOIN near USING (machine, product) LEFT JOIN alike USING (machine, product)
"""
