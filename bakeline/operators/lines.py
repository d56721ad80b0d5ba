"""Reports per production line: which machines hold it up, where its time goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.functions.sql import DOWN as _DOWN, STATE as _STATE, nk as _nk
from bakeline.functions.states import is_downtime, state_of
from bakeline.operators.timeline import _epoch_seconds

DAY = 86_400


def lines_of(machine_lines: DataFrame) -> DataFrame:
    """Line of each listed machine: the first in code-point order of several."""
    lines = machine_lines.groupBy(norm_key("machine_name").alias("machine")).agg(F.min(norm_key("line_name")).alias("line"))
    return lines.where(F.col("machine").isNotNull() & F.col("line").isNotNull())


def timed_rows(log: DataFrame, tolerance_min: float = 1) -> DataFrame:
    """Log rows that end after their start and whose duration agrees with that.

    Adds the times as seconds since 1970, ``from_s`` and ``to_s``."""
    rows = log.withColumns({"from_s": _epoch_seconds("start_date_time"), "to_s": _epoch_seconds("end_date_time")})
    minutes = (F.col("to_s") - F.col("from_s")) / 60
    return rows.where((minutes > 0) & (F.abs(F.col("duration") - minutes) <= tolerance_min))


def line_stop_causes(log: DataFrame, machine_lines: DataFrame) -> DataFrame:
    """Minutes each machine was down, and those in which it alone was.

    Sweeps over the starts and ends of each line's stops and keeps count of the
    machines that are down. Stops are cut at midnight, so that a sweep holds one
    day of one line. Machines are numbered within their line: while only one is
    down, the sum of the numbers down is its own."""
    number = F.row_number().over(Window.partitionBy("line").orderBy("machine"))
    lines = lines_of(machine_lines).withColumn("number", number.cast("long"))
    stops = timed_rows(log.where(is_downtime(state_of()))).select(norm_key("machine").alias("machine"), "from_s", "to_s")
    days = F.sequence(F.floor(F.col("from_s") / DAY), F.floor((F.col("to_s") - 1) / DAY))
    cut = stops.join(lines, "machine").select("line", "number", "from_s", "to_s", F.explode(days).alias("day"))
    begin = F.greatest("from_s", F.col("day") * DAY) - F.col("day") * DAY
    end = F.least("to_s", (F.col("day") + 1) * DAY) - F.col("day") * DAY
    cut = cut.select("line", "day", "number", begin.alias("begin"), end.alias("end")).distinct().repartition("line", "day")

    earlier = Window.partitionBy("line", "day", "number").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))  # minutes already covered don't count again
    once = cut.withColumn("begin", begin).where(F.col("begin") < F.col("end"))
    events = once.select("line", "day", "number", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )))
    sweep = Window.partitionBy("line", "day").orderBy("at")
    so_far = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.select(
        "line", "number", (-F.col("step") * F.col("at")).alias("down"), (F.lead("at").over(sweep) - F.col("at")).alias("lasts"),
        F.sum("step").over(so_far).alias("machines"), F.sum(F.col("step") * F.col("number")).over(so_far).alias("numbers"),
    )
    shares = F.array(
        F.struct("number", "down", F.lit(0).cast("long").alias("sole")),
        F.struct(F.when(F.col("machines") == 1, F.col("numbers")).alias("number"), F.lit(0).cast("long").alias("down"), F.col("lasts").alias("sole")),
    )
    sums = swept.select("line", F.inline(shares)).where(F.col("number").isNotNull()).groupBy("line", "number").agg(F.sum("down").alias("down"), F.sum("sole").alias("sole"))
    return sums.join(lines, ["line", "number"]).select(
        "line", "machine", (F.col("down") / 60).alias("down_min"), (F.coalesce("sole", F.lit(0)) / 60).alias("sole_down_min")
    )


def line_time_losses(log: DataFrame, machine_lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Minutes per line, month and state, split by what they went into.

    Rated rows, those with a target speed and no missing figure, split into the
    time that good units and scrap take at that speed, and what is lost. Rows
    are summed per machine and product first; only these sums meet the targets.
    """
    rated = F.col("duration").isNotNull() & F.col("total_biscuits_made").isNotNull() & F.col("good_made_biscuits").isNotNull()
    sums = log.groupBy(
        norm_key("machine").alias("machine"), norm_key("product").alias("product"), state_of().alias("state"),
        F.trunc("start_date_time", "month").alias("month"), rated.alias("complete"),
    ).agg(F.sum("duration").alias("minutes"), F.sum("good_made_biscuits").alias("good"), F.sum("total_biscuits_made").alias("total"))
    speeds = targets.groupBy(norm_key("machine").alias("machine"), norm_key("product").alias("product")).agg(F.max("target_biscuits_per_hour").alias("target"))
    found = sums.join(speeds, ["machine", "product"], "left").join(lines_of(machine_lines), "machine", "left")
    split = F.col("complete") & (F.coalesce("target", F.lit(0)) > 0)
    minutes = F.coalesce("minutes", F.lit(0.0))
    good, scrap = F.col("good") * 60 / F.col("target"), (F.col("total") - F.col("good")) * 60 / F.col("target")

    def summed(value, name):
        return F.coalesce(F.sum(value), F.lit(0.0)).alias(name)

    return found.groupBy("line", "month", "state").agg(
        summed(minutes, "logged_min"), summed(F.when(split, good), "good_min"), summed(F.when(split, scrap), "scrap_min"),
        summed(F.when(split, minutes - good - scrap), "lost_min"), summed(F.when(~split, minutes), "unrated_min"),
    )


# --- oracle SQL ------------------------------------------------------------

_LINES_OF_SQL = f"""
lines AS (SELECT {_nk('machine_name')} AS machine, min({_nk('line_name')}) AS line FROM machine_lines
          WHERE machine_name IS NOT NULL AND line_name IS NOT NULL GROUP BY 1)"""
LINE_STOP_CAUSES_SQL = f"""
WITH {_LINES_OF_SQL},
stops AS (
    SELECT DISTINCT line, l.machine, start_date_time AS a, end_date_time AS b FROM state_log s JOIN lines l ON l.machine = {_nk('s.machine')}
    WHERE {_DOWN} AND end_date_time > start_date_time AND abs(duration - epoch(end_date_time - start_date_time) / 60) <= 1
), points AS (SELECT line, a AS t FROM stops UNION SELECT line, b FROM stops
), parts AS (SELECT line, t, lead(t) OVER (PARTITION BY line ORDER BY t) AS u FROM points
), covered AS (
    SELECT p.line, t, u, count(DISTINCT machine) AS n, min(machine) AS one, list(DISTINCT machine) AS machines
    FROM parts p JOIN stops s ON s.line = p.line AND a <= t AND b >= u GROUP BY ALL
), each AS (SELECT line, t, u, n, unnest(machines) AS machine FROM covered)
SELECT line, machine, sum(epoch(u - t) / 60) AS down_min, coalesce(sum(epoch(u - t) / 60) FILTER (WHERE n = 1), 0) AS sole_down_min
FROM each GROUP BY ALL
"""
LINE_TIME_LOSSES_SQL = f"""
WITH {_LINES_OF_SQL},
speeds AS (SELECT {_nk('machine')} AS m, {_nk('product')} AS p, max(target_biscuits_per_hour) AS target FROM target_speeds GROUP BY ALL),
rows AS (
    SELECT line, date_trunc('month', start_date_time)::DATE AS month, {_STATE} AS state, coalesce(duration, 0) AS d, target,
           good_made_biscuits AS good, total_biscuits_made AS total,
           coalesce(target > 0 AND duration IS NOT NULL AND good_made_biscuits IS NOT NULL AND total_biscuits_made IS NOT NULL, false) AS split
    FROM state_log s LEFT JOIN lines l ON l.machine = {_nk('s.machine')} LEFT JOIN speeds ON m = {_nk('s.machine')} AND p = {_nk('product')}
)
SELECT line, month, state, sum(d) AS logged_min, coalesce(sum(good * 60 / target) FILTER (WHERE split), 0) AS good_min,
       coalesce(sum((total - good) * 60 / target) FILTER (WHERE split), 0) AS scrap_min,
       coalesce(sum(d - total * 60 / target) FILTER (WHERE split), 0) AS lost_min, coalesce(sum(d) FILTER (WHERE NOT split), 0) AS unrated_min
FROM rows GROUP BY ALL
"""
