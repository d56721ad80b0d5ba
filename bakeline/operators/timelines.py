"""One timeline per machine in which every minute counts once, and how long
machines run on it between breakdowns."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.functions.sql import RUN as _RUN, STATE as _STATE, nk as _nk
from bakeline.functions.states import is_run, state_of
from bakeline.operators.kpis import machine_types
from bakeline.operators.lines import DAY, timed_rows

BREAKDOWN_STATE = "bd (breakdown)"

_PIECES = pa.schema([
    ("machine", pa.string()), ("day", pa.int64()), ("from_s", pa.int64()), ("to_s", pa.int64()), ("state", pa.string()), ("product", pa.string()),
])


def holders(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut intervals that overlap so that a later one hides those before it.

    Rows are (machine, day, begin, end, state, product), sorted by machine and
    day and from the first hidden to the last. An interval shows again where
    those that hide it have ended. Only intervals that can still show are held:
    each ends before the one below it."""
    place, now, held, last = None, 0, [], None

    def shown(until: float) -> Iterator[tuple]:
        at = now
        while held and at < until:
            end, what = held[-1]
            if end > at:
                stop = min(end, until)
                yield (*place, at, stop, *what)
                at = stop
            if end <= at:
                held.pop()

    def joined(pieces: Iterator[tuple]) -> Iterator[tuple]:
        nonlocal last
        for piece in pieces:
            if last and last[:2] == piece[:2] and last[3] == piece[2] and last[4:] == piece[4:]:
                last = (*last[:3], *piece[3:])
            else:
                if last:
                    yield last
                last = piece

    for machine, day, begin, end, *what in rows:
        yield from joined(shown(begin if place == (machine, day) else float("inf")))
        place, now = (machine, day), begin
        while held and held[-1][0] <= end:
            held.pop()
        held.append((end, what))
    yield from joined(shown(float("inf")))
    if last:
        yield last


def conflict_free_timeline(log: DataFrame) -> DataFrame:
    """Each machine's timeline without overlaps: what it did from when to when.

    Where rows overlap, the one that started last holds; of those, the one that
    ends first, then the first state and product. Intervals are cut at midnight,
    so that a busy machine is shared by many tasks, and each task sweeps through
    its rows once. Pieces that meet at midnight are then joined again: at most
    two a day for each machine."""
    days = F.sequence(F.floor(F.col("from_s") / DAY), F.floor((F.col("to_s") - 1) / DAY))
    rows = timed_rows(log).select(
        norm_key("machine").alias("machine"), state_of().alias("state"), norm_key("product").alias("product"), "from_s", "to_s", F.explode(days).alias("day")
    )
    sorted_rows = rows.repartition("machine", "day").sortWithinPartitions(
        "machine", "day", "from_s", F.desc("to_s"), F.desc_nulls_first("state"), F.desc_nulls_first("product")
    )
    begin, end = F.greatest("from_s", F.col("day") * DAY), F.least("to_s", (F.col("day") + 1) * DAY)

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = holders(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while block := list(islice(pieces, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), _PIECES.types)], schema=_PIECES)

    pieces = sorted_rows.select("machine", "day", begin.alias("begin"), end.alias("end"), "state", "product").mapInArrow(
        swept, "machine string, day bigint, from_s bigint, to_s bigint, state string, product string"
    )
    inside = (F.col("from_s") % DAY != 0) & (F.col("to_s") % DAY != 0)
    pieces = pieces.withColumn("place", F.when(inside, F.col("day")))
    order = Window.partitionBy("machine", "place").orderBy("from_s")
    goes_on = [F.lag(a).over(order).eqNullSafe(F.col(b)) for a, b in (("to_s", "from_s"), ("state", "state"), ("product", "product"))]
    marked = pieces.withColumn("starts", ~(goes_on[0] & goes_on[1] & goes_on[2]))
    begun = F.last(F.when(F.col("starts"), F.col("from_s")), ignorenulls=True).over(order)
    ended = marked.select("machine", begun.alias("a"), F.col("to_s").alias("b"), "state", "product", F.lead("starts", 1, True).over(order).alias("ends"))

    def time(seconds):
        return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    return ended.where("ends").select("machine", time(F.col("a")).alias("segment_start"), time(F.col("b")).alias("segment_end"), "state", "product")


def breakdown_survival(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Share of machines that run a number of hours without a breakdown, by type.

    The product-limit estimate over the running hours between breakdowns; the
    time since a machine's last breakdown counts as long as it was observed.
    Running time is summed per day and breakdown first, and only these sums are
    put in order per machine."""
    runs = is_run(F.col("state")) & (F.col("state") != BREAKDOWN_STATE)
    seconds = F.timestamp_diff("SECOND", F.col("segment_start"), F.col("segment_end"))
    broke = F.col("state").eqNullSafe(BREAKDOWN_STATE).cast("long")
    segments = conflict_free_timeline(log).where(F.col("machine").isNotNull()).withColumn("day", F.to_date("segment_start"))
    seen = F.sum(broke).over(Window.partitionBy("machine", "day").orderBy("segment_start"))
    parts = segments.withColumn("seen", seen).groupBy("machine", "day", "seen").agg(F.sum(F.when(runs, seconds).otherwise(0)).alias("run_s"))
    life = F.sum((F.col("seen") > 0).cast("long")).over(Window.partitionBy("machine").orderBy("day", "seen"))
    lives = parts.withColumn("life", life).groupBy("machine", "life").agg(F.sum("run_s").alias("run_s"))
    ended = (F.col("life") < F.max("life").over(Window.partitionBy("machine"))).cast("long")
    lives = lives.select("machine", "life", ended.alias("ended"), F.ceil(F.col("run_s") / 3600).alias("run_hours")).where("life > 0 AND run_hours > 0")

    typed = lives.join(machine_types(machines), F.col("machine") == F.col("_mt_key"), "left")
    lengths = typed.groupBy("machine_type", "run_hours").agg(F.count("*").alias("lives"), F.sum("ended").alias("breakdowns"))
    by_type = Window.partitionBy("machine_type")
    lengths = lengths.withColumn("at_risk", F.sum("lives").over(by_type.orderBy(F.desc("run_hours"))))
    survival = F.product(1 - F.col("breakdowns") / F.col("at_risk")).over(by_type.orderBy("run_hours"))
    return lengths.withColumn("survival", survival).where("breakdowns > 0").select("machine_type", "run_hours", "at_risk", "breakdowns", "survival")


# --- oracle SQL ------------------------------------------------------------

CONFLICT_FREE_TIMELINE_SQL = f"""
WITH rows AS (
    SELECT DISTINCT {_nk('machine')} AS m, {_STATE} AS s, {_nk('product')} AS p, start_date_time AS a, end_date_time AS b FROM state_log
    WHERE end_date_time > start_date_time AND abs(duration - epoch(end_date_time - start_date_time) / 60) <= 1
), daily AS (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d FROM rows
), points AS (SELECT m, d, greatest(a, d) AS x FROM daily UNION SELECT m, d, least(b, d + INTERVAL 1 DAY) FROM daily
), parts AS (SELECT m, d, x, lead(x) OVER (PARTITION BY m, d ORDER BY x) AS y FROM points
), held AS (
    SELECT q.m, x, y, first({{'s': s, 'p': p}} ORDER BY a DESC, b, s NULLS LAST, p NULLS LAST) AS h
    FROM parts q JOIN daily r ON q.m IS NOT DISTINCT FROM r.m AND q.d = r.d AND a <= x AND b >= y GROUP BY ALL
), marked AS (
    SELECT *, (lag(y) OVER w IS DISTINCT FROM x OR lag(h.s) OVER w IS DISTINCT FROM h.s OR lag(h.p) OVER w IS DISTINCT FROM h.p)::INTEGER AS starts
    FROM held WINDOW w AS (PARTITION BY m ORDER BY x)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY m ORDER BY x) AS number FROM marked)
SELECT m AS machine, min(x) AS segment_start, max(y) AS segment_end, h.s AS state, h.p AS product FROM numbered GROUP BY m, number, h
"""
BREAKDOWN_SURVIVAL_SQL = f"""
WITH timeline AS ({CONFLICT_FREE_TIMELINE_SQL}),
counted AS (
    SELECT machine, epoch(segment_end - segment_start) AS lasts, state AS oee_category,
           count(*) FILTER (WHERE state = '{BREAKDOWN_STATE}') OVER (PARTITION BY machine ORDER BY segment_start) AS life,
           count(*) FILTER (WHERE state = '{BREAKDOWN_STATE}') OVER (PARTITION BY machine) AS last
    FROM timeline WHERE machine IS NOT NULL
), lives AS (
    SELECT machine, life < last AS ended, ceil(sum(lasts) / 3600)::BIGINT AS hours FROM counted
    WHERE {_RUN} AND oee_category <> '{BREAKDOWN_STATE}' AND life > 0 GROUP BY machine, life, last
), typed AS (
    SELECT machine_type, ended, hours FROM lives
    LEFT JOIN (SELECT {_nk('machine_name')} AS k, min(machine_type) AS machine_type FROM machines GROUP BY 1) ON k = machine
), lengths AS (SELECT machine_type, hours, count(*) AS lives, count(*) FILTER (WHERE ended) AS breakdowns FROM typed GROUP BY ALL
), risks AS (SELECT *, sum(lives) OVER (PARTITION BY machine_type ORDER BY hours DESC) AS at_risk FROM lengths)
SELECT machine_type, hours AS run_hours, at_risk::BIGINT AS at_risk, breakdowns,
       product(1 - breakdowns / at_risk) OVER (PARTITION BY machine_type ORDER BY hours) AS survival
FROM risks QUALIFY breakdowns > 0
"""
