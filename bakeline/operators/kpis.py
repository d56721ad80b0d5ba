"""Production measures.

All measures follow one rule set (see ``bakeline.functions.states``):
planned minutes, downtime minutes, run minutes as their difference, units
made and good units over all rows, and expected output at target speed over
planned rows. A log row matching k target rows counts k times in every sum
of a target-aware report; a row without a target expects nothing.

Target-aware reports never join the raw log to the targets. The log is first
aggregated to one row per (machine, product, reporting keys) with partial
sums; the targets are aggregated to a match count and a summed speed per
(machine, product). Joining those two small results gives the same sums as a
row-level join, because a sum over k matching targets factors into the
match count (for plain sums) and the summed speed (for expected output).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key, trim_spaces
from bakeline.functions.grouping import labelled_aggregate, log_labels
from bakeline.functions.states import (
    CHANGEOVER_STATE,
    MAINTENANCE_STATE,
    is_downtime,
    is_planned,
    is_run,
    state_of,
    sum_if,
)
from bakeline.functions.sql import (
    log_labelled,
    DOWN as _DOWN,
    LOG_JOINED_TARGETS as _JOINED,
    PLANNED as _PLANNED,
    RUN as _RUN,
    STATE as _STATE,
    nk as _nk,
    sum_if as _sum_if,
    tr as _tr,
)

_SUMMED = ("log_rows", "planned_min", "downtime_min", "run_only_min", "total_output", "good_output")


def _partials(log: DataFrame, keys: list[Column]) -> DataFrame:
    st = state_of("oee_category")
    d = F.col("duration")
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("log_rows"),
        sum_if(is_planned(st), d).alias("planned_min"),
        sum_if(is_downtime(st), d).alias("downtime_min"),
        sum_if(is_run(st), d).alias("run_only_min"),
        F.sum("total_biscuits_made").alias("total_output"),
        F.sum("good_made_biscuits").alias("good_output"),
    )


def target_sums(targets: DataFrame) -> DataFrame:
    """Per normalised (machine, product): match count and summed speed.

    Null keys never match a log row, so they are dropped here. A null speed
    still counts as a match and adds 0 to the summed speed.
    """
    return (
        targets.select(
            norm_key("machine").alias("_tm"),
            norm_key("product").alias("_tp"),
            F.coalesce(F.col("target_biscuits_per_hour"), F.lit(0)).alias("_t"),
        )
        .where(F.col("_tm").isNotNull() & F.col("_tp").isNotNull())
        .groupBy("_tm", "_tp")
        .agg(F.count(F.lit(1)).alias("_k"), F.sum("_t").alias("_tsum"))
    )


def target_partials(
    log: DataFrame,
    targets: DataFrame | None,
    names: dict[str, str] | None = None,
    by: dict[str, Column] | None = None,
) -> DataFrame:
    """Level-one partial sums per name spelling, product and ``by`` keys.

    With ``targets`` the partials are joined to ``target_sums`` and scaled by
    the match count; ``expected_output`` and ``run_expected`` are added, and
    ``has_target`` marks rows with at least one match.
    """
    names = names or {}
    by = by or {}
    keys = []
    for label, raw in names.items():
        keys += [norm_key(raw).alias(f"_{label}_key"), trim_spaces(raw).alias(f"_{label}_spelling")]
    keys += [norm_key("machine").alias("_tm"), norm_key("product").alias("_tp")]
    keys += [c.alias(a) for a, c in by.items()]
    p = _partials(log, keys)
    if targets is None:
        return p
    t = target_sums(targets).withColumnsRenamed({"_tm": "_ttm", "_tp": "_ttp"})
    j = p.join(t, (p["_tm"] == t["_ttm"]) & (p["_tp"] == t["_ttp"]), "left")
    k = F.coalesce(F.col("_k"), F.lit(1))
    tsum = F.coalesce(F.col("_tsum"), F.lit(0))
    return j.select(
        *[c for c in p.columns if c not in _SUMMED],
        *[(F.col(c) * k).alias(c) for c in _SUMMED],
        (F.col("planned_min") * tsum / 60.0).alias("expected_output"),
        (F.col("run_only_min") * tsum / 60.0).alias("run_expected"),
        F.col("_k").isNotNull().alias("has_target"),
    )


def _merge(partials: DataFrame, names: dict[str, str], by: list[str], extra: list[str]) -> DataFrame:
    """Second level: one row per name key and ``by`` keys, labelled with the
    smallest spelling, summing the level-one partials (and ``extra`` columns)."""
    keys = [f"_{label}_key" for label in names] + by
    merged = partials.groupBy(*keys).agg(
        *[F.min(f"_{label}_spelling").alias(label) for label in names],
        *[F.sum(c).alias(c) for c in _SUMMED if c in partials.columns],
        *[F.sum(c).alias(c) for c in extra if c != "has_target"],
        *([F.bool_or("has_target").alias("has_target")] if "has_target" in extra else []),
    )
    return merged


def performance(total: Column, expected: Column) -> Column:
    """Output over expected output when expected is above 0, else 0."""
    return F.when(expected > 0, total / expected).otherwise(F.lit(0.0))


def kpi_summary(log: DataFrame) -> DataFrame:
    """Headline measures over the whole log; all null on an empty log."""
    st = state_of("oee_category")
    d = F.col("duration")
    agg = log.agg(
        sum_if(is_planned(st), d).alias("planned_min"),
        sum_if(is_downtime(st), d).alias("downtime_min"),
        F.sum("total_biscuits_made").alias("total_output"),
        F.sum("good_made_biscuits").alias("good_output"),
    )
    return agg.select(
        "planned_min",
        "downtime_min",
        (F.col("planned_min") - F.col("downtime_min")).alias("run_min"),
        "total_output",
        "good_output",
    )


def downtime_by_cause(log: DataFrame) -> DataFrame:
    """Changeover and maintenance minutes, downtime hours and cause shares.

    Shares are fractions from 0 to 1, null when there is no downtime.
    """
    st = state_of("oee_category")
    d = F.col("duration")
    agg = log.agg(
        F.coalesce(sum_if(st == CHANGEOVER_STATE, d), F.lit(0.0)).alias("cc_min"),
        F.coalesce(sum_if(st == MAINTENANCE_STATE, d), F.lit(0.0)).alias("pm_min"),
    )
    total = F.col("cc_min") + F.col("pm_min")
    return agg.select(
        "cc_min",
        "pm_min",
        (total / 60.0).alias("downtime_hours"),
        F.try_divide(F.col("cc_min"), F.when(total != 0, total)).alias("cc_share"),
        F.try_divide(F.col("pm_min"), F.when(total != 0, total)).alias("pm_share"),
    )


def category_breakdown(log: DataFrame) -> DataFrame:
    """Totals per machine state, revealing output booked while stopped."""
    return labelled_aggregate(
        log,
        {"category": "oee_category"},
        [
            ("record_count", F.count(F.lit(1)), "sum"),
            ("total_minutes", F.sum("duration"), "sum"),
            ("total_output", F.sum("total_biscuits_made"), "sum"),
            ("good_output", F.sum("good_made_biscuits"), "sum"),
        ],
    )


def machine_performance(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Per machine: planned and down minutes, output, expected output, performance."""
    names = {"machine": "machine"}
    m = _merge(target_partials(log, targets, names), names, [], ["expected_output"])
    return m.select(
        "machine",
        "planned_min",
        "downtime_min",
        "total_output",
        "good_output",
        "expected_output",
        performance(F.col("total_output"), F.col("expected_output")).alias("performance"),
    )


@log_labels("machine")
def machine_daily_kpis(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Daily measures and performance per machine; a row counts on its start day."""
    names = {"machine": "machine"}
    p = target_partials(log, targets, names, by={"day": F.to_date("start_date_time")})
    m = _merge(p, names, ["day"], ["expected_output"])
    return m.select(
        "machine",
        "day",
        "planned_min",
        "downtime_min",
        (F.col("planned_min") - F.col("downtime_min")).alias("run_min"),
        "total_output",
        "good_output",
        "expected_output",
        performance(F.col("total_output"), F.col("expected_output")).alias("performance"),
    )


# Default shift pattern: three 8-hour shifts, the first starting at 06:00.
SHIFT_NAMES = ("A", "B", "C")
FIRST_SHIFT_START_MIN = 360
SHIFT_MIN = 480


def shift_of(start: Column, names=SHIFT_NAMES, first_start_min: int = FIRST_SHIFT_START_MIN,
             shift_min: int = SHIFT_MIN) -> tuple[Column, Column]:
    """(shift date, shift name) of a start time.

    The shift date is the day the shift began, so a night shift running past
    midnight keeps the date of its first hour.
    """
    minute_of_day = F.hour(start) * 60 + F.minute(start)
    idx = F.floor(F.pmod(minute_of_day - first_start_min, F.lit(1440)) / shift_min).cast("int")
    date = F.to_date(start - F.expr(f"INTERVAL {first_start_min} MINUTES"))
    # An explicit CASE keeps a null start's shift null; element_at on a
    # literal array would return its last item for a null index.
    name = None
    for i, n in enumerate(names):
        name = F.when(idx == i, F.lit(n)) if name is None else name.when(idx == i, F.lit(n))
    return date, name


@log_labels("machine")
def machine_shift_kpis(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Production measures and performance per machine and shift.

    A row counts wholly in the shift its start falls in; rows without a
    start form a null shift.
    """
    names = {"machine": "machine"}
    date, shift = shift_of(F.col("start_date_time"))
    p = target_partials(log, targets, names, by={"shift_date": date, "shift": shift})
    m = _merge(p, names, ["shift_date", "shift"], ["expected_output"])
    return m.select(
        "machine",
        "shift_date",
        "shift",
        "planned_min",
        "downtime_min",
        (F.col("planned_min") - F.col("downtime_min")).alias("run_min"),
        "total_output",
        "good_output",
        "expected_output",
        performance(F.col("total_output"), F.col("expected_output")).alias("performance"),
    )


@log_labels("machine", "product")
def machine_product_performance(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Performance per machine and product, flagging pairs run without a target."""
    names = {"machine": "machine", "product": "product"}
    m = _merge(target_partials(log, targets, names), names, [], ["expected_output", "has_target"])
    return m.select(
        "machine",
        "product",
        "planned_min",
        "total_output",
        "expected_output",
        performance(F.col("total_output"), F.col("expected_output")).alias("performance"),
        "has_target",
    )


def machine_types(machines: DataFrame) -> DataFrame:
    """Type per normalised machine name; the smallest non-null type on conflict."""
    return (
        machines.select(norm_key("machine_name").alias("_mt_key"), "machine_type")
        .where(F.col("_mt_key").isNotNull())
        .groupBy("_mt_key")
        .agg(F.min("machine_type").alias("machine_type"))
    )


def machine_type_kpis(log: DataFrame, machines: DataFrame, targets: DataFrame) -> DataFrame:
    """Measures and performance per machine type from the machine dimension."""
    p = target_partials(log, targets)
    types = machine_types(machines)
    j = p.join(types, p["_tm"] == types["_mt_key"], "left")
    m = j.groupBy("machine_type").agg(
        F.count_distinct("_tm").alias("machines"),
        *[F.sum(c).alias(c) for c in ("planned_min", "downtime_min", "total_output", "good_output", "expected_output")],
    )
    return m.select(
        "machine_type",
        "machines",
        "planned_min",
        "downtime_min",
        (F.col("planned_min") - F.col("downtime_min")).alias("run_min"),
        "total_output",
        "good_output",
        "expected_output",
        performance(F.col("total_output"), F.col("expected_output")).alias("performance"),
    )


def kpi_rollup(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Measures by machine within type, by type, and overall, in one result.

    The machine level is computed once from the log; a single ``rollup``
    aggregate over that small result yields all three levels, so totals of a
    level equal those of the level below by construction.
    """
    names = {"machine": "machine"}
    p = target_partials(log, None, names)
    m = _merge(p, names, [], [])
    types = machine_types(machines)
    mm = m.join(types, m["_machine_key"] == types["_mt_key"], "left")
    sums = ["planned_min", "downtime_min", "total_output", "good_output"]
    r = mm.rollup("machine_type", "_machine_key").agg(
        F.grouping_id().alias("_gid"),
        F.min("machine").alias("machine"),
        *[F.sum(c).alias(c) for c in sums],
    )
    level = F.when(F.col("_gid") == 0, "machine").when(F.col("_gid") == 1, "type").otherwise("all")
    return r.select(
        level.alias("level"),
        F.when(F.col("_gid") < 3, F.col("machine_type")).alias("machine_type"),
        F.when(F.col("_gid") == 0, F.col("machine")).alias("machine"),
        "planned_min",
        "downtime_min",
        (F.col("planned_min") - F.col("downtime_min")).alias("run_min"),
        "total_output",
        "good_output",
    )


def machine_oee(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Availability, performance on run time, quality and their product per machine."""
    names = {"machine": "machine"}
    m = _merge(target_partials(log, targets, names), names, [], ["run_expected"])
    run = F.col("run_only_min")

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b != 0, a.cast("double") / b.cast("double"))

    avail = ratio(run, F.col("planned_min"))
    perf = ratio(F.col("total_output"), F.col("run_expected"))
    qual = ratio(F.col("good_output"), F.col("total_output"))
    out = m.select(
        "machine",
        avail.alias("availability"),
        perf.alias("performance"),
        qual.alias("quality"),
    )
    return out.withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


@log_labels("machine")
def machine_daily_oee(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Availability, performance on run time, quality and OEE per machine and day.

    The composite of ``machine_oee`` at the grain a plant dashboard slices by;
    a row counts wholly on the calendar day it starts (null start: null day).
    """
    names = {"machine": "machine"}
    p = target_partials(log, targets, names, by={"day": F.to_date("start_date_time")})
    return _oee_of(_merge(p, names, ["day"], ["run_expected"]), "machine", "day")


def line_oee(log: DataFrame, machine_lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Availability, performance on run time, quality and OEE per line and day.

    A machine listed under several lines counts for the first of them in
    code-point order; rows of machines without a line form a null line.
    """
    lines = (
        machine_lines.groupBy(norm_key("machine_name").alias("_lm"))
        .agg(F.min(norm_key("line_name")).alias("line"))
        .where(F.col("_lm").isNotNull())
    )
    placed = log.join(lines, norm_key("machine") == F.col("_lm"), "left")
    names = {"line": "line"}
    p = target_partials(placed, targets, names, by={"day": F.to_date("start_date_time")})
    return _oee_of(_merge(p, names, ["day"], ["run_expected"]), "line", "day")


def _oee_of(sums: DataFrame, *keys: str) -> DataFrame:
    """The three OEE ratios and their product from merged sums."""

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b != 0, a.cast("double") / b.cast("double"))

    out = sums.select(
        *keys,
        ratio(F.col("run_only_min"), F.col("planned_min")).alias("availability"),
        ratio(F.col("total_output"), F.col("run_expected")).alias("performance"),
        ratio(F.col("good_output"), F.col("total_output")).alias("quality"),
    )
    return out.withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


@log_labels("machine")
def rolling_7day_performance(log: DataFrame, targets: DataFrame, days: int = 7) -> DataFrame:
    """Output and performance per machine over the trailing ``days`` days.

    Daily partials per machine are computed first; the window then runs over
    at most one row per machine and day, never over raw log rows.
    """
    names = {"machine": "machine"}
    started = log.where(F.col("start_date_time").isNotNull())
    p = target_partials(started, targets, names, by={"day": F.to_date("start_date_time")})
    daily = _merge(p, names, ["day"], ["expected_output"])
    daynum = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("_machine_key").orderBy(daynum).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "machine",
        "day",
        F.sum("total_output").over(w).alias("total_output_7d"),
        F.sum("expected_output").over(w).alias("expected_output_7d"),
    )
    return out.withColumn(
        "performance_7d", performance(F.col("total_output_7d"), F.col("expected_output_7d"))
    )


@log_labels("machine", "product")
def target_coverage_gaps(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Machine-product groups run in planned states with no target speed row."""
    planned = log.where(is_planned(state_of("oee_category")))
    names = {"machine": "machine", "product": "product"}
    g = labelled_aggregate(
        planned,
        names,
        [
            ("log_rows", F.count(F.lit(1)), "sum"),
            ("planned_min", F.sum("duration"), "sum"),
            ("total_output", F.sum("total_biscuits_made"), "sum"),
        ],
        keep_keys=True,
    )
    t = target_sums(targets).select("_tm", "_tp")
    gaps = g.join(t, (g["_machine_key"] == t["_tm"]) & (g["_product_key"] == t["_tp"]), "left_anti")
    return gaps.select("machine", "product", "log_rows", "planned_min", "total_output")


@log_labels("machine")
def output_in_stopped_states(log: DataFrame) -> DataFrame:
    """Output booked while a machine was down or had no order."""
    st = state_of("oee_category")
    stopped = log.where(
        (is_downtime(st) | ~is_planned(st)) & (F.col("total_biscuits_made") > 0)
    )
    return labelled_aggregate(
        stopped,
        {"machine": "machine"},
        [
            ("log_rows", F.count(F.lit(1)), "sum"),
            ("stopped_min", F.sum("duration"), "sum"),
            ("total_output", F.sum("total_biscuits_made"), "sum"),
        ],
        by={"state": st},
    )


def top_downtime_machines(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` machines with the most changeover and maintenance minutes.

    The ranking is a top-n report: only ``n`` rows leave the sort.
    """
    st = state_of("oee_category")
    g = labelled_aggregate(
        log,
        {"machine": "machine"},
        [("downtime_min", sum_if(is_downtime(st), F.col("duration")), "sum")],
    ).withColumn("downtime_min", F.coalesce(F.col("downtime_min"), F.lit(0.0)))
    order = [F.col("downtime_min").desc(), F.col("machine").asc_nulls_last()]
    top = g.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "machine",
        "downtime_min",
    )


@log_labels("machine")
def machine_state_minutes(log: DataFrame) -> DataFrame:
    """Minutes per machine and state, with the state's share of machine time."""
    g = labelled_aggregate(
        log,
        {"machine": "machine"},
        [("log_rows", F.count(F.lit(1)), "sum"), ("minutes", F.sum("duration"), "sum")],
        by={"state": state_of("oee_category")},
        keep_keys=True,
    )
    total = F.sum("minutes").over(Window.partitionBy("_machine_key"))
    return g.select(
        "machine",
        "state",
        "log_rows",
        "minutes",
        F.when(total != 0, F.col("minutes") / total).alias("share"),
    )


def maintenance_stats(log: DataFrame) -> DataFrame:
    """Maintenance events, mean repair minutes and mean run minutes between them.

    ``pm_min`` and ``run_min`` are plain sums over the matching rows: null for
    a machine without such rows.
    """
    st = state_of("oee_category")
    d = F.col("duration")
    g = labelled_aggregate(
        log,
        {"machine": "machine"},
        [
            ("pm_events", F.count_if(st == MAINTENANCE_STATE), "sum"),
            ("pm_min", F.sum(F.when(st == MAINTENANCE_STATE, d)), "sum"),
            ("run_min", F.sum(F.when(is_run(st), d)), "sum"),
        ],
    )
    ev = F.col("pm_events")
    return g.select(
        "machine",
        ev.cast("bigint").alias("pm_events"),
        "pm_min",
        F.when(ev > 0, F.col("pm_min") / ev).alias("mean_pm_min"),
        "run_min",
        F.when(ev > 0, F.col("run_min") / ev).alias("mean_run_between_pm"),
    )


@log_labels("machine")
def longest_downtime_events(log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` longest changeover or maintenance intervals of each machine.

    Ranking runs in two steps so no machine's rows meet in one task: first
    the top ``n`` per machine and start day, then the top ``n`` per machine
    over those few candidates (at most ``n`` per day).
    """
    st = state_of("oee_category")
    down = log.where(is_downtime(st) & F.col("duration").isNotNull()).select(
        norm_key("machine").alias("_mk"),
        trim_spaces("machine").alias("_sp"),
        st.alias("state"),
        "start_date_time",
        "duration",
    )
    order = [
        F.col("duration").desc(),
        F.col("start_date_time").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    ]
    # Copies collapse map-side and come back as at most n rows each, so a
    # group of copies cannot crowd one window partition.
    copies = down.groupBy("_mk", "state", "start_date_time", "duration").agg(F.count(F.lit(1)).alias("_c"))
    expanded = copies.select(
        "_mk", "state", "start_date_time", "duration",
        F.explode(F.sequence(F.lit(1), F.least(F.col("_c"), F.lit(n)).cast("int"))).alias("_copy"),
    )
    day = F.to_date("start_date_time")
    w1 = Window.partitionBy("_mk", day).orderBy(*order)
    cand = expanded.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy("_mk").orderBy(*order)
    top = cand.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)
    labels = (
        down.select("_mk", "_sp").distinct()
        .groupBy(F.col("_mk").alias("_lk"))
        .agg(F.min("_sp").alias("machine"))
    )
    return top.join(labels, top["_mk"].eqNullSafe(labels["_lk"]), "inner").select(
        "machine", F.col("rank").cast("int").alias("rank"), "state", "start_date_time", "duration"
    )


# --- oracle SQL: row-level joins and groups, no partial aggregation ----------


_EXPECTED_SQL = _sum_if(_PLANNED, "duration * coalesce(tgt, 0) / 60.0")
_PERF_SQL = f"CASE WHEN {_EXPECTED_SQL} > 0 THEN sum(total_biscuits_made) / {_EXPECTED_SQL} ELSE 0 END"
_BASE_SQL = f"""
       {_sum_if(_PLANNED)} AS planned_min,
       {_sum_if(_DOWN)} AS downtime_min,
       sum(total_biscuits_made)::BIGINT AS total_output,
       sum(good_made_biscuits)::BIGINT AS good_output"""
_BASE_RUN_SQL = f"""
       {_sum_if(_PLANNED)} AS planned_min,
       {_sum_if(_DOWN)} AS downtime_min,
       {_sum_if(_PLANNED)} - {_sum_if(_DOWN)} AS run_min,
       sum(total_biscuits_made)::BIGINT AS total_output,
       sum(good_made_biscuits)::BIGINT AS good_output"""
_TYPES_SQL = f"""
    SELECT {_nk('machine_name')} AS k, min(machine_type) AS machine_type
    FROM machines WHERE machine_name IS NOT NULL GROUP BY 1
"""

KPI_SUMMARY_SQL = f"""
SELECT {_sum_if(_PLANNED)} AS planned_min, {_sum_if(_DOWN)} AS downtime_min,
       {_sum_if(_PLANNED)} - {_sum_if(_DOWN)} AS run_min,
       sum(total_biscuits_made)::BIGINT AS total_output, sum(good_made_biscuits)::BIGINT AS good_output
FROM state_log
"""
DOWNTIME_BY_CAUSE_SQL = f"""
WITH s AS (
  SELECT coalesce({_sum_if(f"{_STATE} = 'cc (changeover cleaning)'")}, 0) AS cc_min,
         coalesce({_sum_if(f"{_STATE} = 'pm (maintenance)'")}, 0) AS pm_min
  FROM state_log)
SELECT cc_min::DOUBLE AS cc_min, pm_min::DOUBLE AS pm_min, (cc_min + pm_min) / 60.0 AS downtime_hours,
       cc_min / nullif(cc_min + pm_min, 0) AS cc_share, pm_min / nullif(cc_min + pm_min, 0) AS pm_share
FROM s
"""
CATEGORY_BREAKDOWN_SQL = f"""
SELECT min({_tr('oee_category')}) AS category, count(*)::BIGINT AS record_count,
       sum(duration) AS total_minutes, sum(total_biscuits_made)::BIGINT AS total_output,
       sum(good_made_biscuits)::BIGINT AS good_output
FROM state_log GROUP BY {_STATE}
"""
MACHINE_PERFORMANCE_SQL = f"""
SELECT min({_tr('machine')}) AS machine, {_BASE_SQL},
       {_EXPECTED_SQL} AS expected_output, {_PERF_SQL} AS performance
FROM ({_JOINED}) GROUP BY {_nk('machine')}
"""
MACHINE_DAILY_KPIS_SQL = log_labelled(f"""
SELECT min({_tr('machine')}) AS machine, start_date_time::DATE AS day, {_BASE_RUN_SQL},
       {_EXPECTED_SQL} AS expected_output, {_PERF_SQL} AS performance
FROM ({_JOINED}) GROUP BY {_nk('machine')}, start_date_time::DATE
""", "machine")
MACHINE_PRODUCT_PERFORMANCE_SQL = log_labelled(f"""
SELECT min({_tr('machine')}) AS machine, min({_tr('product')}) AS product,
       {_sum_if(_PLANNED)} AS planned_min, sum(total_biscuits_made)::BIGINT AS total_output,
       {_EXPECTED_SQL} AS expected_output, {_PERF_SQL} AS performance, bool_or(matched) AS has_target
FROM ({_JOINED}) GROUP BY {_nk('machine')}, {_nk('product')}
""", "machine", "product")
MACHINE_TYPE_KPIS_SQL = f"""
SELECT ty.machine_type, count(DISTINCT {_nk('j.machine')})::BIGINT AS machines, {_BASE_RUN_SQL},
       {_EXPECTED_SQL} AS expected_output, {_PERF_SQL} AS performance
FROM ({_JOINED}) j LEFT JOIN ({_TYPES_SQL}) ty ON ty.k = {_nk('j.machine')}
GROUP BY ty.machine_type
"""
_ROLLUP_M_SQL = f"""
SELECT ty.machine_type, min({_tr('f.machine')}) AS machine, {_BASE_SQL}
FROM state_log f LEFT JOIN ({_TYPES_SQL}) ty ON ty.k = {_nk('f.machine')}
GROUP BY ty.machine_type, {_nk('f.machine')}
"""
KPI_ROLLUP_SQL = f"""
WITH m AS ({_ROLLUP_M_SQL})
SELECT 'machine' AS level, machine_type, machine, planned_min, downtime_min, planned_min - downtime_min AS run_min,
       total_output, good_output FROM m
UNION ALL
SELECT 'type', machine_type, NULL, sum(planned_min), sum(downtime_min), sum(planned_min) - sum(downtime_min),
       sum(total_output)::BIGINT, sum(good_output)::BIGINT FROM m GROUP BY machine_type
UNION ALL
SELECT 'all', NULL, NULL, sum(planned_min), sum(downtime_min), sum(planned_min) - sum(downtime_min),
       sum(total_output)::BIGINT, sum(good_output)::BIGINT FROM m
"""
MACHINE_OEE_SQL = f"""
WITH g AS (
  SELECT min({_tr('machine')}) AS machine, {_sum_if(_PLANNED)} AS planned, {_sum_if(_RUN)} AS run,
         sum(total_biscuits_made) AS total, sum(good_made_biscuits) AS good,
         {_sum_if(_RUN, "duration * coalesce(tgt, 0) / 60.0")} AS run_expected
  FROM ({_JOINED}) GROUP BY {_nk('machine')})
SELECT machine, run / nullif(planned, 0) AS availability, total / nullif(run_expected, 0) AS performance,
       good::DOUBLE / nullif(total, 0)::DOUBLE AS quality,
       (run / nullif(planned, 0)) * (total / nullif(run_expected, 0)) * (good::DOUBLE / nullif(total, 0)::DOUBLE) AS oee
FROM g
"""
ROLLING_7DAY_PERFORMANCE_SQL = log_labelled(f"""
WITH d AS (
  SELECT {_nk('machine')} AS k, min({_tr('machine')}) AS machine, start_date_time::DATE AS day,
         sum(total_biscuits_made) AS total, {_EXPECTED_SQL} AS expected
  FROM ({_JOINED}) WHERE start_date_time IS NOT NULL
  GROUP BY {_nk('machine')}, start_date_time::DATE),
w AS (
  SELECT machine, day,
         sum(total) OVER (PARTITION BY k ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS t7,
         sum(expected) OVER (PARTITION BY k ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS e7
  FROM d)
SELECT machine, day, t7::BIGINT AS total_output_7d, e7 AS expected_output_7d,
       CASE WHEN e7 > 0 THEN t7 / e7 ELSE 0 END AS performance_7d
FROM w
""", "machine")
TARGET_COVERAGE_GAPS_SQL = log_labelled(f"""
SELECT min({_tr('f.machine')}) AS machine, min({_tr('f.product')}) AS product, count(*)::BIGINT AS log_rows,
       sum(duration) AS planned_min, sum(total_biscuits_made)::BIGINT AS total_output
FROM state_log f
WHERE {_PLANNED.replace('oee_category', 'f.oee_category')}
  AND NOT EXISTS (SELECT 1 FROM target_speeds t
                  WHERE {_nk('t.machine')} = {_nk('f.machine')} AND {_nk('t.product')} = {_nk('f.product')})
GROUP BY {_nk('f.machine')}, {_nk('f.product')}
""", "machine", "product")
OUTPUT_IN_STOPPED_STATES_SQL = log_labelled(f"""
SELECT min({_tr('machine')}) AS machine, {_STATE} AS state, count(*)::BIGINT AS log_rows,
       sum(duration) AS stopped_min, sum(total_biscuits_made)::BIGINT AS total_output
FROM state_log
WHERE ({_DOWN} OR NOT {_PLANNED}) AND total_biscuits_made > 0
GROUP BY {_nk('machine')}, {_STATE}
""", "machine")
TOP_DOWNTIME_MACHINES_SQL = f"""
WITH g AS (
  SELECT min({_tr('machine')}) AS machine, coalesce({_sum_if(_DOWN)}, 0) AS downtime_min
  FROM state_log GROUP BY {_nk('machine')})
SELECT row_number() OVER (ORDER BY downtime_min DESC, machine ASC NULLS LAST)::INTEGER AS rank,
       machine, downtime_min::DOUBLE AS downtime_min
FROM g ORDER BY rank LIMIT 10
"""
MACHINE_STATE_MINUTES_SQL = log_labelled(f"""
WITH g AS (
  SELECT {_nk('machine')} AS k, min({_tr('machine')}) AS machine, {_STATE} AS state,
         count(*)::BIGINT AS log_rows, sum(duration) AS minutes
  FROM state_log GROUP BY {_nk('machine')}, {_STATE})
SELECT machine, state, log_rows, minutes,
       minutes / nullif(sum(minutes) OVER (PARTITION BY k), 0) AS share
FROM g
""", "machine")
MAINTENANCE_STATS_SQL = f"""
WITH g AS (
  SELECT min({_tr('machine')}) AS machine,
         count(*) FILTER (WHERE {_STATE} = 'pm (maintenance)')::BIGINT AS pm_events,
         sum(duration) FILTER (WHERE {_STATE} = 'pm (maintenance)') AS pm_min,
         sum(duration) FILTER (WHERE {_RUN}) AS run_min
  FROM state_log GROUP BY {_nk('machine')})
SELECT machine, pm_events, pm_min, pm_min / nullif(pm_events, 0) AS mean_pm_min,
       run_min, run_min / nullif(pm_events, 0) AS mean_run_between_pm
FROM g
"""
LONGEST_DOWNTIME_EVENTS_SQL = log_labelled(f"""
WITH d AS (
  SELECT {_nk('machine')} AS k, {_tr('machine')} AS sp, {_STATE} AS state, start_date_time, duration
  FROM state_log WHERE {_DOWN} AND duration IS NOT NULL),
r AS (
  SELECT k, state, start_date_time, duration,
         row_number() OVER (PARTITION BY k ORDER BY duration DESC, start_date_time ASC NULLS LAST,
                            state ASC NULLS LAST) AS rank
  FROM d),
l AS (SELECT k, min(sp) AS machine FROM d GROUP BY k)
SELECT l.machine, r.rank::INTEGER AS rank, r.state, r.start_date_time, r.duration
FROM r JOIN l ON l.k IS NOT DISTINCT FROM r.k WHERE r.rank <= 3
""", "machine")
LINE_OEE_SQL = f"""
WITH lines AS (SELECT {_nk('machine_name')} AS k, min({_nk('line_name')}) AS line FROM machine_lines GROUP BY 1),
g AS (
  SELECT line, start_date_time::DATE AS day, {_sum_if(_PLANNED)} AS planned, {_sum_if(_RUN)} AS run,
         sum(total_biscuits_made) AS total, sum(good_made_biscuits) AS good,
         {_sum_if(_RUN, "duration * coalesce(tgt, 0) / 60.0")} AS run_expected
  FROM ({_JOINED}) j LEFT JOIN lines ON lines.k = {_nk('j.machine')} GROUP BY line, start_date_time::DATE)
SELECT line, day, run / nullif(planned, 0) AS availability, total / nullif(run_expected, 0) AS performance,
       good::DOUBLE / nullif(total, 0)::DOUBLE AS quality,
       (run / nullif(planned, 0)) * (total / nullif(run_expected, 0)) * (good::DOUBLE / nullif(total, 0)::DOUBLE) AS oee
FROM g
"""
MACHINE_DAILY_OEE_SQL = log_labelled(f"""
WITH g AS (
  SELECT min({_tr('machine')}) AS machine, start_date_time::DATE AS day,
         {_sum_if(_PLANNED)} AS planned, {_sum_if(_RUN)} AS run,
         sum(total_biscuits_made) AS total, sum(good_made_biscuits) AS good,
         {_sum_if(_RUN, "duration * coalesce(tgt, 0) / 60.0")} AS run_expected
  FROM ({_JOINED}) GROUP BY {_nk('machine')}, start_date_time::DATE)
SELECT machine, day, run / nullif(planned, 0) AS availability, total / nullif(run_expected, 0) AS performance,
       good::DOUBLE / nullif(total, 0)::DOUBLE AS quality,
       (run / nullif(planned, 0)) * (total / nullif(run_expected, 0)) * (good::DOUBLE / nullif(total, 0)::DOUBLE) AS oee
FROM g
""", "machine")
_SHIFT_IDX_SQL = (
    "CAST(floor(((hour(start_date_time) * 60 + minute(start_date_time) - 360) % 1440 + 1440) % 1440 / 480) AS INTEGER)"
)
MACHINE_SHIFT_KPIS_SQL = log_labelled(f"""
SELECT min({_tr('machine')}) AS machine,
       (start_date_time - INTERVAL 360 MINUTE)::DATE AS shift_date,
       ['A', 'B', 'C'][{_SHIFT_IDX_SQL} + 1] AS shift,
       {_BASE_RUN_SQL},
       {_EXPECTED_SQL} AS expected_output, {_PERF_SQL} AS performance
FROM ({_JOINED})
GROUP BY {_nk('machine')}, (start_date_time - INTERVAL 360 MINUTE)::DATE, ['A', 'B', 'C'][{_SHIFT_IDX_SQL} + 1]
""", "machine")
