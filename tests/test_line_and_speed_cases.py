"""Hand-made cases for line stops, shown speeds and error impact."""

from __future__ import annotations

import datetime as dt

from bakeline.operators import checks, lines, speeds
from bakeline.sources.tables import LOG_SCHEMA, MACHINE_LINES_SCHEMA, MACHINES_SCHEMA, PRODUCTS_SCHEMA, TARGETS_SCHEMA


def at(hour: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def row(machine, start, end, made=0, state="CC (Changeover Cleaning)", product="Oat", minutes=None):
    return machine, at(start), at(end), 60.0 * (end - start) if minutes is None else minutes, made, made, state, product


def test_stops_that_overlap_repeat_and_pass_midnight(spark):
    log = [
        row("A ", 22, 26), row("a", 23, 25), row("A", 22, 26),  # one stop of four hours, logged three times
        row("B", 25, 27), row("C", 27, 28), row("C", 28, 29),  # touching stops don't overlap
        row("B", 1, 3, minutes=5.0), row("D", 22, 23),  # a wrong duration; a machine without a line
    ]
    listed = [("a ", "L1"), ("A", "l0"), ("b", "L0 "), ("C", "L0"), ("D", None)]
    got = lines.line_stop_causes(spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame(listed, MACHINE_LINES_SCHEMA))
    assert {tuple(r) for r in got.collect()} == {("l0", "a", 240.0, 180.0), ("l0", "b", 120.0, 60.0), ("l0", "c", 120.0, 120.0)}


def test_percentile_of_speeds_with_ties(spark):
    made = [10, 10, 10, 20, 20, 30, 30, 30, 30, 30, 99]
    log = [row("M", i, i + 1, m, "RUN (Running)") for i, m in enumerate(made)] + [row("N", 0, 1, 7, "RUN (Running)")]
    targets = [("m ", "OAT", 60), ("M", "oat", None), ("M", "oat", 15)]
    got = speeds.demonstrated_speeds(spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame(targets, TARGETS_SCHEMA))
    place = -(-9 * len(made) // 10)
    assert {tuple(r) for r in got.collect()} == {("m", "oat", 11, float(sorted(made)[place - 1]), 60, 0.5), ("n", "oat", 1, 7.0, None, None)}


def test_error_impact_has_all_rows_on_an_empty_log(spark):
    machines, products = spark.createDataFrame([("M", None)], MACHINES_SCHEMA), spark.createDataFrame([], PRODUCTS_SCHEMA)
    none = checks.kpi_error_impact(spark.createDataFrame([], LOG_SCHEMA), machines, products).collect()
    assert len(none) == 40 and {tuple(r)[2:] for r in none} == {(0, None, None)}
    log = spark.createDataFrame([row("m", 0, 1, 5), row("x", 1, 2, 7)], LOG_SCHEMA)
    got = {(r.rule, r.measure): tuple(r)[2:] for r in checks.kpi_error_impact(log, machines, products).collect()}
    assert got["orphan_machine", "total_output"] == (1, 12.0, 5.0) and got["any", "planned_min"] == (2, 120.0, None)
