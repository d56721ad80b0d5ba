"""Timelines without overlaps, survival between breakdowns, estimated targets."""

from __future__ import annotations

import random
import statistics

from bakeline.operators import speeds, timelines
from bakeline.sources.tables import LOG_SCHEMA, MACHINES_SCHEMA, TARGETS_SCHEMA
from tests.test_line_and_speed_cases import at, row

RUN, BROKEN, IDLE = "RUN (Running)", "BD (Breakdown)", "NO (No Order)"


def test_every_hour_goes_to_the_interval_that_started_last(spark):
    draw = random.Random(3)
    log = []
    for _ in range(300):
        start = draw.randrange(90)
        machine, state, product = draw.choice(["A", " a", "B", None]), draw.choice([RUN, BROKEN, None]), draw.choice(["Oat", "Rye", None])
        log.append(row(machine, start, start + draw.choice([1, 2, 5, 30]), state=state, product=product))
    log += log[:50] + [row("A", 200, 260), row("A", 210, 205), row("A", 210, 220, minutes=3.0)]
    expected = {}
    for machine in ("a", "b", None):
        own = [r for r in log if (r[0] and r[0].strip().lower()) == machine and r[2] > r[1] and r[3] > 3]
        for hour in range(300):
            over = [r for r in own if r[1] <= at(hour) < r[2]]
            if over:
                last = min(over, key=lambda r: (-r[1].timestamp(), r[2], r[6] is None, r[6] or "", r[7] is None, r[7] or ""))
                expected[machine, at(hour)] = tuple(v and v.lower() for v in last[6:8])
    got = timelines.conflict_free_timeline(spark.createDataFrame(log, LOG_SCHEMA)).collect()
    hours = {}
    for r in got:
        for hour in range(300):
            if r.segment_start <= at(hour) < r.segment_end:
                assert (r.machine, at(hour)) not in hours
                hours[r.machine, at(hour)] = r.state, r.product
    assert hours == expected
    ends = {(r.machine, r.segment_end, r.state, r.product) for r in got}
    assert not ends & {(r.machine, r.segment_start, r.state, r.product) for r in got}  # no stretch is left in parts


def test_survival_between_breakdowns(spark):
    log = [
        row("A", 0, 5, state=RUN), row("A", 5, 6, state=BROKEN), row("A", 6, 16, state=RUN), row("A", 16, 30, state=IDLE), row("A", 30, 40, state=RUN),
        row("A", 40, 41, state=BROKEN), row("A", 41, 71, state=RUN),
        row("B", 0, 1, state=BROKEN), row("B", 1, 10.5, state=RUN), row("B", 11, 12, state=BROKEN), row("C", 0, 90, state=RUN),
    ]
    machines = spark.createDataFrame([("a ", "Baking"), ("B", "Baking")], MACHINES_SCHEMA)
    got = timelines.breakdown_survival(spark.createDataFrame(log, LOG_SCHEMA), machines)
    assert sorted(tuple(r) for r in got.collect()) == [("Baking", 10, 3, 1, 1 - 1 / 3), ("Baking", 20, 2, 1, (1 - 1 / 3) / 2)]
    assert timelines.breakdown_survival(spark.createDataFrame([], LOG_SCHEMA), machines).collect() == []


def test_estimates_leave_out_the_own_target(spark):
    draw = random.Random(5)
    listed = {(m, p): draw.randrange(1, 9) * 100 for m in "abcde" for p in "tuvwxyz" if draw.random() < 0.6} | {("a", "t"): 300, ("lone", "t"): 70}
    rows = [(m.upper() + " ", p, s) for (m, p), s in listed.items()] + [("a", None, 5), ("q", "t", 0), ("a", "q", None)]
    got = {(r.machine, r.product): r for r in speeds.estimated_targets(spark.createDataFrame(rows + rows, TARGETS_SCHEMA)).collect()}
    assert set(got) == {(m, p) for m, _ in listed for _, p in listed}
    for (m, p), r in got.items():
        others = [s for (a, b), s in listed.items() if a == m and b != p] or [s for (a, b), s in listed.items() if b == p and a != m]
        assert r.target_speed == listed.get((m, p))
        assert r.estimated_speed == (statistics.median(others) if m != "lone" or p != "t" else statistics.mean(others))
    alone = speeds.estimated_targets(spark.createDataFrame([("m", "p", 9)], TARGETS_SCHEMA)).collect()
    assert [tuple(r) for r in alone] == [("m", "p", 9, None)]
