"""Property tests over generated logs.

Logs are generated for the tests: machine and product names with random
padding and case, all state labels, null and negative values, and repeated
rows. The invariants must hold for every such log.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bakeline.functions.keys import pad_key
from bakeline.operators import kpis, profiling, quality
from bakeline.sources.tables import LOG_SCHEMA, TARGETS_SCHEMA

NAMES = st.sampled_from(["M1", "m1", " M1", "M1 ", "M2", "M2  ", None])
PRODUCTS = st.sampled_from(["P1", "p1 ", "P2", " P2", None])
STATES = st.sampled_from(
    ["RUN (Running)", "run (running) ", "CC (Changeover Cleaning)", "PM (Maintenance)", "NO (No Order)", "0",
     "BD (Breakdown)", None]
)
NUM = st.one_of(st.none(), st.integers(min_value=-5, max_value=500))
DUR = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.25, 1.5, 7.75, 60.0]))
T0 = dt.datetime(2024, 1, 1, 6, 0)

ROW = st.tuples(NAMES, st.integers(min_value=0, max_value=3000), st.integers(min_value=-10, max_value=200), DUR, NUM, NUM,
                STATES, PRODUCTS)
LOGS = st.lists(ROW, min_size=0, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda rep: rows + rep) if rows else st.just(rows)
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    data = [
        (m, T0 + dt.timedelta(minutes=s), T0 + dt.timedelta(minutes=s + e), d, t, g, c, p)
        for m, s, e, d, t, g, c, p in rows
    ]
    return spark.createDataFrame(data, LOG_SCHEMA)


@SETTINGS
@given(rows=LOGS)
def test_measure_identities(spark, rows):
    log = _df(spark, rows)
    s = kpis.kpi_summary(log).first()
    targets = spark.createDataFrame([("m1", "p1", 600), ("M1", "P1", None), ("m2", "p2", 120)], TARGETS_SCHEMA)
    perf = kpis.machine_performance(log, targets).collect()
    if not rows:
        assert s.planned_min is None and perf == []
        return
    if s.planned_min is None or s.downtime_min is None:
        assert s.run_min is None
    else:
        assert s.run_min == pytest.approx(s.planned_min - s.downtime_min)
    # Per-machine output sums to the global output when no target is repeated.
    no_targets = targets.limit(0)
    per = kpis.machine_performance(log, no_targets).agg(F.sum("planned_min"), F.sum("total_output")).first()
    assert (per[0] or 0) == pytest.approx(s.planned_min or 0)
    assert (per[1] or 0) == (s.total_output or 0)
    d = kpis.downtime_by_cause(log).first()
    if d.cc_share is not None:
        assert d.cc_share + d.pm_share == pytest.approx(1.0)
    for r in perf:
        assert r.performance >= 0 or r.total_output is not None and r.total_output < 0


@SETTINGS
@given(rows=LOGS)
def test_duplicate_counts_agree(spark, rows):
    log = _df(spark, rows)
    norm = log.select(*[pad_key(c).alias(c) if c in ("machine", "oee_category", "product") else F.col(c) for c in log.columns])
    surplus = quality.duplicate_surplus(log).first()[0]
    assert surplus == log.count() - norm.distinct().count()
    groups = quality.duplicate_group_count(log).first()[0]
    assert groups <= surplus
    assert quality.dedup_log(log).count() == log.distinct().count()


@SETTINGS
@given(rows=LOGS)
def test_results_ignore_partitioning(spark, rows):
    log = _df(spark, rows)
    a = sorted(map(tuple, profiling.machine_time(log).collect()), key=repr)
    b = sorted(map(tuple, profiling.machine_time(log.repartition(7)).collect()), key=repr)
    assert a == b
    c = sorted(map(tuple, kpis.category_breakdown(log).collect()), key=repr)
    d = sorted(map(tuple, kpis.category_breakdown(log.repartition(3)).collect()), key=repr)
    assert [x[:2] for x in c] == [x[:2] for x in d]
