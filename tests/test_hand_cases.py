"""Small hand-computed cases and properties of the reports.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key, pad_key
from bakeline.operators import kpis, profiling, quality
from bakeline.plans import scorecard
from bakeline.sources.tables import LOG_SCHEMA, MACHINES_SCHEMA, PRODUCTS_SCHEMA, TARGETS_SCHEMA

T0 = dt.datetime(2024, 1, 1, 6, 0)


def _log(spark, rows):
    full = []
    for r in rows:
        m, p, cat, dur, total, good = r[:6]
        start = r[6] if len(r) > 6 else T0
        end = r[7] if len(r) > 7 else start + dt.timedelta(minutes=dur or 0)
        full.append((m, start, end, float(dur) if dur is not None else None, total, good, cat, p))
    return spark.createDataFrame(full, LOG_SCHEMA)


@pytest.fixture()
def kpi_log(spark):
    return _log(
        spark,
        [
            ("M1 ", "P1", "RUN", 60, 500, 450),
            ("M1", "P1", "CC (Changeover Cleaning)", 30, 0, 0),
            ("M1", "P1", "PM (Maintenance)", 10, 0, 0),
            ("M1", "P1", "NO (No Order)", 20, 40, 40),
            ("M1", "P2", "RUN", 15, 60, 60),
            ("M1", "P1", None, 5, 0, 0),
            ("M2", "P1", "0", 7, 10, 10),
        ],
    )


@pytest.fixture()
def one_target(spark):
    return spark.createDataFrame([("M1 ", "P1", 600)], TARGETS_SCHEMA)


def test_kpi_summary_hand_values(kpi_log):
    r = kpis.kpi_summary(kpi_log).first()
    assert (r.planned_min, r.downtime_min, r.run_min, r.total_output, r.good_output) == (115, 40, 75, 610, 560)


def test_machine_performance_hand_values(kpi_log, one_target):
    rows = {r.machine: r for r in kpis.machine_performance(kpi_log, one_target).collect()}
    assert rows["M1"].expected_output == pytest.approx(1000.0)
    assert rows["M1"].performance == pytest.approx(0.6)
    assert rows["M2"].expected_output == 0 and rows["M2"].performance == 0


def test_repeated_target_counts_rows_twice(spark, kpi_log):
    twice = spark.createDataFrame([("M1 ", "P1", 600), ("m1", "p1 ", 600)], TARGETS_SCHEMA)
    once = {r.machine: r for r in kpis.machine_performance(kpi_log, spark.createDataFrame([("M1", "P1", 600)], TARGETS_SCHEMA)).collect()}
    rows = {r.machine: r for r in kpis.machine_performance(kpi_log, twice).collect()}
    assert rows["M1"].expected_output == pytest.approx(2 * once["M1"].expected_output)
    # P1 rows count twice, the P2 row (no target) once.
    assert rows["M1"].total_output == 2 * 540 + 60


def test_downtime_by_cause_hand_values(kpi_log):
    r = kpis.downtime_by_cause(kpi_log).first()
    assert (r.cc_min, r.pm_min) == (30, 10)
    assert r.downtime_hours == pytest.approx(40 / 60)
    assert (r.cc_share, r.pm_share) == (0.75, 0.25)


def test_no_downtime_gives_null_shares(spark):
    r = kpis.downtime_by_cause(_log(spark, [("M1", "P1", "RUN", 10, 5, 5)])).first()
    assert (r.cc_min, r.pm_min, r.cc_share, r.pm_share) == (0, 0, None, None)


def test_machine_time_and_product_quality(kpi_log):
    m = {r.machine: r for r in profiling.machine_time(kpi_log).collect()}
    assert (m["M1"].record_count, m["M1"].total_minutes, m["M1"].total_hours) == (6, 140.0, 2.33)
    p = {r.product: r for r in profiling.product_quality(kpi_log).collect()}
    assert (p["P1"].total_output, p["P1"].good_output, p["P1"].scrap_output) == (550, 500, 50)
    assert p["P1"].quality_pct == 90.91


def test_rounding_is_half_away_from_zero_on_decimal_value(spark):
    # 0.125 hours is 7.5 minutes: an exact tie at the third decimal.
    log = _log(spark, [("M", "P", "RUN", 7.5, 1, 1), ("M", "P", "RUN", 0.005, 1, 1)])
    r = profiling.machine_time(log).first()
    assert r.total_minutes == 7.51
    assert r.total_hours == 0.13


def test_scrap_is_difference_of_sums(spark):
    log = _log(spark, [("M", "P", "RUN", 1, 10, None), ("M", "P", "RUN", 1, 5, 4)])
    r = profiling.product_quality(log).first()
    assert r.scrap_output == 11


def test_duplicates_count_groups_and_surplus(spark):
    log = _log(spark, [("M1", "P", "RUN", 1, 1, 1)] * 3 + [("m1 ", "p", "run", 1, 1, 1)])
    assert quality.duplicate_group_count(log).first()[0] == 1
    assert quality.duplicate_surplus(log).first()[0] == 3


def test_zero_duration_counts_but_is_not_invalid_time(spark):
    log = _log(spark, [("M", "P", "RUN", 0, 1, 1)])
    from bakeline.operators import rules

    assert rules.nonpositive_durations(log).count() == 1
    assert rules.invalid_time_rows(log).count() == 0


def test_leading_space_is_orphan_only_by_row(spark):
    log = _log(spark, [(" M1", "P", "RUN", 1, 1, 1), ("m1", "P", "RUN", 1, 1, 1)])
    dim = spark.createDataFrame([("M1 ", "x")], MACHINES_SCHEMA)
    assert quality.orphan_machines(log, dim).count() == 0
    assert quality.orphan_machine_rows(log, dim).first()[0] == 1


def test_spelling_variants_lists_every_row(spark):
    prods = spark.createDataFrame([(n, 1, 1, 1, 1) for n in ("Abc", "ABC", "Abc", None)], PRODUCTS_SCHEMA)
    r = quality.spelling_variants(prods).first()
    assert (r.normalized, r.variant_count, r.variants) == ("abc", 2, "ABC, Abc, Abc")


def test_both_padded_names_count_twice(spark):
    log = _log(spark, [(" M1", "P1 ", "RUN", 1, 1, 1)])
    empty_m = spark.createDataFrame([], MACHINES_SCHEMA)
    empty_p = spark.createDataFrame([], PRODUCTS_SCHEMA)
    tables = {"state_log": log, "machines": empty_m, "products": empty_p}
    assert quality.padded_cell_count(tables).first()[0] == 2


def test_scorecard_on_empty_tables_is_seven_ok_rows(spark):
    log = spark.createDataFrame([], LOG_SCHEMA)
    m = spark.createDataFrame([], MACHINES_SCHEMA)
    p = spark.createDataFrame([], PRODUCTS_SCHEMA)
    rows = scorecard.quality_scorecard(log, m, p).collect()
    assert len(rows) == 7
    assert all(r.error_count == 0 and r.status == "OK" for r in rows)
    s = kpis.kpi_summary(log).first()
    assert all(v is None for v in s)


def test_observation_span_counts_midnights(spark):
    log = _log(spark, [("M", "P", "RUN", 2, 0, 0, dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1))])
    assert profiling.observation_span(log).first().days_observed == 1


def test_results_ignore_partitioning(spark, small_dir):
    from bakeline.sources.tables import read_table

    log = read_table(spark, small_dir, "state_log")
    t = read_table(spark, small_dir, "target_speeds")
    a = sorted(kpis.machine_performance(log, t).collect(), key=lambda r: str(r.machine))
    b = sorted(kpis.machine_performance(log.repartition(17), t.repartition(3)).collect(), key=lambda r: str(r.machine))
    assert [r.machine for r in a] == [r.machine for r in b]
    for x, y in zip(a, b):
        assert x.total_output == y.total_output
        assert x.expected_output == pytest.approx(y.expected_output)


def test_measure_identities(spark, small_dir):
    from bakeline.sources.tables import read_table

    log = read_table(spark, small_dir, "state_log")
    s = kpis.kpi_summary(log).first()
    assert s.run_min == pytest.approx(s.planned_min - s.downtime_min)
    m = kpis.machine_performance(log, log.limit(0).select(
        F.col("machine"), F.col("product"), F.col("total_biscuits_made").alias("target_biscuits_per_hour")))
    tot = m.agg(F.sum("planned_min"), F.sum("total_output")).first()
    assert tot[0] == pytest.approx(s.planned_min)
    assert tot[1] == s.total_output
    d = kpis.downtime_by_cause(log).first()
    assert d.cc_share + d.pm_share == pytest.approx(1.0)
    rows = log.count()
    distinct = log.select(*[pad_key(c).alias(c) if c in ("machine", "oee_category", "product") else F.col(c)
                            for c in log.columns]).distinct().count()
    assert quality.duplicate_surplus(log).first()[0] == rows - distinct


def test_key_normalisation_is_idempotent(spark):
    df = spark.createDataFrame([("  Ab c ",), ("\tX ",), (None,)], "v string")
    once = df.select(norm_key("v").alias("v"))
    twice = once.select(norm_key("v").alias("v"))
    assert once.collect() == twice.collect()
    assert [r.v for r in once.collect()] == ["ab c", "\tx", None]


def test_shift_assignment(spark):
    # Made-up start times around the shift changes at 06:00, 14:00 and 22:00.
    starts = [dt.datetime(2024, 1, 2, h, m) for h, m in ((5, 59), (6, 0), (13, 59), (14, 0), (21, 59), (22, 0), (0, 0))]
    df = spark.createDataFrame([(s,) for s in starts], "s timestamp_ntz")
    date, shift = kpis.shift_of(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(date, shift).collect()]
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert got == [(d1, "C"), (d2, "A"), (d2, "A"), (d2, "B"), (d2, "B"), (d2, "C"), (d1, "C")]


def test_null_start_has_no_shift(spark):
    df = spark.createDataFrame([(None,)], "s timestamp_ntz")
    date, shift = kpis.shift_of(F.col("s"))
    assert tuple(df.select(date, shift).first()) == (None, None)
