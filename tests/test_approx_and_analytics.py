"""Approximate summaries against exact brute force; analytics by their
stated method and by held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.operators import analytics, approx, suggest
from bakeline.sources.tables import MACHINES_SCHEMA, read_table


@pytest.fixture(scope="module")
def mid_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_products_within_bounds(spark, mid_dir):
    log = read_table(spark, mid_dir, "state_log")
    got = {r.machine: r for r in approx.approx_distinct_products(log).collect()}
    exact = (
        log.groupBy(norm_key("machine").alias("k"))
        .agg(F.min(F.trim("machine")).alias("machine"), F.count_distinct(norm_key("product")).alias("n"),
             F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    within5 = 0
    for e in exact:
        g = got[e.machine]
        assert g.log_rows == e.rows
        err = abs(g.products_approx - e.n)
        if e.n < 20:
            assert err <= 1
        assert err <= 0.15 * max(e.n, 1)
        within5 += err <= 0.05 * max(e.n, 1)
    assert within5 >= 0.95 * len(exact)


def test_quantile_ranks_within_one_percent(spark, odd_dir):
    log = read_table(spark, odd_dir, "state_log")
    got = {r.state: r for r in approx.approx_duration_quantiles(log).collect()}
    pdf = log.select(norm_key("oee_category").alias("state"), "duration").toPandas()
    for state, grp in pdf.groupby("state", dropna=False):
        vals = np.sort(grp["duration"].dropna().to_numpy())
        key = None if (isinstance(state, float) and math.isnan(state)) else state
        r = got[key]
        assert r.log_rows == len(vals)
        for q, v in zip((0.5, 0.9, 0.99), (r.p50, r.p90, r.p99)):
            if not len(vals):
                assert v is None
                continue
            target = math.ceil(q * len(vals))
            # Ranks (from 1) held by the returned value; one must lie near the exact rank.
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            gap = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert gap <= 0.01 * len(vals)


def test_heavy_pairs_thresholds(spark, mid_dir):
    log = read_table(spark, mid_dir, "state_log")
    n = log.count()
    exact = {
        (r.m, r.p): r.c
        for r in log.groupBy(norm_key("machine").alias("m"), norm_key("product").alias("p"))
        .agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {(r.machine, r.product): r.rows_approx for r in approx.approx_heavy_pairs(log).collect()}
    for pair, c in exact.items():
        if c > 0.001 * n:
            assert pair in got
        if c <= 0.0005 * n:
            assert pair not in got
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= 0.0005 * n


def test_suggestions_match_brute_force(spark, odd_dir):
    log = read_table(spark, odd_dir, "state_log")
    machines = read_table(spark, odd_dir, "machines")
    got = {r.orphan: r for r in suggest.orphan_name_suggestions(log, machines).collect()}
    dim = sorted({r.k for r in machines.select(norm_key("machine_name").alias("k")).collect() if r.k is not None})

    def lev(a: str, b: str) -> int:
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    assert got, "expected orphan machine names"
    for orphan, r in got.items():
        best = min((lev(orphan, d), d) for d in dim)
        assert (r.distance, r.suggestion) == best


def test_suggestion_with_made_up_names(spark):
    # Made-up names: one exact-distance tie and one far-off orphan.
    from bakeline.sources.tables import LOG_SCHEMA

    log = spark.createDataFrame(
        [(m, None, None, 1.0, 1, 1, "RUN", "P") for m in ("abd", "zzzzzzzz", "abd ")], LOG_SCHEMA
    )
    dims = spark.createDataFrame([("abc", "t"), ("abe", "t"), ("q", "t")], MACHINES_SCHEMA)
    got = {r.orphan: (r.suggestion, r.distance, r.log_rows) for r in suggest.orphan_name_suggestions(log, dims).collect()}
    assert got == {"abd": ("abc", 1, 2), "zzzzzzzz": ("abc", 8, 1)}


def test_forecast_beats_zero_on_held_out_week(spark, mid_dir):
    log = read_table(spark, mid_dir, "state_log").where(F.year("start_date_time") >= 2024)
    last = log.agg(F.max(F.to_date("start_date_time"))).first()[0]
    cutoff = last - pd.Timedelta(days=7)
    train = log.where(F.to_date("start_date_time") <= F.lit(cutoff))
    fc = analytics.downtime_forecast(train, horizon=7).toPandas()
    actual = analytics.daily_downtime(log.where(F.to_date("start_date_time") > F.lit(cutoff))).toPandas()
    assert (fc["downtime_min_forecast"] >= 0).all()
    m = fc.merge(actual, left_on=["machine", "forecast_day"], right_on=["machine", "day"], how="inner")
    assert len(m) > 0
    mae = (m["downtime_min_forecast"] - m["downtime_min"]).abs().mean()
    mae_zero = m["downtime_min"].abs().mean()
    assert mae < mae_zero


def test_forecast_uses_the_whole_history(spark):
    from bakeline.sources.tables import LOG_SCHEMA

    # Made-up log of a year: the machines differ only in its first eleven months.
    rows = []
    for day in pd.date_range("2023-01-01", "2023-12-31"):
        for machine, early in (("calm", 10.0), ("busy", 90.0), (None, 90.0)):
            minutes = early if day < pd.Timestamp("2023-12-01") else 50.0
            rows.append((machine, day.to_pydatetime(), None, minutes, 1, 1, "PM (Maintenance)", "P"))
    got = analytics.downtime_forecast(spark.createDataFrame(rows, LOG_SCHEMA)).toPandas()
    assert len(got) == 21 and (got.fitted_days == 365).all()
    trend = {m: g.trend_min_per_day.iloc[0] for m, g in got.groupby(got.machine.fillna("none"))}
    assert trend["calm"] > 0.1 and trend["busy"] < -0.1 and np.isclose(trend["none"], trend["busy"])

    x = np.arange(-364, 1)
    y = np.where(x < -30, 10.0, 50.0)
    slope = np.polyfit(x, y, 1, w=np.sqrt(0.5 ** (-x / 56)))[0]
    assert np.isclose(trend["calm"], slope)


def test_anomaly_flags_follow_robust_z(spark, odd_dir):
    log = read_table(spark, odd_dir, "state_log")
    targets = read_table(spark, odd_dir, "target_speeds")
    flagged = analytics.performance_anomalies(log, targets).toPandas()
    from bakeline.operators.kpis import machine_daily_kpis

    days = machine_daily_kpis(log, targets).where("day is not null").toPandas()
    days["scrap_pct"] = np.where(days.total_output > 0, 100 * (1 - days.good_output / days.total_output.where(days.total_output > 0)), np.nan)

    def lower_median(s):
        v = np.sort(s.dropna().to_numpy())
        return v[math.ceil(0.5 * len(v)) - 1] if len(v) else np.nan

    expected = set()
    for m, g in days.groupby("machine", dropna=False):
        for col in ("performance", "scrap_pct"):
            med = lower_median(g[col])
            mad = lower_median((g[col] - med).abs())
            if mad and mad > 0:
                z = 0.6745 * (g[col] - med) / mad
                for d in g.loc[z.abs() > 3.5, "day"]:
                    expected.add((m if isinstance(m, str) else None, d))
    got = set(zip(flagged.machine, flagged.day))
    assert got == expected


def test_loss_clusters_assign_nearest_centre(spark, odd_dir):
    log = read_table(spark, odd_dir, "state_log")
    out = analytics.machine_loss_clusters(log).toPandas()
    cols = [n for n, _ in analytics.LOSS_CLASSES]
    centres = out.groupby("cluster")[cols].mean()
    assert out["cluster"].nunique() >= 2
    for _, row in out.iterrows():
        d = ((centres - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d.idxmin() == row.cluster or math.isclose(d.min(), d[row.cluster], rel_tol=1e-6, abs_tol=1e-9)
