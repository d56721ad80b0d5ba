"""Forecasts, anomaly flags and loss-profile clusters.

These reports have no single right answer; each states its method. All of
them reduce the log to one row per machine and day (or per machine) with
Spark aggregates first, so the modelling step never sees raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.functions.grouping import labelled_aggregate
from bakeline.functions.states import CHANGEOVER_STATE, MAINTENANCE_STATE, is_downtime, state_of, sum_if
from bakeline.operators.kpis import machine_daily_kpis
from bakeline.sources.store import ensure_checkpoint_dir



def daily_downtime(log: DataFrame) -> DataFrame:
    """Downtime minutes per machine and start day (rows with a start only)."""
    st = state_of("oee_category")
    started = log.where(F.col("start_date_time").isNotNull())
    return labelled_aggregate(
        started,
        {"machine": "machine"},
        [("downtime_min", sum_if(is_downtime(st), F.col("duration")), "sum")],
        by={"day": F.to_date("start_date_time")},
        keep_keys=True,
    ).withColumn("downtime_min", F.coalesce(F.col("downtime_min"), F.lit(0.0)))


def downtime_forecast(log: DataFrame, horizon: int = 7, half_life_days: float = 56.0, least_days: int = 28) -> DataFrame:
    """Forecast each machine's daily downtime minutes for ``horizon`` days.

    Method: over all calendar days from the machine's first logged day to its
    last (``least_days`` of them at least; days without rows count as zero
    downtime), fit a weighted least-squares line, then scale by a day-of-week
    factor (the machine's weighted mean downtime on that weekday, divided by
    its overall one). A day's weight halves with every ``half_life_days`` of
    age. Forecasts are clipped at zero. ``fitted_days`` is the number of
    logged days.
    """
    ensure_checkpoint_dir(log.sparkSession)
    # One row per machine-day, used twice below: materialised once.
    daily = daily_downtime(log).checkpoint()
    span = daily.groupBy("_machine_key").agg(F.min("machine").alias("machine"), F.min("day").alias("_first"), F.max("day").alias("_last"))
    start = F.least("_first", F.date_sub("_last", least_days - 1))
    calendar = span.select("_machine_key", F.explode(F.sequence(start, F.col("_last"))).alias("day"), F.lit(0.0).alias("_y"), F.lit(1).alias("_n"))
    logged = daily.select("_machine_key", "day", F.col("downtime_min").alias("_y"), F.lit(0).alias("_n"))
    ends = span.select(F.col("_machine_key").alias("_k"), "machine", "_last")
    d = calendar.union(logged).join(ends, F.col("_machine_key").eqNullSafe(F.col("_k")))
    x = F.datediff("day", "_last").cast("double")
    w = F.pow(F.lit(0.5), -x / half_life_days)
    # Calendar rows carry the weights of all days, logged rows the minutes.
    by_weekday = d.groupBy("_machine_key", "machine", "_last", F.dayofweek("day").alias("_dow")).agg(
        F.sum(1 - F.col("_n")).alias("_days"),
        F.sum(w * F.col("_n")).alias("_w"),
        F.sum(w * x * F.col("_n")).alias("_wx"),
        F.sum(w * x * x * F.col("_n")).alias("_wxx"),
        F.sum(w * F.col("_y")).alias("_wy"),
        F.sum(w * x * F.col("_y")).alias("_wxy"),
    )
    fit = by_weekday.groupBy("_machine_key", "machine", "_last").agg(
        F.sum("_days").alias("fitted_days"),
        *[F.sum(c).alias(c) for c in ("_w", "_wx", "_wxx", "_wy", "_wxy")],
        F.map_from_entries(F.collect_list(F.struct("_dow", F.col("_wy") / F.col("_w")))).alias("_means"),
    )
    slope = (F.col("_w") * F.col("_wxy") - F.col("_wx") * F.col("_wy")) / (F.col("_w") * F.col("_wxx") - F.col("_wx") * F.col("_wx"))
    fit = fit.withColumn("_slope", slope).withColumn("_mean", F.col("_wy") / F.col("_w"))
    future = fit.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("forecast_day", F.date_add("_last", F.col("_h")))
    factor = F.when(F.col("_mean") > 0, F.element_at("_means", F.dayofweek("forecast_day")) / F.col("_mean")).otherwise(F.lit(1.0))
    trend = F.col("_mean") + F.col("_slope") * (F.col("_h") - F.col("_wx") / F.col("_w"))
    return future.select(
        "machine",
        "forecast_day",
        F.greatest(trend * factor, F.lit(0.0)).alias("downtime_min_forecast"),
        "fitted_days",
        F.col("_slope").alias("trend_min_per_day"),
    )


def performance_anomalies(log: DataFrame, targets: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Machine-days whose performance or scrap departs from the machine's norm.

    Robust z-scores per machine: ``0.6745 * (x - median) / MAD``, with the
    median and median absolute deviation from percentile sketches over the
    machine's days. A day is flagged when either score exceeds ``threshold``
    in absolute value. Scrap is ``100 * (1 - good / total)`` in percent.
    """
    ensure_checkpoint_dir(log.sparkSession)
    days = machine_daily_kpis(log, targets).where(F.col("day").isNotNull())
    # One row per machine-day, read three times below: materialised once.
    days = days.checkpoint()
    days = days.withColumn(
        "scrap_pct",
        F.when(F.col("total_output") > 0, 100.0 * (1.0 - F.col("good_output") / F.col("total_output"))),
    )
    med = days.groupBy("machine").agg(
        F.percentile_approx("performance", 0.5, 10000).alias("_pm"),
        F.percentile_approx("scrap_pct", 0.5, 10000).alias("_sm"),
    )
    d = days.join(med, days["machine"].eqNullSafe(med["machine"]), "inner").drop(med["machine"])
    mad = d.groupBy("machine").agg(
        F.percentile_approx(F.abs(F.col("performance") - F.col("_pm")), 0.5, 10000).alias("_pmad"),
        F.percentile_approx(F.abs(F.col("scrap_pct") - F.col("_sm")), 0.5, 10000).alias("_smad"),
    )
    d = d.join(mad, d["machine"].eqNullSafe(mad["machine"]), "inner").drop(mad["machine"])

    def z(x, m, s):
        return F.when(F.col(s) > 0, 0.6745 * (F.col(x) - F.col(m)) / F.col(s))

    out = d.select(
        "machine",
        "day",
        "performance",
        "scrap_pct",
        z("performance", "_pm", "_pmad").alias("performance_z"),
        z("scrap_pct", "_sm", "_smad").alias("scrap_z"),
    )
    perf_flag = F.coalesce(F.abs(F.col("performance_z")) > threshold, F.lit(False))
    scrap_flag = F.coalesce(F.abs(F.col("scrap_z")) > threshold, F.lit(False))
    return out.where(perf_flag | scrap_flag).withColumn(
        "reason",
        F.concat_ws(
            ",",
            F.when(perf_flag, F.lit("performance")),
            F.when(scrap_flag, F.lit("scrap")),
        ),
    )


LOSS_CLASSES = (
    ("changeover_share", (CHANGEOVER_STATE,)),
    ("maintenance_share", (MAINTENANCE_STATE,)),
    ("breakdown_share", ("bd (breakdown)",)),
    ("minor_stop_share", ("ms (minor stop)",)),
    ("idle_share", ("no (no order)", "0")),
)


def loss_profiles(log: DataFrame) -> DataFrame:
    """Per machine: logged minutes and the share of each loss class."""
    st = state_of("oee_category")
    d = F.col("duration")
    measures = [("total_minutes", F.sum(d), "sum")] + [
        (name, sum_if(st.isin(*states), d), "sum") for name, states in LOSS_CLASSES
    ]
    g = labelled_aggregate(log, {"machine": "machine"}, measures)
    tot = F.col("total_minutes")
    return g.select(
        "machine",
        "total_minutes",
        *[F.when(tot > 0, F.coalesce(F.col(n), F.lit(0.0)) / tot).otherwise(0.0).alias(n) for n, _ in LOSS_CLASSES],
    )


def machine_loss_clusters(log: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group machines by loss profile with k-means on the five loss shares.

    Spark ML's k-means runs distributed over the per-machine profiles and
    returns fewer clusters where there are fewer machines.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    prof = loss_profiles(log)
    cols = [n for n, _ in LOSS_CLASSES]
    n = prof.count()
    feats = VectorAssembler(inputCols=cols, outputCol="_features").transform(prof)
    if n < 2:
        return prof.select("machine", F.lit(0).alias("cluster"), *cols, "total_minutes")
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select("machine", F.col("cluster").cast("int"), *cols, "total_minutes")
