"""Streaming reports over the machine-state log.

The log is read as a stream of Parquet files in stored order, in batches of
any size; rows are never dropped for lateness. Each query keeps its progress
and state in a checkpoint folder, so it can stop and restart at any point and
its final output equals the batch report over the whole log.

Aggregates keep state per (machine key, stored spelling): a hash aggregate
with small state per group. Labels (the smallest trimmed spelling) and the
final per-machine values are resolved when the result is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.functions.keys import hour_start, norm_key, trim_spaces
from bakeline.functions.states import is_downtime, is_planned, state_of, sum_if
from bakeline.operators.checks import row_reasons
from bakeline.sources.tables import LOG_COLUMNS, LOG_SCHEMA
from bakeline.streaming.sinks import (
    changelog_writer,
    latest_rows,
    read_or_empty,
    run_until_caught_up,
)
from bakeline.functions.sql import DOWN as _DOWN, PLANNED as _PLANNED, STATE as _STATE
from bakeline.functions.sql import nk as _nk, sum_if as _sum_if, tr as _tr
from bakeline.operators.checks import ROW_CHECKS_SQL as _ROW_CHECKS
from bakeline.operators.quality import DEDUP_LOG_SQL as _DEDUP

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream. ``source`` is a folder or a path glob of Parquet files."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(stream: DataFrame, folder: str, writer, mode: str = "update", trigger: dict | None = None):
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(writer)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _mk() -> list[Column]:
    return [norm_key("machine").alias("_mk"), trim_spaces("machine").alias("_sp")]


def _merge_labels(latest: DataFrame, by: list[str], sums: list[str], others: dict[str, Column] | None = None) -> DataFrame:
    return latest.groupBy("_mk", *by).agg(
        F.min("_sp").alias("machine"),
        *[F.sum(c).alias(c) for c in sums],
        *[e.alias(a) for a, e in (others or {}).items()],
    )


# --- running production totals ------------------------------------------------

KPI_SCHEMA = (
    "_mk string, _sp string, log_rows bigint, planned_min double, downtime_min double, "
    "total_output bigint, good_output bigint, batch_id bigint"
)


def kpi_totals_stream(stream: DataFrame) -> DataFrame:
    """Running totals per (machine key, spelling), in update mode."""
    st = state_of("oee_category")
    d = F.col("duration")
    return stream.groupBy(*_mk()).agg(
        F.count(F.lit(1)).alias("log_rows"),
        sum_if(is_planned(st), d).alias("planned_min"),
        sum_if(is_downtime(st), d).alias("downtime_min"),
        F.sum("total_biscuits_made").alias("total_output"),
        F.sum("good_made_biscuits").alias("good_output"),
    )


def start_kpi_totals(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Start the running totals; checkpoint and changelog live in ``folder``."""
    return _start(kpi_totals_stream(stream), folder, changelog_writer(f"{folder}/changelog"), trigger=trigger)


def read_kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals per machine from the changelog."""
    cl = read_or_empty(spark, f"{folder}/changelog", KPI_SCHEMA)
    sums = ["log_rows", "planned_min", "downtime_min", "total_output", "good_output"]
    return _merge_labels(latest_rows(cl, ["_mk", "_sp"]), [], sums).select("machine", *sums)


def streaming_kpi_totals(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per machine from the log stream; returns the current totals."""
    run_until_caught_up(start_kpi_totals(read_log_stream(spark, source, max_files_per_trigger), folder))
    return read_kpi_totals(spark, folder)


# --- hourly output by event time ----------------------------------------------

HOURLY_SCHEMA = (
    "_mk string, _sp string, window_start timestamp_ntz, log_rows bigint, "
    "total_output bigint, good_output bigint, batch_id bigint"
)


def hourly_output_stream(stream: DataFrame) -> DataFrame:
    """Per machine and event-time hour. No watermark: a late row still updates
    its hour, so state holds one small row per machine-hour seen."""
    rows = stream.where(F.col("start_date_time").isNotNull())
    return rows.groupBy(*_mk(), hour_start("start_date_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum("total_biscuits_made").alias("total_output"),
        F.sum("good_made_biscuits").alias("good_output"),
    )


def start_hourly_output(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Start the hourly output; checkpoint and changelog live in ``folder``."""
    return _start(hourly_output_stream(stream), folder, changelog_writer(f"{folder}/changelog"), trigger=trigger)


def read_hourly_output(spark: SparkSession, folder: str) -> DataFrame:
    """Current hourly output per machine from the changelog."""
    cl = read_or_empty(spark, f"{folder}/changelog", HOURLY_SCHEMA)
    sums = ["log_rows", "total_output", "good_output"]
    latest = latest_rows(cl, ["_mk", "_sp", "window_start"])
    labels = latest.groupBy(F.col("_mk").alias("_of")).agg(F.min("_sp").alias("_label"))  # one for all hours
    hours = _merge_labels(latest, ["window_start"], sums).join(labels, F.col("_mk").eqNullSafe(F.col("_of")))
    return hours.select(F.col("_label").alias("machine"), "window_start", *sums)


def streaming_hourly_output(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly output per machine by event time; returns the current values."""
    run_until_caught_up(start_hourly_output(read_log_stream(spark, source, max_files_per_trigger), folder))
    return read_hourly_output(spark, folder)


# --- latest state per machine -------------------------------------------------

LATEST_SCHEMA = (
    "_mk string, _sp string, best struct<_neg_start:bigint, _end_null:boolean, _neg_end:bigint, "
    "_state_null:boolean, state:string, product:string, start_date_time:timestamp_ntz, "
    "end_date_time:timestamp_ntz>"
)
CURRENT_SCHEMA = f"{LATEST_SCHEMA}, batch_id bigint"
# Rows that a task gathers before it drops those that are out of date.
_GATHERED = 100_000


def _recency() -> Column:
    """Ordering struct whose minimum is the latest row.

    Latest start first, then latest end with null ends last, then the
    smallest state (nulls last), then the smallest product.
    """
    s, e = F.col("start_date_time"), F.col("end_date_time")
    state = state_of("oee_category")
    return F.struct(
        (-F.timestamp_diff("MICROSECOND", _epoch(), s)).alias("_neg_start"),
        e.isNull().alias("_end_null"),
        F.coalesce(-F.timestamp_diff("MICROSECOND", _epoch(), e), F.lit(0)).alias("_neg_end"),
        state.isNull().alias("_state_null"),
        state.alias("state"),
        norm_key("product").alias("product"),
        s.alias("start_date_time"),
        e.alias("end_date_time"),
    )


def latest_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's rows, the one with the smallest ``best`` per machine and spelling.

    Holds up to twice as many rows as there are such pairs, and ``_GATHERED``
    more."""

    def latest(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        fields = pa.Table.from_struct_array(rows["best"])
        order = pc.sort_indices(fields, sort_keys=[(name, "ascending") for name in fields.column_names], null_placement="at_start")
        ranked = rows.select(["_mk", "_sp"]).take(order).append_column("rank", pa.array(np.arange(len(rows))))
        return rows.take(order.take(ranked.group_by(["_mk", "_sp"]).aggregate([("rank", "min")])["rank_min"]))

    held, kept, new = [], 0, 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        new += batch.num_rows
        if new > kept + _GATHERED:
            held = [latest(pa.concat_tables(held))]
            kept, new = held[0].num_rows, 0
    if held:
        yield from latest(pa.concat_tables(held)).to_batches(10_000)


def current_state_stream(stream: DataFrame) -> DataFrame:
    """Latest row per (machine key, spelling), in update mode.

    A minimum over structs sorts its input, so each task first drops the rows
    that are out of date, and only sorts one row per spelling."""
    rows = stream.where(F.col("start_date_time").isNotNull()).select(*_mk(), _recency().alias("best"))
    return rows.mapInArrow(latest_of_each, LATEST_SCHEMA).groupBy("_mk", "_sp").agg(F.min("best").alias("best"))


def start_current_state(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Start the live board; checkpoint and changelog live in ``folder``."""
    return _start(current_state_stream(stream), folder, changelog_writer(f"{folder}/changelog"), trigger=trigger)


def read_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state and product per machine from the changelog."""
    cl = read_or_empty(spark, f"{folder}/changelog", CURRENT_SCHEMA)
    latest = latest_rows(cl, ["_mk", "_sp"])
    m = latest.groupBy("_mk").agg(F.min("_sp").alias("machine"), F.min("best").alias("best"))
    return m.select(
        "machine",
        F.col("best.state").alias("state"),
        F.col("best.product").alias("product"),
        F.col("best.start_date_time").alias("start_date_time"),
        F.col("best.end_date_time").alias("end_date_time"),
    )


def streaming_current_state(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each machine's latest state and product, as a live board shows it."""
    run_until_caught_up(start_current_state(read_log_stream(spark, source, max_files_per_trigger), folder))
    return read_current_state(spark, folder)


# --- row checks and de-duplication (append-only outputs) ---------------------------

def row_checks_stream(stream: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static join with the dimension keys; only flagged rows pass."""
    return row_reasons(stream, machines, products).where(F.size("reasons") > 0)


def start_row_checks(stream: DataFrame, machines: DataFrame, products: DataFrame, folder: str, trigger: dict | None = None):
    """Start the row checks; the quarantine table and checkpoint live in ``folder``."""
    return (
        row_checks_stream(stream, machines, products)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_row_checks(
    spark: SparkSession,
    source: str,
    machines: DataFrame,
    products: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every rule-breaking log row, with its reasons, to a quarantine table."""
    run_until_caught_up(
        start_row_checks(read_log_stream(spark, source, max_files_per_trigger), machines, products, folder)
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    return read_or_empty(spark, f"{folder}/quarantine", schema + ", reasons array<string>")


def start_dedup(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Exact de-duplication; state holds every distinct row seen, so a repeat
    arriving much later is still dropped."""
    return (
        stream.dropDuplicates(list(LOG_COLUMNS))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/distinct")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def streaming_dedup_log(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct log row once; returns the rows emitted so far."""
    run_until_caught_up(start_dedup(read_log_stream(spark, source, max_files_per_trigger), folder))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    return read_or_empty(spark, f"{folder}/distinct", schema)


# --- oracle SQL: each stream's final output equals these batch results -------


STREAMING_KPI_TOTALS_SQL = f"""
SELECT min({_tr('machine')}) AS machine, count(*)::BIGINT AS log_rows,
       {_sum_if(_PLANNED)} AS planned_min, {_sum_if(_DOWN)} AS downtime_min,
       sum(total_biscuits_made)::BIGINT AS total_output, sum(good_made_biscuits)::BIGINT AS good_output
FROM state_log GROUP BY {_nk('machine')}
"""
STREAMING_HOURLY_OUTPUT_SQL = f"""
WITH rows AS (
  SELECT *, min({_tr('machine')}) OVER (PARTITION BY {_nk('machine')}) AS label FROM state_log WHERE start_date_time IS NOT NULL)
SELECT label AS machine, date_trunc('hour', start_date_time) AS window_start,
       count(*)::BIGINT AS log_rows, sum(total_biscuits_made)::BIGINT AS total_output,
       sum(good_made_biscuits)::BIGINT AS good_output
FROM rows GROUP BY 1, 2
"""
STREAMING_CURRENT_STATE_SQL = f"""
WITH v AS (SELECT *, {_nk('machine')} AS k, {_STATE} AS st, {_nk('product')} AS pr
           FROM state_log WHERE start_date_time IS NOT NULL),
l AS (SELECT k, min({_tr('machine')}) AS machine FROM v GROUP BY k),
r AS (SELECT k, st, pr, start_date_time, end_date_time,
             row_number() OVER (PARTITION BY k ORDER BY start_date_time DESC, end_date_time DESC NULLS LAST,
                                st ASC NULLS LAST, pr ASC NULLS LAST) AS rn
      FROM v)
SELECT l.machine, r.st AS state, r.pr AS product, r.start_date_time, r.end_date_time
FROM r JOIN l ON l.k IS NOT DISTINCT FROM r.k WHERE r.rn = 1
"""
STREAMING_ROW_CHECKS_SQL = _ROW_CHECKS
STREAMING_DEDUP_LOG_SQL = _DEDUP
